"""Dashboard tables over gold: daily patient trends and risk bands.

All are hash aggregates with map-side partial aggregation, so a patient who
sends a large share of all readings adds at most one partial row per map
task and group before the shuffle.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import time as tf
from vitalflow.operators.medallion import DEFAULT_RANGES, FIELDS, VALID, ValidRanges, has_required_keys, with_payload_fields

TREND_KEY = ["Patient_ID", "day"]
TREND_COLUMNS = ["Patient_ID", "day", "readings", "avg_heart_rate", "avg_blood_pressure",
                 "avg_temperature", "avg_risk", "max_risk"]

# Risk bands: low below 0.5, medium from 0.5 to below 0.8, high from 0.8.
MEDIUM_FROM = 0.5
HIGH_FROM = 0.8


# The same reports in SQL over the gold table, used to check the DataFrame jobs.
PATIENT_TRENDS_SQL = """
SELECT Patient_ID,
       CAST(timezone('UTC', EventTimestamp) AS DATE) AS day,
       count(*) AS readings,
       avg(HeartRate) AS avg_heart_rate,
       avg(BloodPressure) AS avg_blood_pressure,
       avg(Temperature) AS avg_temperature,
       avg(RiskScore) AS avg_risk,
       max(RiskScore) AS max_risk
FROM gold_readings
GROUP BY 1, 2
"""

RISK_LEVELS_SQL = """
SELECT MedicalCondition,
       CASE WHEN RiskScore < CAST(0.5 AS DOUBLE) THEN 'low'
            WHEN RiskScore < CAST(0.8 AS DOUBLE) THEN 'medium'
            WHEN RiskScore IS NOT NULL THEN 'high' END AS band,
       count(*) AS readings,
       count(DISTINCT Patient_ID) AS patients
FROM gold_readings
GROUP BY 1, 2
"""

RISK_BAND_TRENDS_SQL = """
SELECT CAST(timezone('UTC', EventTimestamp) AS DATE) AS day, MedicalCondition,
       CASE WHEN RiskScore < CAST(0.5 AS DOUBLE) THEN 'low'
            WHEN RiskScore < CAST(0.8 AS DOUBLE) THEN 'medium'
            WHEN RiskScore IS NOT NULL THEN 'high' END AS band,
       count(*) AS readings
FROM gold_readings
GROUP BY 1, 2, 3
"""


QUALITY_REPORT_SQL = """
WITH measures AS (
  SELECT CAST(timezone('UTC', EventTimestamp) AS DATE) AS day, unnest([
    {'measure': 'Age', 'v': CAST(Age AS DOUBLE), 'low': 0, 'high': 120}, {'measure': 'HeartRate', 'v': HeartRate, 'low': 40, 'high': 180},
    {'measure': 'BloodPressure', 'v': BloodPressure, 'low': 80, 'high': 200}, {'measure': 'Temperature', 'v': Temperature, 'low': 90, 'high': 110},
    {'measure': 'RiskScore', 'v': RiskScore, 'low': 0, 'high': 1}]) AS m
  FROM silver_readings)
SELECT day, m.measure AS measure, count(*) AS readings, count(*) FILTER (m.v IS NULL OR isnan(m.v)) AS missing,
       count(*) FILTER (m.v IS NOT NULL AND NOT isnan(m.v) AND NOT m.v BETWEEN m.low AND m.high) AS out_of_range
FROM measures GROUP BY ALL
"""


def quality_report(silver: DataFrame, ranges: ValidRanges = DEFAULT_RANGES) -> DataFrame:
    """Per UTC day and measure: readings, those without the measure (null or NaN) and those outside its valid range.

    All five measures are counted in one pass; the few counts of a day then become five rows."""
    bounds = {"Age": ranges.age, "HeartRate": ranges.heart_rate, "BloodPressure": ranges.blood_pressure, "Temperature": ranges.temperature, "RiskScore": ranges.risk}
    counts = []
    for name, (low, high) in bounds.items():
        value = F.col(name).cast("double")
        missing = value.isNull() | F.isnan(value)
        counts += [F.count_if(missing).alias(f"{name}_missing"), F.count_if(~missing & ~value.between(low, high)).alias(f"{name}_out")]
    daily = with_day(silver).groupBy("day").agg(F.count(F.lit(1)).alias("readings"), *counts)
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"{n}_missing").alias("missing"), F.col(f"{n}_out").alias("out_of_range")) for n in bounds])
    return daily.select("day", "readings", F.explode(rows).alias("m")).select("day", "m.measure", "readings", "m.missing", "m.out_of_range")


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """How far each reading key in bronze got, with the rows that each layer has of it.

    ``status`` is in_gold, waiting_gold (a VALID silver row), invalid (only others), or waiting_silver. Bronze rows
    without a usable key share one row of status no_key. Rows of all three tables are counted in one
    aggregate, with partial counts in each task, so that a key with very many copies costs no more than others."""
    fields = with_payload_fields(bronze)
    keyed = F.coalesce(has_required_keys(), F.lit(False))
    payload = F.col(FIELDS)
    tagged = fields.select(F.when(keyed, payload["Patient_ID"]).alias("Patient_ID"), F.when(keyed, tf.parse_strict_utc(payload["EventTimestamp"])).alias("EventTimestamp"), F.lit("bronze").alias("layer"), F.lit(False).alias("valid"))
    tagged = tagged.unionByName(silver.select("Patient_ID", "EventTimestamp", F.lit("silver").alias("layer"), (F.col("DataQualityFlag") == VALID).alias("valid")))
    tagged = tagged.unionByName(gold.select("Patient_ID", "EventTimestamp", F.lit("gold").alias("layer"), F.lit(False).alias("valid")))
    counts = tagged.groupBy("Patient_ID", "EventTimestamp").agg(*[F.count_if(F.col("layer") == t).alias(f"{t}_rows") for t in ("bronze", "silver", "gold")], F.max("valid").alias("valid"))
    status = (F.when(F.col("EventTimestamp").isNull(), "no_key").when(F.col("gold_rows") > 0, "in_gold").when(F.col("valid"), "waiting_gold")
              .when(F.col("silver_rows") > 0, "invalid").otherwise("waiting_silver"))
    return counts.filter("bronze_rows > 0").select("Patient_ID", "EventTimestamp", "bronze_rows", "silver_rows", "gold_rows", status.alias("status"))


def with_day(gold: DataFrame) -> DataFrame:
    return gold.withColumn("day", tf.utc_date(F.col("EventTimestamp")))


def patient_trends(gold: DataFrame) -> DataFrame:
    """Per patient and UTC day: reading count, mean vitals, mean and highest risk."""
    return (with_day(gold)
            .groupBy(*TREND_KEY)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("HeartRate").alias("avg_heart_rate"),
                 F.avg("BloodPressure").alias("avg_blood_pressure"),
                 F.avg("Temperature").alias("avg_temperature"),
                 F.avg("RiskScore").alias("avg_risk"),
                 F.max("RiskScore").alias("max_risk"))
            .select(*TREND_COLUMNS))


def risk_band(risk: Column, medium_from: float = MEDIUM_FROM, high_from: float = HIGH_FROM) -> Column:
    return (F.when(risk < F.lit(medium_from), F.lit("low"))
            .when(risk < F.lit(high_from), F.lit("medium"))
            .when(risk.isNotNull(), F.lit("high")))


def risk_band_trends(gold: DataFrame) -> DataFrame:
    """Readings per UTC day, condition (exact text, null its own group) and risk band."""
    return (with_day(gold).withColumn("band", risk_band(F.col("RiskScore")))
            .groupBy("day", "MedicalCondition", "band").agg(F.count(F.lit(1)).alias("readings")))


def risk_levels(gold: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Readings and distinct patients per condition (exact text, null its own
    group) and risk band. With ``approximate`` the patient count is a
    HyperLogLog++ estimate (relative error ``rsd``), never below 1."""
    banded = gold.withColumn("band", risk_band(F.col("RiskScore")))
    if approximate:
        patients = F.greatest(F.approx_count_distinct("Patient_ID", rsd), F.lit(1)).cast("bigint")
    else:
        patients = F.count_distinct(F.col("Patient_ID"))
    return (banded.groupBy("MedicalCondition", "band")
            .agg(F.count(F.lit(1)).alias("readings"), patients.alias("patients"))
            .select("MedicalCondition", "band", "readings", "patients"))


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text. The key is part of the query's plan, so keep plans and event logs as safe as the secret."""
    key = sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def research_export(gold: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Gold readings without identities: pseudonyms, seconds since the patient's first reading and ages by decade.

    Rows whose gender and decade fewer than ``k`` patients share are left out; a condition that fewer than
    ``k`` of the others have becomes ``other``. The same secret gives the same pseudonyms."""
    starts = gold.groupBy("Patient_ID").agg(F.min("EventTimestamp").alias("start"))
    rows = gold.withColumns({"age_from": F.least(F.expr("Age div 10 * 10"), F.lit(90)).cast("bigint"), "condition": F.lower("MedicalCondition")})
    groups = rows.groupBy("Gender", "age_from").agg(F.count_distinct("Patient_ID").alias("patients")).filter(F.col("patients") >= k)
    kept = rows.join(groups, ["Gender", "age_from"], "left_semi")
    common = kept.groupBy("condition").agg(F.count_distinct("Patient_ID").alias("patients")).filter(F.col("patients") >= k)
    elapsed = (F.unix_micros("EventTimestamp") - F.unix_micros("start")) / 1_000_000
    return kept.join(common, "condition", "left").join(starts, "Patient_ID").select(
        pseudonym(F.col("Patient_ID"), secret).alias("patient"), elapsed.alias("elapsed_s"), "age_from", "Gender",
        F.when(F.col("patients").isNotNull(), F.col("condition")).otherwise("other").alias("condition"), "HeartRate", "BloodPressure", "Temperature", "RiskScore")
