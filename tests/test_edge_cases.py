"""Hand-written boundary cases for scoring, ingest and silver rules."""

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vitalflow import queries
from vitalflow.functions import numbers
from vitalflow.functions import time as times
from vitalflow.operators import alerts, ingest, models
from vitalflow.sources import schemas, tables
from vitalflow.streaming import jobs

NOW = datetime(2024, 2, 1, 0, 0, 0, tzinfo=timezone.utc)

# A made-up reading used as the base of every case; VALID with a rule score of 0.0.
BASE = {"Patient_ID": "P1001", "Name": "ada", "Age": 40, "Gender": "f", "HeartRate": 80.0,
        "BloodPressure": 120.0, "Temperature": 98.6, "MedicalCondition": "Asthma",
        "RiskScore": 0.25, "DateOfAdmission": "2024-01-01T10:00:00.123456Z"}


def _messages(spark, bodies):
    rows = [(i, None, bytearray(b if isinstance(b, bytes) else b.encode("utf-8"))) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.READING_MESSAGES)


def _reading(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


@pytest.mark.parametrize("hr,bp,age,cond,score", [
    (120, 160, 65, "Asthma", 0.0),
    (120.01, 160.01, 65, "Diabetes", 0.8),
    (121, 161, 66, "Cardiac Risk", 0.8999999999999999),
    (121, 160, 66, "HYPERTENSION", 0.7),
    (121, 161, 66, "Obesity", 0.6),
    (120, 161, 66, "Diabetes", 0.6000000000000001),
    ("250", "161", None, "non-cardiac", 0.8),
    (None, None, None, "cardiac, diabetes", 0.3),
    ("NaN", "abc", 40, None, 0.0),
])
def test_rule_score_cases(spark, hr, bp, age, cond, score):
    df = _messages(spark, [_reading(HeartRate=hr, BloodPressure=bp, Age=age, MedicalCondition=cond)])
    got = alerts.rule_risk_score(df).first().risk_score
    assert got == score
    assert (alerts.alert_filter(df).count() == 1) == (score >= 0.8)
    assert alerts.alert_filter(df, threshold=0.9).count() == 0


def test_ingest_accepts_and_rejects(spark):
    bodies = ["{bad", "", "null", "{'a':1}", '{"a":1} x', b'{"a":"\xff"}', "[1]", "5", '{"a":1}{"b":2}',
              "{}", _reading(DateOfAdmission=...), _reading(DateOfAdmission=None), _reading(DateOfAdmission=""),
              _reading(EventTimestamp="1970-01-01T00:00:00Z"), _reading(_x=1, a={"_k": [1, 2]}),
              _reading(DateOfAdmission="not a date"), _reading(DateOfAdmission="2024-01-01 10:00:00"),
              _reading(DateOfAdmission="2024-01-01T10:00:00+00:00"), ' {"a": 1}\n']
    df = _messages(spark, bodies)
    reasons = {r.message_id: r.reason for r in ingest.bronze_rejects(df).collect()}
    assert reasons == {0: "not_json_object", 1: "not_json_object", 2: "not_json_object", 3: "not_json_object",
                       4: "not_json_object", 5: "not_utf8", 6: "not_json_object", 7: "not_json_object",
                       8: "not_json_object", 15: "bad_event_time"}
    bronze = ingest.bronze_envelope(df, now=NOW).collect()
    assert len(bronze) == len(bodies) - len(reasons)
    by_payload = [json.loads(r.payload) for r in bronze]
    empty = [p for p in by_payload if set(p) == {"EventTimestamp"}][0]
    assert empty["EventTimestamp"] == "2024-02-01T00:00:00.000000Z"
    # {}, absent, null and empty admission times, and the padded {"a": 1}, take the arrival time
    assert sum(1 for p in by_payload if p.get("EventTimestamp") == "2024-02-01T00:00:00.000000Z") == 5
    private = [p for p in by_payload if "a" in p and isinstance(p["a"], dict)][0]
    assert "_x" not in private and private["a"] == {"_k": [1, 2]}
    overwritten = [p for p in by_payload if p.get("Name") == "ada" and p["EventTimestamp"] == BASE["DateOfAdmission"]]
    assert overwritten and all(p["EventTimestamp"] != "1970-01-01T00:00:00Z" for p in by_payload)
    # an unparseable admission time is refused by ingest but still scored by alerting
    assert alerts.rule_risk_score(df).filter("message_id = 15").count() == 1


def test_notifications_print_none(spark):
    import base64

    # Made-up alert envelopes: a null patient, text that is not JSON, and bad base64.
    texts = ['{"Patient_ID": null, "RiskScore": 0.8, "EventTimestamp": "t", "ingestion_id": "i"}', "test message"]
    rows = [(i, NOW, "sub", (base64.b64encode(t.encode()).decode(), str(i), "p")) for i, t in enumerate(texts)]
    rows.append((9, NOW, "sub", ("%%not-base64%%", "9", "p")))
    env = spark.createDataFrame(rows, schemas.ALERT_ENVELOPES)
    decoded = {r.envelope_id: r for r in alerts.decode_envelopes(env).collect()}
    assert decoded[9].decoded is False and decoded[1].raw == "test message"
    out = {r.envelope_id: r for r in alerts.render_notifications(alerts.decode_envelopes(env)).collect()}
    assert set(out) == {0, 1}
    assert out[0].subject == "ALERT: Patient None high risk 0.8"
    assert out[0].body == "Patient None risk 0.8 at t\n\nIngestion ID: i"
    assert out[1].subject == "ALERT: Patient None high risk None" and out[1].raw == "test message"


def test_number_and_time_texts_end_at_the_last_character(spark):
    row = spark.createDataFrame([("45\n",)], "t string").select(
        numbers.safe_bigint(F.col("t")), numbers.safe_double(F.col("t")), times.parse_strict_utc(F.concat(F.lit("2026-03-02T10:00:00Z"), F.lit("\n")))).first()
    assert tuple(row) == (None, None, None)


def test_utc_text_in_zones_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = spark.range(0, 8760).select((F.lit(1767225600) + F.col("id") * 3600).alias("s")).select("s", times.format_utc(F.timestamp_seconds("s")).alias("t")).collect()
            assert all(r.t == datetime.fromtimestamp(r.s, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ") for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_all_rows_and_trees_are_used_in_training(spark):
    rows = spark.range(400).select((F.col("id") % 90).alias("Age"), *[(F.rand(i) * 50 + F.col("id") % 7).alias(m) for i, m in enumerate(models.MEASURES)])
    assert models.fit_regressor(rows, "HeartRate", max_iter=7).stages[-1].getNumTrees == 7
    assert models.MAX_ITERATIONS == 50


def test_a_new_checkpoint_adds_to_the_stored_rows(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([(i, datetime(2026, 3, 2), b'{"Patient_ID": "a"}') for i in range(3)], schemas.READING_MESSAGES).write.parquet(source)
    for run in ("one", "two", "two"):
        stream = tables.stream_source(spark, source, schemas.READING_MESSAGES)
        jobs.run_to_end(jobs.start_bronze_ingest(stream, str(tmp_path / "bronze"), str(tmp_path / "rejects"), str(tmp_path / run)))
    assert jobs.read_batches(spark, str(tmp_path / "bronze"), schemas.BRONZE).count() == 6


def test_names_may_not_repeat_at_any_level(spark):
    bodies = ['{"a": 1, "a": 2}', '{"b": {"a": 1, "a": 2}}', '{"b": [{"a": 1, "a": 2}]}', '{"a": 1, "b": {"a": 2}}']
    got = {r.message_id: r.parsed for r in ingest.parse_messages(_messages(spark, bodies)).collect()}
    assert got == {0: False, 1: False, 2: False, 3: True}


def test_far_times_keep_their_day(spark):
    texts = ["9999-12-31T23:59:59.999999Z", "2255-06-05T23:59:59.999999Z", "1969-12-31T23:59:59.999999Z", "0001-01-01T00:00:00.000000Z", "2026-03-02T00:00:00.000000Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("at", times.parse_strict_utc(F.col("t")))
    for r in rows.select("t", times.format_utc(F.col("at")).alias("text"), times.utc_date(F.col("at")).cast("string").alias("day")).collect():
        assert (r.text, r.day) == (r.t, r.t[:10])


def test_silver_rows_as_json(spark, tmp_path):
    # A made-up reading for the test.
    row = ("p", None, 40, "Male", 1.5, float("nan"), None, 'a "b"', 0.25, None, NOW, "VALID", "i", NOW, NOW)
    spark.createDataFrame([row], schemas.SILVER).write.parquet(str(tmp_path / "silver_readings.parquet"))
    got = json.loads(queries.fn_to_json(spark, str(tmp_path)).first().json)
    text = "2024-02-01T00:00:00.000000Z"
    assert got == dict(zip(schemas.SILVER_COLUMNS, ("p", None, 40, "Male", 1.5, "NaN", None, 'a "b"', 0.25, None, text, "VALID", "i", text, text), strict=True))
