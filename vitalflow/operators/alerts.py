"""Rule scoring, alert messages and notification rendering.

The rule adds fixed weights, in a fixed order, as doubles: heart rate, blood
pressure, age, then condition keyword; the sum is capped at 1.0. With the
default weights heart rate, pressure and condition together give exactly
0.8, and all four give 0.8999999999999999, so age never decides an alert at
the default threshold. All transforms are narrow: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import codec
from vitalflow.functions import json as jf
from vitalflow.functions import numbers as nf
from vitalflow.functions import text as tx
from vitalflow.functions import time as tf
from vitalflow.operators.ingest import MSG, accepted, event_time_text, with_parsed_body

DEFAULT_THRESHOLD = 0.8


@dataclass(frozen=True)
class RuleWeights:
    """Thresholds and weights of the rule score (the defaults are the standard alert rule)."""

    heart_rate_above: float = 120.0
    heart_rate_weight: float = 0.3
    pressure_above: float = 160.0
    pressure_weight: float = 0.2
    age_above: float = 65.0
    age_weight: float = 0.1
    condition_keywords: tuple[str, ...] = tx.CONDITION_KEYWORDS
    condition_weight: float = 0.3
    cap: float = 1.0


DEFAULT_RULE = RuleWeights()


def scoring_inputs(msg: Column) -> dict[str, Column]:
    """Heart rate, blood pressure and age as doubles (missing or unusable -> 0.0)
    and the condition text (missing, null or empty -> '')."""
    def number(name: str) -> Column:
        return nf.number_or_zero(jf.field_raw(msg, name), jf.field_kind(msg, name))

    return {
        "HeartRate": number("HeartRate"),
        "BloodPressure": number("BloodPressure"),
        "Age": number("Age"),
        "MedicalCondition": F.coalesce(jf.field_text(msg, "MedicalCondition"), F.lit("")),
    }


def rule_score(inputs: dict[str, Column], rule: RuleWeights = DEFAULT_RULE) -> Column:
    """Capped sum of the rule weights, added in order as doubles."""
    def term(cond: Column, weight: float) -> Column:
        return F.when(cond, F.lit(float(weight))).otherwise(F.lit(0.0))

    total = F.lit(0.0)
    total = total + term(inputs["HeartRate"] > F.lit(float(rule.heart_rate_above)), rule.heart_rate_weight)
    total = total + term(inputs["BloodPressure"] > F.lit(float(rule.pressure_above)), rule.pressure_weight)
    total = total + term(inputs["Age"] > F.lit(float(rule.age_above)), rule.age_weight)
    total = total + term(tx.contains_any(inputs["MedicalCondition"], rule.condition_keywords), rule.condition_weight)
    return F.least(total, F.lit(float(rule.cap)))


def vitals_defaults(messages: DataFrame) -> DataFrame:
    inputs = scoring_inputs(F.col(MSG))
    return accepted(with_parsed_body(messages)).select(
        "message_id", *[inputs[k].alias(k) for k in ("HeartRate", "BloodPressure", "Age", "MedicalCondition")])


def condition_matches(messages: DataFrame, rule: RuleWeights = DEFAULT_RULE) -> DataFrame:
    inputs = scoring_inputs(F.col(MSG))
    return accepted(with_parsed_body(messages)).select(
        "message_id", tx.contains_any(inputs["MedicalCondition"], rule.condition_keywords).alias("matches"))


def rule_risk_score(messages: DataFrame, rule: RuleWeights = DEFAULT_RULE) -> DataFrame:
    score = rule_score(scoring_inputs(F.col(MSG)), rule)
    return jf.with_column_once(accepted(with_parsed_body(messages)), "risk_score", score).select("message_id", "risk_score")


def alert_filter(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD, rule: RuleWeights = DEFAULT_RULE) -> DataFrame:
    scored = rule_risk_score(messages, rule)
    return scored.filter(F.col("risk_score") >= F.lit(float(threshold)))


def score_alerts(parsed: DataFrame, now: Column, threshold: float = DEFAULT_THRESHOLD,
                 rule: RuleWeights = DEFAULT_RULE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts of already-parsed messages: patient text, rule score and event time
    text of every accepted message whose rule score reaches ``threshold``."""
    msg = F.col(MSG)
    scored = jf.with_column_once(accepted(parsed), "RiskScore", rule_score(scoring_inputs(msg), rule)).select(
        *keep,
        jf.field_text(msg, "Patient_ID").alias("Patient_ID"),
        "RiskScore",
        event_time_text(msg, now).alias("EventTimestamp"),
    )
    return scored.filter(F.col("RiskScore") >= F.lit(float(threshold)))


def high_risk_alerts(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     now: datetime | None = None, rule: RuleWeights = DEFAULT_RULE) -> DataFrame:
    """Which delivered messages raise a rule-score alert, one row per message (copies included)."""
    return score_alerts(with_parsed_body(messages), tf.now_literal(now), threshold, rule, keep=("message_id",))


def alert_episodes(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each patient's alerts in episodes: runs in which each alert follows the one before by at most ``gap``.

    Alerts are timed by ``publish_ts``, and rows with one message id are one alert. Alerts within one slot of
    the length of ``gap`` always belong together, so they are counted per patient and slot first,
    spread over all tasks. Only these counts are put in order: one row per slot at most, however many alerts a patient has."""
    micros = gap // timedelta(microseconds=1)
    scored = score_alerts(with_parsed_body(messages), F.current_timestamp(), threshold, keep=("message_id", "publish_ts"))
    slot = F.expr(f"(unix_micros(publish_ts) - pmod(unix_micros(publish_ts), {micros + 1}L)) div {micros + 1}L")
    alerts = scored.groupBy("Patient_ID", slot.alias("slot"), "message_id").agg(F.min("publish_ts").alias("at"), F.max("RiskScore").alias("risk"))
    slots = alerts.groupBy("Patient_ID", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.max("risk").alias("risk"))
    order = Window.partitionBy("Patient_ID").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > micros
    numbered = slots.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("episode", F.sum("new").over(order))
    return (numbered.groupBy("Patient_ID", "episode")
            .agg(F.min("first").alias("episode_start"), F.max("last").alias("episode_end"), F.sum("n").alias("alerts"), F.max("risk").alias("max_risk"))
            .drop("episode"))


def threshold_review(messages: DataFrame, thresholds: tuple[float, ...] = tuple(k / 10 for k in range(1, 11)), high: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each candidate threshold: messages that would alert, and how well that agrees with the risk they report.

    A message is risky if its reported score is at least ``high``; those without a usable one are left out.
    ``confirmed`` alerts are risky, ``missed`` risky messages raise no alert. All thresholds are counted in one pass."""
    msg = F.col(MSG)
    reported = nf.reported_number(jf.field_raw(msg, "RiskScore"), jf.field_kind(msg, "RiskScore"))
    scored = accepted(with_parsed_body(messages)).select("message_id", rule_score(scoring_inputs(msg)).alias("score"), reported.alias("reported")).filter("reported is not null")
    single = scored.groupBy("message_id").agg(F.max("score").alias("score"), (F.max("reported") >= F.lit(float(high))).alias("risky"))
    counts = [F.struct(F.lit(float(t)).alias("threshold"), F.count_if(F.col("score") >= F.lit(float(t))).alias("alerts"),
                       F.count_if(F.col("risky") & (F.col("score") >= F.lit(float(t)))).alias("confirmed"), F.count_if("risky").alias("risky")) for t in thresholds]
    rows = single.agg(F.array(*counts).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
    return rows.select("threshold", "alerts", "confirmed", (F.col("risky") - F.col("confirmed")).alias("missed"),
                       F.try_divide("confirmed", "alerts").alias("precision"), F.try_divide("confirmed", "risky").alias("recall"))


def alert_records(alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts with a fresh random ``ingestion_id`` each (unrelated to bronze ids)."""
    return alerts.select(*keep, "Patient_ID", "RiskScore", "EventTimestamp",
                         codec.random_uuid().alias("ingestion_id"))


def alert_payload(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Each alert serialised as the JSON text the alert topic carries."""
    records = alert_records(high_risk_alerts(messages, threshold, now), keep=("message_id",))
    return records.select("message_id", to_alert_json(records).alias("value"))


def to_alert_json(records: DataFrame) -> Column:
    return jf.to_json_keep_nulls(F.struct("Patient_ID", "RiskScore", "EventTimestamp", "ingestion_id"))


def reported_risk_alerts(messages: DataFrame, threshold: float = DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Alert on the score the reading reports (number or numeric text) instead of the rule score."""
    msg = F.col(MSG)
    reported = nf.reported_number(jf.field_raw(msg, "RiskScore"), jf.field_kind(msg, "RiskScore"))
    return (accepted(with_parsed_body(messages))
            .select("message_id",
                    jf.field_text(msg, "Patient_ID").alias("Patient_ID"),
                    reported.alias("RiskScore"),
                    event_time_text(msg, tf.now_literal(now)).alias("EventTimestamp"))
            .filter(F.col("RiskScore") >= F.lit(float(threshold))))


# --- push envelopes and notifications -------------------------------------

ALERT_FIELDS = ("Patient_ID", "RiskScore", "EventTimestamp", "ingestion_id")


def decode_alert_text(df: DataFrame, text: str) -> DataFrame:
    """Add the alert field texts of a decoded envelope text, and ``raw`` for
    text that is not one JSON object."""
    parsed = jf.with_parsed_object(df, text, "_alert")
    ok = F.col("_alert")["ok"]
    return parsed.select(
        "*",
        *[F.when(ok, jf.field_text(F.col("_alert"), name)).alias(name) for name in ALERT_FIELDS],
        F.when(F.col(text).isNotNull() & ~ok, F.col(text)).alias("raw"),
    ).drop("_alert")


def decode_envelopes(envelopes: DataFrame, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """One row per envelope: whether its data decodes (base64, then UTF-8), the
    four alert field texts when it holds a JSON object, else the text as ``raw``."""
    texts = envelopes.select(
        "envelope_id", *keep, codec.base64_utf8_text(F.col("message")["data"]).alias("_text"))
    return (decode_alert_text(texts, "_text")
            .select(*texts.columns[:-1], F.col("_text").isNotNull().alias("decoded"), *ALERT_FIELDS, "raw"))


def delivery_report(envelopes: DataFrame, limit: timedelta = timedelta(seconds=5)) -> DataFrame:
    """Per UTC day: delivered envelopes, how many were unreadable, how many brought a new alert or repeated one, and
    the delay of new alerts since their event: those of ``limit`` or more, and the median.

    Deliveries with one message id are one alert, which counts where it came first. Delays are never clamped."""
    message = F.col("message")["message_id"].alias("message")
    rows = decode_envelopes(envelopes, ("received_ts", message)).withColumn("alert", F.col("decoded") & F.col("raw").isNull())
    daily = rows.groupBy(tf.utc_date(F.col("received_ts")).alias("day")).agg(F.count(F.lit(1)).alias("envelopes"), F.count_if("alert").alias("readable"))
    own = F.when(F.col("message").isNull(), F.col("envelope_id")).alias("own")
    firsts = rows.filter("alert").groupBy("message", own).agg(F.min(F.struct("received_ts", "envelope_id", "EventTimestamp")).alias("first")).select("first.*")
    delay = (F.unix_micros("received_ts") - F.unix_micros(tf.parse_lenient_utc(F.col("EventTimestamp")))) / 1_000_000
    new = firsts.withColumn("delay", delay).groupBy(tf.utc_date(F.col("received_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("delay") >= limit.total_seconds()).alias("late"), F.median("delay").alias("median_delay_s"))
    alerts, late = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("alerts", "late"))
    return daily.join(new, "day", "left").select("day", "envelopes", (F.col("envelopes") - F.col("readable")).alias("unreadable"), alerts.alias("alerts"),
                                                 (F.col("readable") - alerts).alias("repeats"), late.alias("late"), "median_delay_s")


def decoded_text(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("envelope_id", codec.base64_utf8_text(F.col("message")["data"]).alias("text"))


def _shown(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def notification_columns() -> list[Column]:
    """Subject and plain-text body of a notification; missing fields print as ``None``."""
    subject = F.concat(F.lit("ALERT: Patient "), _shown("Patient_ID"), F.lit(" high risk "), _shown("RiskScore"))
    body = F.concat(
        F.lit("Patient "), _shown("Patient_ID"), F.lit(" risk "), _shown("RiskScore"),
        F.lit(" at "), _shown("EventTimestamp"), F.lit("\n\nIngestion ID: "), _shown("ingestion_id"))
    return [subject.alias("subject"), body.alias("body")]


def render_notifications(decoded: DataFrame) -> DataFrame:
    """Notification rows for the decodable envelopes; others give no row."""
    return decoded.filter(F.col("decoded")).select("envelope_id", *notification_columns(), "raw")


def wrap_in_envelopes(alert_json: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap published alert texts the way a push subscription delivers them:
    ``message.data`` holds the base64 of the text."""
    return alert_json.select(*keep, F.struct(codec.base64_of_text(F.col(value)).alias("data")).alias("message"))
