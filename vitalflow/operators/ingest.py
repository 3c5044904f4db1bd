"""Reading-message ingest: parse, accept or reject, stamp and shape bronze rows.

Every function here is a narrow DataFrame transform (no shuffle), shared by
the batch queries and the streaming ingest job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import codec
from vitalflow.functions import json as jf
from vitalflow.functions import time as tf
from vitalflow.sources.schemas import BRONZE_COLUMNS

TEXT = "body_text"
MSG = "msg"

REJECT_NOT_UTF8 = "not_utf8"
REJECT_NOT_OBJECT = "not_json_object"
REJECT_BAD_EVENT_TIME = "bad_event_time"


def with_parsed_body(messages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``body_text`` (null unless valid UTF-8) and ``msg``, the parsed object
    (see :func:`vitalflow.functions.json.with_parsed_object`)."""
    return jf.with_parsed_object(messages.withColumn(TEXT, jf.utf8_text(F.col(body))), TEXT, MSG)


def accepted(parsed: DataFrame) -> DataFrame:
    """Keep messages whose body is one strict JSON object in valid UTF-8."""
    return parsed.filter(F.col(MSG)["ok"])


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: whether it parsed, its top-level key count and
    its ``Patient_ID`` text (strings and numbers only)."""
    msg = F.col(MSG)
    return with_parsed_body(messages).select(
        "message_id", "publish_ts",
        msg["ok"].alias("parsed"),
        F.when(msg["ok"], F.size(msg["texts"])).cast("int").alias("field_count"),
        jf.field_text(msg, "Patient_ID", (jf.STRING, jf.NUMBER)).alias("Patient_ID"),
    )


def drop_unparseable(messages: DataFrame) -> DataFrame:
    """Messages whose body is one JSON object, other rows dropped."""
    return accepted(with_parsed_body(messages)).select("message_id", "publish_ts")


def admission_given(msg: Column) -> Column:
    """True when ``DateOfAdmission`` is present, not null and not an empty string."""
    kind = jf.field_kind(msg, "DateOfAdmission")
    raw = jf.field_raw(msg, "DateOfAdmission")
    return F.coalesce((kind == jf.STRING) & (raw != ""), F.lit(False))


def event_time_text(msg: Column, now: Column) -> Column:
    """The admission time text unchanged, or ``now`` rendered as
    ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` when it is absent, null or empty."""
    return F.when(admission_given(msg), jf.field_raw(msg, "DateOfAdmission")).otherwise(tf.format_utc(now))


def event_time_fallback(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    now_col = tf.now_literal(now)
    return accepted(with_parsed_body(messages)).select(
        "message_id", event_time_text(F.col(MSG), now_col).alias("EventTimestamp"))


def ingestion_metadata(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """A fresh random ingestion id and the arrival time for every accepted message."""
    return accepted(with_parsed_body(messages)).select(
        "message_id",
        codec.random_uuid().alias("IngestionID"),
        tf.now_literal(now).alias("IngestionTS"),
    )


def drop_private_keys(messages: DataFrame) -> DataFrame:
    """Top-level keys of each accepted message in body order, without ``_`` keys."""
    return accepted(with_parsed_body(messages)).select(
        "message_id",
        F.filter(F.map_keys(F.col(MSG)["texts"]), lambda k: ~k.startswith("_")).alias("keys"),
    )


def reject_reason(parsed_col_text: Column, msg: Column) -> Column:
    """Why ingest refuses a message, or null when it is accepted."""
    event_ok = ~admission_given(msg) | tf.parse_lenient_utc(jf.field_raw(msg, "DateOfAdmission")).isNotNull()
    return (
        F.when(parsed_col_text.isNull(), F.lit(REJECT_NOT_UTF8))
        .when(~msg["ok"], F.lit(REJECT_NOT_OBJECT))
        .when(~event_ok, F.lit(REJECT_BAD_EVENT_TIME))
    )


def with_reject_reason(messages: DataFrame) -> DataFrame:
    parsed = with_parsed_body(messages)
    return parsed.withColumn("reason", reject_reason(F.col(TEXT), F.col(MSG)))


def bronze_rejects(messages: DataFrame) -> DataFrame:
    """Messages the bronze ingest refuses, with the first reason that applies."""
    return with_reject_reason(messages).filter(F.col("reason").isNotNull()).select("message_id", "publish_ts", "reason")


def payload_json(msg: Column, event_text: Column) -> Column:
    """The message object minus top-level ``_`` keys, with ``EventTimestamp`` set
    to ``event_text``. Values keep their JSON kind and written text."""
    texts, kinds = msg["texts"], msg["kinds"]
    entries = F.arrays_zip(
        F.map_keys(texts).alias("k"), F.map_values(texts).alias("t"), F.map_values(kinds).alias("j"))
    kept = F.filter(entries, lambda e: ~e["k"].startswith("_") & (e["k"] != "EventTimestamp"))
    pairs = F.transform(kept, lambda e: jf.entry_json(e["k"], e["t"], e["j"]))
    stamp = F.array(jf.entry_json(F.lit("EventTimestamp"), event_text, F.lit(jf.STRING)))
    return jf.object_json(F.concat(pairs, stamp))


def bronze_columns(msg: Column, now: Column) -> list[Column]:
    """The six bronze columns for an accepted message arriving at ``now``."""
    event_text = event_time_text(msg, now)
    event_ts = F.when(admission_given(msg), tf.parse_lenient_utc(jf.field_raw(msg, "DateOfAdmission"))).otherwise(now)
    return [
        jf.field_text(msg, "Patient_ID").alias("Patient_ID"),
        event_ts.alias("EventTimestamp"),
        payload_json(msg, event_text).alias("payload"),
        codec.random_uuid().alias("IngestionID"),
        now.alias("IngestionTS"),
        F.greatest(F.current_timestamp(), now).alias("ProcessingTS"),
    ]


def bronze_envelope(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Accepted messages shaped into the six bronze columns (batch form of the ingest stream)."""
    now_col = tf.now_literal(now)
    return (with_reject_reason(messages)
            .filter(F.col("reason").isNull())
            .select(*bronze_columns(F.col(MSG), now_col)))


def landed(messages: DataFrame, now: Column) -> DataFrame:
    """Every message once, with the columns of the rejects (``reason`` is null for accepted ones) and of bronze."""
    return with_reject_reason(messages).select("message_id", "publish_ts", "reason", *bronze_columns(F.col(MSG), now))


__all__ = [
    "with_parsed_body", "accepted", "parse_messages", "drop_unparseable", "event_time_fallback",
    "ingestion_metadata", "drop_private_keys", "bronze_rejects", "bronze_envelope", "landed",
    "BRONZE_COLUMNS",
]
