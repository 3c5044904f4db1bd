"""Structured Streaming jobs of the vitals service.

* bronze ingest - messages -> bronze table + quarantine of rejects
* alert stream  - messages -> rule score -> alert topic (JSON text)
* notifications - pushed alert envelopes -> outbox + rejects
* end to end    - messages -> alert topic -> envelopes -> outbox
* alert latency - the same, with the time from publishing to outbox per batch
* patient board - messages -> each patient's newest reading
* silver stream - bronze -> silver, each batch probing what silver holds

All are stateless except the patient board, which Spark keeps in its state store, and the
silver stream, whose state is the silver table itself. Every query has its own checkpoint. Sinks are either Spark's file
sink (exactly once through its commit log) or ``foreachBatch`` writes that
replace the partition of that query and batch, so a replayed micro-batch overwrites
its earlier attempt instead of adding rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from vitalflow.functions import codec
from vitalflow.functions import json as jf
from vitalflow.functions import numbers as nf
from vitalflow.functions import time as tf
from vitalflow.operators import alerts, ingest, medallion
from vitalflow.sources.schemas import ALERT, BRONZE, SILVER
from vitalflow.sources.tables import AppendTable, read_table


@dataclass(frozen=True)
class Trigger:
    """How a query is triggered: ``available_now`` drains what is there and
    stops; otherwise micro-batches run every ``interval``."""

    available_now: bool = True
    interval: str = "1 second"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _with_batch_id(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch", StringType(), True)])


def batch_name(df: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other query's batches have."""
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("micro-batches are written from within a streaming query only")
    return f"{query}-{batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition, replacing only an earlier attempt.

    The partition carries the query's id, which lives in its checkpoint: a query with
    another checkpoint counts its batches anew and adds to what is stored."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_name(df, batch_id)}")


def held(rows: DataFrame) -> DataFrame:
    """Keep rows of a micro-batch in memory for several writes. Rows that are spread by a
    ``rebalance`` hint stay in parts of the session's advisory size, neither tiny nor growing with the batch."""
    rows.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return rows.persist()


@contextmanager
def landing(batch: DataFrame, now: datetime | None = None) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Bronze rows and rejects of a micro-batch of messages, from one parse.

    Messages are spread over the tasks first, as a file may hold any number of them, and
    only the columns that are written are kept meanwhile."""
    rows = held(ingest.landed(batch.hint("rebalance"), tf.now_literal(now)))
    try:
        yield rows.filter("reason is null").select(*BRONZE.fieldNames()), rows.filter("reason is not null").select(*REJECTS.fieldNames())
    finally:
        rows.unpersist()


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    return read_table(spark, table_dir, _with_batch_id(schema)).select(*schema.fieldNames())


REJECTS = StructType([
    StructField("message_id", LongType(), True),
    StructField("publish_ts", BRONZE["IngestionTS"].dataType, True),
    StructField("reason", StringType(), True),
])


class RowsRead(StreamingQueryListener):
    """Counts the rows that queries read, over all their micro-batches.

    A query's own progress history keeps only the latest ones."""

    def __init__(self) -> None:
        self._rows: dict[str, int] = {}
        self._ended: dict[str, Event] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        self._rows[run] = self._rows.get(run, 0) + event.progress.numInputRows

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()

    def rows(self, query: StreamingQuery, patience: float = 60) -> int:
        """Rows read by a query that has ended, once its last report is in."""
        if not self._ended.setdefault(str(query.runId), Event()).wait(patience):
            raise TimeoutError(f"no final report of streaming query {query.runId}")
        return self._rows.get(str(query.runId), 0)


# --- bronze ingest ----------------------------------------------------------

def start_bronze_ingest(messages: DataFrame, bronze_dir: str, rejects_dir: str, checkpoint: str,
                        trigger: Trigger = Trigger(), now: datetime | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Land accepted messages in bronze and quarantine the rest.

    The arrival clock is read once per micro-batch (or fixed by ``now``); the
    batch is parsed once and both outputs are written from that parse."""
    def batch(df: DataFrame, batch_id: int) -> None:
        with landing(df, now) as (good, bad):
            write_batch(good, bronze_dir, batch_id)
            write_batch(bad, rejects_dir, batch_id)

    writer = messages.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


# --- alert stream -------------------------------------------------------------

def alert_messages(messages: DataFrame, threshold: float = alerts.DEFAULT_THRESHOLD,
                   now: datetime | None = None) -> DataFrame:
    """Alert texts of a message stream: one JSON object per alert, with a fresh
    ingestion id. Without ``now`` the arrival clock is the micro-batch time."""
    clock = F.current_timestamp() if now is None else tf.now_literal(now)
    scored = alerts.score_alerts(ingest.with_parsed_body(messages), clock, threshold)
    records = alerts.alert_records(scored)
    return records.select(alerts.to_alert_json(records).alias("value"))


def start_alert_stream(messages: DataFrame, topic_dir: str, checkpoint: str, trigger: Trigger = Trigger(),
                       threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Publish alert texts to a topic folder (file sink: each alert exactly once)."""
    writer = (alert_messages(messages, threshold, now).writeStream
              .format("text").option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(topic_dir)


def read_alert_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Published alerts parsed back into their four fields."""
    texts = spark.read.schema(StructType([StructField("value", StringType(), True)])).text(topic_dir)
    return texts.select(F.from_json("value", ALERT).alias("a")).select("a.*")


# --- notifications ------------------------------------------------------------

OUTBOX = StructType([
    StructField("envelope_id", LongType(), True),
    StructField("subject", StringType(), True),
    StructField("body", StringType(), True),
    StructField("raw", StringType(), True),
])


def start_notifications(envelopes: DataFrame, outbox_dir: str, rejects_dir: str, checkpoint: str,
                        trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Render decodable alert envelopes into the outbox; undecodable ones go to rejects."""
    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = held(alerts.decode_envelopes(df.hint("rebalance")))
        try:
            write_batch(alerts.render_notifications(decoded), outbox_dir, batch_id)
            write_batch(decoded.filter(~F.col("decoded")).select("envelope_id"), rejects_dir, batch_id)
        finally:
            decoded.unpersist()

    writer = envelopes.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def read_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    return read_batches(spark, outbox_dir, OUTBOX)


# --- end to end ---------------------------------------------------------------

E2E_OUTBOX = StructType([
    StructField("Patient_ID", StringType(), True),
    StructField("subject", StringType(), True),
    StructField("body", StringType(), True),
])


TIMED_OUTBOX = StructType([*E2E_OUTBOX.fields, StructField("publish_ts", TimestampType(), True), StructField("written_ts", TimestampType(), True)])


def notifications_of(topic: DataFrame, *keep: str) -> DataFrame:
    """Published alert texts -> push envelopes -> decoded fields -> notification text."""
    wrapped = alerts.wrap_in_envelopes(topic, keep=keep)
    texts = wrapped.select(*keep, codec.base64_utf8_text(F.col("message")["data"]).alias("_text"))
    decoded = alerts.decode_alert_text(texts, "_text").filter(F.col("_text").isNotNull())
    return decoded.select("Patient_ID", *alerts.notification_columns(), *keep)


def start_topic_notifications(spark: SparkSession, topic_dir: str, outbox_dir: str, checkpoint: str,
                              trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Consume the alert topic as a stream and append notification rows to an outbox."""
    topic = spark.readStream.schema(StructType([StructField("value", StringType(), True)])).text(topic_dir)
    writer = (notifications_of(topic).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(outbox_dir)


# --- alert latency ------------------------------------------------------------

TIMED_TOPIC = StructType([StructField("value", StringType(), True), StructField("publish_ts", TimestampType(), True)])
LATENCY = StructType([
    StructField("batch_id", LongType(), True),
    StructField("notifications", LongType(), True),
    StructField("avg_latency_s", DoubleType(), True),
    StructField("max_latency_s", DoubleType(), True),
    StructField("late", LongType(), True),
])
#: Seconds from publishing to the outbox from which on a notification counts as late.
LATE_SECONDS = 5


def start_timed_alerts(messages: DataFrame, topic_dir: str, checkpoint: str, trigger: Trigger = Trigger(),
                       threshold: float = alerts.DEFAULT_THRESHOLD) -> StreamingQuery:
    """Publish alert texts, each with the time its reading was published, to a topic folder."""
    scored = alerts.score_alerts(ingest.with_parsed_body(messages), F.current_timestamp(), threshold, keep=("publish_ts",))
    records = alerts.alert_records(scored, keep=("publish_ts",))
    timed = records.select(alerts.to_alert_json(records).alias("value"), "publish_ts")
    return trigger.apply(timed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")).start(topic_dir)


def start_timed_notifications(spark: SparkSession, topic_dir: str, outbox_dir: str, latency_dir: str, checkpoint: str,
                              trigger: Trigger = Trigger(), now: datetime | None = None) -> StreamingQuery:
    """Write notifications of the timed alerts to an outbox, and one row of latency figures per batch.

    Each notification is stored with the time it was written, and the figures come from the stored rows. A batch that is
    repeated after a failure replaces both, so a restart neither loses nor repeats any."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(notifications_of(df, "publish_ts").withColumn("written_ts", tf.now_literal(now)), outbox_dir, batch_id)
        stored = df.sparkSession.read.schema(TIMED_OUTBOX).parquet(f"{outbox_dir}/batch={batch_name(df, batch_id)}")
        latency = (F.unix_micros("written_ts") - F.unix_micros("publish_ts")) / 1_000_000
        figures = stored.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.count(F.lit(1)).alias("notifications"), F.avg(latency).alias("avg_latency_s"),
                             F.max(latency).alias("max_latency_s"), F.count_if(latency >= LATE_SECONDS).alias("late"))
        write_batch(figures.filter("notifications > 0"), latency_dir, batch_id)

    topic = spark.readStream.schema(TIMED_TOPIC).parquet(topic_dir)
    return trigger.apply(topic.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)).start()


# --- patient board ------------------------------------------------------------

BOARD = StructType([
    StructField("Patient_ID", StringType(), True),
    StructField("EventTimestamp", TimestampType(), True),
    StructField("HeartRate", DoubleType(), True),
    StructField("BloodPressure", DoubleType(), True),
    StructField("RiskScore", DoubleType(), True),
])
_NEWEST = StructType([StructField("Patient_ID", StringType(), True), StructField("newest", StructType([
    BOARD["EventTimestamp"], StructField("publish_ts", TimestampType(), True), StructField("message_id", LongType(), True), *BOARD.fields[2:]]), True)])


def newest_readings(messages: DataFrame) -> DataFrame:
    """Each patient's newest reading: the latest event time, then the latest publish time, then the greatest message id.

    A greatest value per patient, so readings may come late, repeated and in any order, and
    each task sends on one row per patient only."""
    msg = F.col(ingest.MSG)
    given = ingest.admission_given(msg)
    event = F.when(given, tf.parse_lenient_utc(jf.field_raw(msg, "DateOfAdmission"))).otherwise(F.col("publish_ts"))
    measures = [nf.safe_double(jf.field_text(msg, name)).alias(name) for name in ("HeartRate", "BloodPressure")]
    rows = ingest.accepted(ingest.with_parsed_body(messages)).select(
        jf.field_text(msg, "Patient_ID", (jf.STRING, jf.NUMBER)).alias("Patient_ID"),
        F.struct(event.alias("EventTimestamp"), "publish_ts", "message_id", *measures, alerts.rule_score(alerts.scoring_inputs(msg)).alias("RiskScore")).alias("reading"))
    return rows.filter("Patient_ID is not null and reading.EventTimestamp is not null").groupBy("Patient_ID").agg(F.max("reading").alias("newest"))


def start_patient_board(messages: DataFrame, board_dir: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep a board of newest readings while messages stream in.

    Spark's state store holds one reading per patient, without a time limit for late ones. Each
    batch stores the patients that changed; the checkpoint lets a restart go on with the same board."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, board_dir, batch_id)

    writer = newest_readings(messages).writeStream.outputMode("update").foreachBatch(batch)
    return trigger.apply(writer.option("checkpointLocation", checkpoint)).start()


def read_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The board as of the last batch: of each patient the newest stored reading."""
    newest = read_batches(spark, board_dir, _NEWEST).groupBy("Patient_ID").agg(F.max("newest").alias("newest"))
    return newest.select("Patient_ID", *[f"newest.{c}" for c in BOARD.fieldNames()[1:]])


# --- silver stream ------------------------------------------------------------

def start_silver_stream(bronze_stream: DataFrame, silver: AppendTable, checkpoint: str,
                        trigger: Trigger = Trigger(), now: datetime | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Refresh silver from a bronze stream. Each micro-batch appends the
    extracted rows whose key silver lacks, probing silver as left by earlier
    batches; a replayed batch ignores its own earlier attempt."""
    def batch(df: DataFrame, batch_id: int) -> None:
        load_id = batch_name(df, batch_id)
        stamp = tf.now_literal(now)
        candidates = medallion.silver_candidates(df, stamp)
        silver.append(medallion.new_by_key(candidates, silver.read(exclude_load=load_id)), load_id)

    writer = bronze_stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def failures(queries: dict[str, StreamingQuery]) -> dict[str, StreamingQueryException]:
    """Wait for every query to end, whatever becomes of the others; those that failed, by name."""
    failed = {}
    for name, query in queries.items():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            logging.getLogger(__name__).error("streaming query %s failed: %s", name, error)
            failed[name] = error
    return failed


__all__ = [
    "Trigger", "start_bronze_ingest", "start_alert_stream", "start_notifications",
    "start_topic_notifications", "start_silver_stream", "read_batches", "read_alert_topic",
    "read_outbox", "run_to_end", "failures", "RowsRead", "REJECTS", "BRONZE", "SILVER", "E2E_OUTBOX",
]
