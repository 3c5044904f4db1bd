"""Named queries of the vitals service, each a function of ``(spark, data_dir)``.

``data_dir`` holds the service's tables as ``<name>.parquet``:
``reading_messages``, ``bronze_readings``, ``silver_readings``,
``gold_readings`` and ``alert_envelopes``. Queries that write (refreshes,
streams, model stores, stored reports) do so under the session's shared
checkpoint folder, in a fresh run folder or, for models and per-run tables,
in a folder named after the data directory; the given tables are only read.
Each function returns a DataFrame and leaves collecting it to the caller.
"""

from __future__ import annotations

import secrets
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import codec
from vitalflow.functions import json as jf
from vitalflow.functions import time as tf
from vitalflow.operators import alerts, ingest, models, reports
from vitalflow.plans import modeling, refresh, trends
from vitalflow.sources import schemas
from vitalflow.sources.layers import Layers
from vitalflow.sources.tables import AppendTable, data_key, new_run_dir, read_named, stream_source, table_path, work_root
from vitalflow.streaming import jobs


# --- table access -------------------------------------------------------------

def new_run_id() -> str:
    return tf.utc_now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "reading_messages", schemas.READING_MESSAGES)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "bronze_readings", schemas.BRONZE)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "silver_readings", schemas.SILVER)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "gold_readings", schemas.GOLD)


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "alert_envelopes", schemas.ALERT_ENVELOPES)


def model_store(spark: SparkSession, data_dir: str) -> modeling.ModelStore:
    return modeling.ModelStore(spark, f"{work_root(spark)}/vitalflow/models/{data_key(data_dir)}")


def shared_table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{work_root(spark)}/vitalflow/tables/{data_key(data_dir)}/{name}"


# --- alerting -----------------------------------------------------------------

def high_risk_alerts(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Delivered readings whose rule score reaches ``threshold``, as one batch."""
    return alerts.high_risk_alerts(messages(spark, data_dir), threshold, now)


def vitals_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring inputs of each accepted message, unusable values read as zero or empty."""
    return alerts.vitals_defaults(messages(spark, data_dir))


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight rule score of each accepted message."""
    return alerts.rule_risk_score(messages(spark, data_dir))


def alert_filter(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted messages whose rule score reaches ``threshold``."""
    return alerts.alert_filter(messages(spark, data_dir), threshold)


def alert_payload(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Each alert as the four-field JSON text of the alert topic."""
    return alerts.alert_payload(messages(spark, data_dir), threshold, now)


def reported_risk_alerts(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Readings whose own reported risk score reaches ``threshold``."""
    return alerts.reported_risk_alerts(messages(spark, data_dir), threshold, now)


def alert_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushed alert envelopes unwrapped into alert fields, non-JSON text kept as raw."""
    return alerts.decode_envelopes(envelopes(spark, data_dir))


def alert_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification subject and body of each decodable envelope."""
    return alerts.render_notifications(alerts.decode_envelopes(envelopes(spark, data_dir)))


def alert_stream(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Score the reading stream and publish an alert text per alert; returns the
    published alerts read back from the topic."""
    run = new_run_dir(spark, "alert_stream")
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    q = jobs.start_alert_stream(source, f"{run}/alerts", f"{run}/checkpoints/alerts", threshold=threshold, now=now)
    jobs.run_to_end(q)
    return jobs.read_alert_topic(spark, f"{run}/alerts")


def notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the stream of pushed alerts into outbox rows (undecodable ones to rejects)."""
    run = new_run_dir(spark, "notification_stream")
    source = stream_source(spark, table_path(data_dir, "alert_envelopes"), schemas.ALERT_ENVELOPES)
    q = jobs.start_notifications(source, f"{run}/outbox", f"{run}/rejects", f"{run}/checkpoints/notify")
    jobs.run_to_end(q)
    return jobs.read_outbox(spark, f"{run}/outbox")


def end_to_end_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings -> alert topic -> push envelopes -> notification outbox, as two streams."""
    run = new_run_dir(spark, "end_to_end_alerting")
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    jobs.run_to_end(jobs.start_alert_stream(source, f"{run}/alerts", f"{run}/checkpoints/alerts"))
    jobs.run_to_end(jobs.start_topic_notifications(spark, f"{run}/alerts", f"{run}/outbox",
                                                   f"{run}/checkpoints/outbox"))
    return spark.read.schema(jobs.E2E_OUTBOX).parquet(f"{run}/outbox")


def alert_episodes(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each patient's successive alerts as episodes, so that a crisis is one entry."""
    return alerts.alert_episodes(messages(spark, data_dir), threshold, gap)


def alert_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages would alert at each threshold, and how well that agrees with their reported risk."""
    return alerts.threshold_review(messages(spark, data_dir))


def alert_delivery_report(spark: SparkSession, data_dir: str, limit: timedelta = timedelta(seconds=5)) -> DataFrame:
    """Daily figures of delivered alerts: new, repeated, unreadable, and how old the news was."""
    return alerts.delivery_report(envelopes(spark, data_dir), limit)


def alert_latency(spark: SparkSession, data_dir: str, threshold: float = alerts.DEFAULT_THRESHOLD, now: datetime | None = None) -> DataFrame:
    """Time from publishing a reading to its notification in the outbox, per micro-batch of two chained streams."""
    run = new_run_dir(spark, "alert_latency")
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    jobs.run_to_end(jobs.start_timed_alerts(source, f"{run}/alerts", f"{run}/checkpoints/alerts", threshold=threshold))
    jobs.run_to_end(jobs.start_timed_notifications(spark, f"{run}/alerts", f"{run}/outbox", f"{run}/latency", f"{run}/checkpoints/outbox", now=now))
    return jobs.read_batches(spark, f"{run}/latency", jobs.LATENCY)


def patient_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board of each patient's newest reading and rule score, kept while readings stream in."""
    run = new_run_dir(spark, "patient_board_stream")
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    jobs.run_to_end(jobs.start_patient_board(source, f"{run}/board", f"{run}/checkpoints/board"))
    return jobs.read_board(spark, f"{run}/board")


# --- functions over payloads and messages ---------------------------------------


def fn_lower_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each accepted message's condition names a scoring keyword."""
    return alerts.condition_matches(messages(spark, data_dir))


# Event-time text and the bronze scan in SQL, used to check the queries.
EVENT_TIME_TEXT_SQL = """
SELECT IngestionID, strftime(timezone('UTC', EventTimestamp), '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time_text
FROM bronze_readings
"""

BRONZE_TABLE_SCAN_SQL = """
SELECT Patient_ID, EventTimestamp, payload, IngestionID, IngestionTS, ProcessingTS FROM bronze_readings
"""


def fn_format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze event times rendered as ISO UTC text with six fraction digits."""
    return bronze(spark, data_dir).select("IngestionID", tf.format_utc(F.col("EventTimestamp")).alias("event_time_text"))


def fn_current_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows stamped with the time the job runs."""
    return bronze(spark, data_dir).select("IngestionID", F.current_timestamp().alias("ProcessingTS"))


def fn_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh random identifier per bronze row."""
    return bronze(spark, data_dir).select("IngestionID", codec.random_uuid().alias("new_id"))


def fn_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver row as a JSON object that keeps null fields."""
    rows = silver(spark, data_dir)
    fields = [tf.format_utc(F.col(f.name)).alias(f.name) if f.name in ("DateOfAdmission", "EventTimestamp", "IngestionTS", "ProcessingTS")
              else F.col(f.name) for f in schemas.SILVER.fields]
    return rows.select("IngestionID", jf.to_json_keep_nulls(F.struct(*fields)).alias("json"))


def fn_drop_private_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of each accepted message without the private ``_`` ones."""
    return ingest.drop_private_keys(messages(spark, data_dir))


def fn_decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope's base64 data decoded as UTF-8 text, null when it cannot be."""
    return alerts.decoded_text(envelopes(spark, data_dir))


def fn_format_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification text of each decodable envelope (string interpolation)."""
    return alerts.render_notifications(alerts.decode_envelopes(envelopes(spark, data_dir))).select(
        "envelope_id", "subject", "body")


# --- ingest -----------------------------------------------------------------------

def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered body is one JSON object, its key count and patient id."""
    return ingest.parse_messages(messages(spark, data_dir))


def drop_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages whose body is one JSON object."""
    return ingest.drop_unparseable(messages(spark, data_dir))


def ingestion_metadata(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Random ingestion id and arrival time of each accepted message."""
    return ingest.ingestion_metadata(messages(spark, data_dir), now)


def event_time_fallback(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Event time text: the admission time, or the arrival time when missing."""
    return ingest.event_time_fallback(messages(spark, data_dir), now)


def bronze_envelope(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Accepted messages shaped into the six bronze columns, as a batch."""
    return ingest.bronze_envelope(messages(spark, data_dir), now)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages the ingest refuses, with the reason."""
    return ingest.bronze_rejects(messages(spark, data_dir))


def bronze_ingest_stream(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Land the reading stream in bronze (rejects quarantined); returns the bronze rows written."""
    run = new_run_dir(spark, "bronze_ingest_stream")
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    q = jobs.start_bronze_ingest(source, f"{run}/bronze", f"{run}/rejects", f"{run}/checkpoints/bronze", now=now)
    jobs.run_to_end(q)
    return jobs.read_batches(spark, f"{run}/bronze", schemas.BRONZE)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and alerting as two independent consumers of one stream; one row per consumer.

    A consumer that fails is logged and gives no row; the other one runs to its end."""
    run = new_run_dir(spark, "stream_fanout")
    reads = jobs.RowsRead()
    spark.streams.addListener(reads)
    path = table_path(data_dir, "reading_messages")
    q_bronze = jobs.start_bronze_ingest(stream_source(spark, path, schemas.READING_MESSAGES),
                                        f"{run}/bronze", f"{run}/rejects", f"{run}/checkpoints/bronze")
    q_alerts = jobs.start_alert_stream(stream_source(spark, path, schemas.READING_MESSAGES),
                                       f"{run}/alerts", f"{run}/checkpoints/alerts")
    failed = jobs.failures({"bronze": q_bronze, "alerts": q_alerts})
    rows = []
    if "bronze" not in failed:
        rows.append(("bronze", reads.rows(q_bronze), jobs.read_batches(spark, f"{run}/bronze", schemas.BRONZE).count()))
    if "alerts" not in failed:
        rows.append(("alerts", reads.rows(q_alerts), jobs.read_alert_topic(spark, f"{run}/alerts").count()))
    spark.streams.removeListener(reads)
    return spark.createDataFrame(rows, "consumer string, messages_read bigint, rows_written bigint")


def bronze_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table with its declared schema (missing reads as empty)."""
    return bronze(spark, data_dir)


# --- medallion --------------------------------------------------------------------

def _layers(spark: SparkSession, data_dir: str, label: str) -> Layers:
    """A fresh store on top of the given tables."""
    return Layers(spark, new_run_dir(spark, label), data_dir)


def medallion_refresh(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """One refresh: new bronze readings into silver, new valid silver rows into gold,
    feature view replaced; returns the appended rows."""
    return refresh.medallion_refresh(_layers(spark, data_dir, "medallion_refresh"), now).appended()


def medallion_refresh_dedup(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """The refresh with deduplication of candidate silver rows switched on."""
    return refresh.medallion_refresh(_layers(spark, data_dir, "medallion_refresh_dedup"), now, dedup=True).appended()


def ingest_to_gold(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Append the delivered messages to bronze, then load all that is new into silver and gold; returns the gold
    rows appended, without their random ingestion ids."""
    source = stream_source(spark, table_path(data_dir, "reading_messages"), schemas.READING_MESSAGES)
    return refresh.ingest_to_gold(_layers(spark, data_dir, "ingest_to_gold"), source, now).gold_rows.drop("IngestionID")


def reload_corrections(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Replace readings that were first loaded in a bad version by a valid delivery; returns the corrections."""
    return refresh.reload_corrections(_layers(spark, data_dir, "reload_corrections"), now)


def _append(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` as a load of table ``name`` and read that load back."""
    table = AppendTable(spark, rows.schema, f"{new_run_dir(spark, 'append')}/{name}", table_path(data_dir, name))
    load_id = uuid.uuid4().hex[:12]
    table.append(rows, load_id)
    return table.load(load_id)


def silver_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver from bronze read as a stream; returns the rows appended.

    Each batch reads silver's keys anew, so a backlog is taken in batches of a size, not file by file."""
    run = new_run_dir(spark, "silver_stream_refresh")
    silver_t = AppendTable(spark, schemas.SILVER, f"{run}/silver", table_path(data_dir, "silver_readings"))
    source = stream_source(spark, table_path(data_dir, "bronze_readings"), schemas.BRONZE)
    jobs.run_to_end(jobs.start_silver_stream(source, silver_t, f"{run}/checkpoints/silver"))
    return silver_t.loads()


# --- models -----------------------------------------------------------------------


def _train_one(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    snapshot = modeling.feature_snapshot(gold(spark, data_dir))
    fits = modeling.train_models(snapshot, model_store(spark, data_dir), [target])
    return modeling.training_report(fits, snapshot)


def train_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the heart-rate regressor; report held-out error against the mean."""
    return _train_one(spark, data_dir, "HeartRate")


def train_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the blood-pressure regressor; report held-out error against the mean."""
    return _train_one(spark, data_dir, "BloodPressure")


def train_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the temperature regressor; report held-out error against the mean."""
    return _train_one(spark, data_dir, "Temperature")


def train_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the risk-score regressor; report held-out error against the mean."""
    return _train_one(spark, data_dir, "RiskScore")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the four regressors from gold, save them and score every feature row."""
    return modeling.train_and_score(spark, gold(spark, data_dir), model_store(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Train the four regressors, evaluate them on held-out rows and store the figures under a run id."""
    run_id = run_id or new_run_id()
    snapshot = modeling.feature_snapshot(gold(spark, data_dir))
    fits = modeling.train_models(snapshot, model_store(spark, data_dir))
    metrics = modeling.metrics_report(fits, snapshot, run_id)
    table = shared_table_dir(spark, data_dir, "model_metrics")
    modeling.write_run_partition(metrics, table)
    schema = spark.createDataFrame([], "model string, n_eval bigint, mae double, rmse double, r2 double, run_id string").schema
    return modeling.read_run(spark, table, schema, run_id).select("run_id", "model", "n_eval", "mae", "rmse", "r2")


def risk_forecast_labels(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Daily patient means paired with the mean risk ``h`` later."""
    return models.forecast_labels(models.daily_means(gold(spark, data_dir)), h)


def risk_forecast(spark: SparkSession, data_dir: str, h: int = 1) -> DataFrame:
    """Forecast each patient's mean risk ``h`` ahead from daily means."""
    daily = models.daily_means(gold(spark, data_dir)).checkpoint(eager=True)
    labelled = models.with_eval_mark(models.forecast_labels(daily, h), key=models.FORECAST_KEY)
    model = models.fit_forecast(labelled.filter(~F.col("is_eval")))
    scored = model.transform(daily)
    return scored.select("Patient_ID", "day", F.date_add(F.col("day"), h).alias("forecast_day"),
                         "avg_risk", "forecast_risk")


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the four regressors and put each into service only if it predicts no worse than the one there."""
    return modeling.model_promotion(gold(spark, data_dir), model_store(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, h: int = 1, test_days: int = 7, run_id: str | None = None) -> DataFrame:
    """Judge the risk forecast on the latest days as it would have run then; the figures are stored under a run id."""
    run_id, table = run_id or new_run_id(), shared_table_dir(spark, data_dir, "forecast_backtest")
    modeling.write_run_partition(modeling.forecast_backtest(gold(spark, data_dir), h, test_days).withColumn("run_id", F.lit(run_id)), table)
    schema = spark.createDataFrame([], modeling.BACKTEST + ", run_id string").schema
    return modeling.read_run(spark, table, schema, run_id).drop("run_id")


# --- reports ------------------------------------------------------------------------

def patient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend per patient from gold."""
    return reports.patient_trends(gold(spark, data_dir))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct patients per condition and risk band."""
    return reports.risk_levels(gold(spark, data_dir))


def risk_band_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings per condition and risk band."""
    return reports.risk_band_trends(gold(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily silver readings that lack a measure or lie outside its valid range."""
    return reports.quality_report(silver(spark, data_dir))


def research_export(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Gold readings for research, without identities or small groups."""
    return reports.research_export(gold(spark, data_dir), secret or secrets.token_hex(32), k)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every bronze reading got on its way to gold."""
    return reports.layer_reconciliation(bronze(spark, data_dir), silver(spark, data_dir), gold(spark, data_dir))


def risk_levels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk bands with an approximate distinct patient count."""
    return reports.risk_levels(gold(spark, data_dir), approximate=True)


def trend_refresh(spark: SparkSession, data_dir: str, since: datetime | None = None) -> DataFrame:
    """Store trends of the older gold rows, then recompute only the days that rows
    processed at or after ``since`` touch (default: the start of the UTC day of
    the latest processing time)."""
    g = gold(spark, data_dir)
    if since is None:
        day = g.agg(F.max(tf.utc_date(F.col("ProcessingTS"))).alias("d")).first()["d"]
        since = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) if day else datetime(1970, 1, 1, tzinfo=timezone.utc)
    store = f"{new_run_dir(spark, 'trend_refresh')}/trends"
    trends.build_trends(g.filter(F.col("ProcessingTS") < F.lit(since).cast("timestamp")), store)
    return trends.refresh_trends(spark, g, store, since)

