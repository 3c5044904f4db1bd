"""Streaming jobs: stream output equals batch output, restarts neither lose nor repeat rows."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from vitalflow import queries as q
from vitalflow.operators import alerts, ingest
from vitalflow.sources import schemas
from vitalflow.sources.tables import read_named, stream_source, table_path
from vitalflow.streaming import jobs


def _split_into_landing(spark, src_dir, name, schema, landing, parts):
    """Copy one table into a landing folder as several files (one per micro-batch)."""
    df = read_named(spark, src_dir, name, schema).orderBy("message_id" if "message_id" in schema.fieldNames() else schema.fieldNames()[0])
    rows = df.collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{landing}/tmp{i}")
        for f in os.listdir(f"{landing}/tmp{i}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{landing}/tmp{i}/{f}", f"{landing}/in/part{i}.parquet")


def test_alert_stream_equals_batch_and_survives_restart(spark, small_dir, tmp_path):
    landing = str(tmp_path)
    os.makedirs(f"{landing}/in")
    _split_into_landing(spark, small_dir, "reading_messages", schemas.READING_MESSAGES, landing, 3)
    source = stream_source(spark, f"{landing}/in", schemas.READING_MESSAGES, max_files_per_trigger=1)
    topic, ck = f"{landing}/topic", f"{landing}/ck"
    first = jobs.start_alert_stream(source, topic, ck)
    jobs.run_to_end(first)
    assert len(first.recentProgress) >= 3
    # a restart from the same checkpoint adds nothing
    jobs.run_to_end(jobs.start_alert_stream(source, topic, ck))
    streamed = jobs.read_alert_topic(spark, topic)
    batch = alerts.high_risk_alerts(read_named(spark, small_dir, "reading_messages", schemas.READING_MESSAGES))
    key = ["Patient_ID", "RiskScore", "EventTimestamp"]
    got = sorted(map(tuple, streamed.select(*key).fillna("~").collect()))
    # arrival-time fallbacks differ between runs, so compare those rows by count only
    want_fixed = batch.select(*key).fillna("~")
    assert len(got) == batch.count()
    assert streamed.select("ingestion_id").distinct().count() == streamed.count()
    fixed = sorted(map(tuple, want_fixed.filter(F.col("EventTimestamp").rlike("^[0-9]{4}-")).collect()))
    assert set(fixed) <= set(got)


def test_bronze_stream_equals_batch(spark, odd_dir, tmp_path):
    landing = str(tmp_path)
    os.makedirs(f"{landing}/in")
    _split_into_landing(spark, odd_dir, "reading_messages", schemas.READING_MESSAGES, landing, 2)
    source = stream_source(spark, f"{landing}/in", schemas.READING_MESSAGES, max_files_per_trigger=1)
    reads, kept = jobs.RowsRead(), "spark.sql.streaming.numRecentProgressUpdates"
    spark.streams.addListener(reads)
    spark.conf.set(kept, "1")  # fewer than there are batches
    query = jobs.start_bronze_ingest(source, f"{landing}/bronze", f"{landing}/rejects", f"{landing}/ck")
    jobs.run_to_end(query)
    spark.conf.unset(kept)
    jobs.run_to_end(jobs.start_bronze_ingest(source, f"{landing}/bronze", f"{landing}/rejects", f"{landing}/ck"))
    streamed = jobs.read_batches(spark, f"{landing}/bronze", schemas.BRONZE)
    rejects = jobs.read_batches(spark, f"{landing}/rejects", jobs.REJECTS)
    msgs = read_named(spark, odd_dir, "reading_messages", schemas.READING_MESSAGES)
    assert streamed.count() == ingest.bronze_envelope(msgs).count()
    assert streamed.count() + rejects.count() == msgs.count()
    batch_rejects = sorted(map(tuple, ingest.bronze_rejects(msgs).select("message_id", "reason").collect()))
    assert sorted(map(tuple, rejects.select("message_id", "reason").collect())) == batch_rejects
    assert reads.rows(query) == msgs.count()
    spark.streams.removeListener(reads)


def test_notification_stream_matches_render(spark, odd_dir):
    outbox = q.notification_stream(spark, odd_dir)
    rendered = alerts.render_notifications(alerts.decode_envelopes(
        read_named(spark, odd_dir, "alert_envelopes", schemas.ALERT_ENVELOPES)))
    assert sorted(map(tuple, outbox.collect())) == sorted(map(tuple, rendered.collect()))


def test_end_to_end_one_notification_per_alert(spark, small_dir):
    out = q.end_to_end_alerting(spark, small_dir)
    n_alerts = alerts.high_risk_alerts(read_named(spark, small_dir, "reading_messages", schemas.READING_MESSAGES)).count()
    assert out.count() == n_alerts
    row = out.filter(F.col("Patient_ID").isNotNull()).first()
    assert row.subject.startswith(f"ALERT: Patient {row.Patient_ID} high risk ")
    assert "\n\nIngestion ID: " in row.body


def test_bronze_stream_deals_a_large_file_to_many_tasks(spark, small_dir, tmp_path):
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    source = stream_source(spark, table_path(small_dir, "reading_messages"), schemas.READING_MESSAGES)
    try:
        for name in sizes:
            spark.conf.set(name, "4k")
        jobs.run_to_end(jobs.start_bronze_ingest(source, str(tmp_path / "bronze"), str(tmp_path / "rejects"), str(tmp_path / "check")))
    finally:
        for name in sizes:
            spark.conf.unset(name)
    bronze = jobs.read_batches(spark, str(tmp_path / "bronze"), schemas.BRONZE)
    parts = [r["count"] for r in bronze.groupBy(F.input_file_name()).count().collect()]
    assert len(parts) > 3 and max(parts) < sum(parts) / 2


@pytest.mark.parametrize("name", ["ingest_to_gold", "stream_fanout"])
def test_ingest_keeps_a_large_file_in_many_parts(spark, small_dir, monkeypatch, name):
    parts, held = [], jobs.held

    def counted(rows):
        kept = held(rows)
        kept.count()
        parts.append(kept.rdd.getNumPartitions())
        return kept

    monkeypatch.setattr(jobs, "held", counted)
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    try:
        for size in sizes:
            spark.conf.set(size, "4k")
        getattr(q, name)(spark, small_dir)
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert len(parts) == 1 and parts[0] > 3


def test_single_file_streams_from_any_store(spark, small_dir):
    mount = "fs.viewfs.mounttable.store.link./in"
    spark.conf.set(mount, f"file://{small_dir}")
    try:
        got = q.bronze_ingest_stream(spark, "viewfs://store/in")
        assert got.count() == q.bronze_envelope(spark, small_dir).count()
    finally:
        spark.conf.unset(mount)


def test_fanout_reads_everything_twice(spark, small_dir):
    out = {r.consumer: r for r in q.stream_fanout(spark, small_dir).collect()}
    n = duckdb.connect().execute(f"select count(*) from '{small_dir}/reading_messages.parquet'").fetchall()[0][0]
    assert out["bronze"].messages_read == n and out["alerts"].messages_read == n
    msgs = read_named(spark, small_dir, "reading_messages", schemas.READING_MESSAGES)
    assert out["bronze"].rows_written == ingest.bronze_envelope(msgs).count()
    assert out["alerts"].rows_written == alerts.high_risk_alerts(msgs).count()


def test_failing_consumer_leaves_the_other_alone(spark, small_dir, tmp_path):
    def broken(df, batch_id):
        raise ValueError("made up for the test")

    source = stream_source(spark, table_path(small_dir, "reading_messages"), schemas.READING_MESSAGES)
    bad = source.writeStream.foreachBatch(broken).option("checkpointLocation", str(tmp_path / "bad")).trigger(availableNow=True).start()
    good = jobs.start_alert_stream(source, str(tmp_path / "topic"), str(tmp_path / "good"))
    assert set(jobs.failures({"bad": bad, "good": good})) == {"bad"}
    assert jobs.read_alert_topic(spark, str(tmp_path / "topic")).count() == q.high_risk_alerts(spark, small_dir).count()


@pytest.mark.parametrize("name", ["reading_messages", "bronze_readings"])
def test_single_file_table_streams(spark, small_dir, name):
    schema = schemas.READING_MESSAGES if name == "reading_messages" else schemas.BRONZE
    assert stream_source(spark, table_path(small_dir, name), schema).isStreaming
