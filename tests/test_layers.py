"""Stored layers: whole versions, one writer, loads read once, corrections in one step."""

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vitalflow import queries as q
from vitalflow.plans import refresh
from vitalflow.sources import schemas
from vitalflow.sources.layers import GIVEN, Layers, days_of
from vitalflow.sources.tables import stream_source
from vitalflow.sources.versions import VersionLog, VersionTaken, WriterBusy, writer_lease

NOW = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)
DAY = datetime(2026, 3, 5, 8, tzinfo=timezone.utc)


def test_versions_are_published_once(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path / "log"))
    assert log.latest() == (0, {})
    log.publish(1, {"a": 1})
    with pytest.raises(VersionTaken):
        log.publish(1, {"a": 2})
    log.publish(2, {"a": "é"})
    assert log.latest() == (2, {"a": "é"})
    assert not [f for f in os.listdir(tmp_path / "log") if f.startswith("draft")]


def test_lease_refuses_a_second_writer_until_it_ends(spark, tmp_path):
    with writer_lease(spark, str(tmp_path)), pytest.raises(WriterBusy):
        with writer_lease(spark, str(tmp_path)):
            pass
    with writer_lease(spark, str(tmp_path), seconds=0), writer_lease(spark, str(tmp_path)):
        pass  # the first one had run out
    with writer_lease(spark, str(tmp_path)):
        pass


def test_days_of_new_silver_rows_are_not_read_again(spark, small_dir, tmp_path, monkeypatch):
    layers, scanned = Layers(spark, str(tmp_path), small_dir), []
    monkeypatch.setattr(refresh, "days_of", lambda rows: scanned.extend(rows.inputFiles()) or days_of(rows))
    silver = refresh.medallion_refresh(layers, NOW).silver_rows
    assert scanned and not set(scanned) & set(silver.inputFiles())
    [load] = [x for x in layers.latest()[1]["silver"]["loads"] if x != GIVEN]
    assert sorted(layers.days_written("silver", load)) == sorted(days_of(silver))


def test_refresh_is_refused_while_another_runs(spark, small_dir, tmp_path):
    layers = Layers(spark, str(tmp_path), small_dir)
    with layers.writer(), pytest.raises(WriterBusy):
        refresh.medallion_refresh(layers)


def test_a_run_that_fails_changes_nothing(spark, small_dir, tmp_path, monkeypatch):
    layers = Layers(spark, str(tmp_path), small_dir)
    with monkeypatch.context() as patch:
        patch.setattr(VersionLog, "publish", lambda self, number, state: (_ for _ in ()).throw(OSError("made up for the test")) if "silver" in state else publish(self, number, state))
        with pytest.raises(OSError):
            refresh.medallion_refresh(layers)
    assert layers.latest()[0] == 0
    assert refresh.medallion_refresh(layers).silver_rows.count() > 0


publish = VersionLog.publish


def test_keys_are_looked_up_in_the_days_of_a_load(spark, small_dir, tmp_path):
    layers = Layers(spark, str(tmp_path), small_dir)
    refresh.medallion_refresh(layers)
    plan = layers.read("silver", days=[DAY.date()])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan and "PushedFilters: [IsNotNull(EventTimestamp), GreaterThanOrEqual(EventTimestamp" in plan
    whole = layers.read("silver").filter(F.to_date("EventTimestamp") == F.lit(DAY.date()))
    assert layers.read("silver", days=[DAY.date()]).count() == whole.count() > 0


def reading(patient, flag, ingestion, rate=80.0, at=DAY):
    return (patient, "A", 40, "Male", rate, 120.0, 98.6, "Asthma", 0.25, None, at, flag, ingestion, at, at)


def test_corrections_replace_bad_readings(spark, tmp_path, monkeypatch):
    # Made-up readings for the test.
    def delivery(patient, rate, ingestion, minute):
        payload = ('{"Patient_ID": "%s", "Name": "a", "Age": 40, "Gender": "m", "HeartRate": %s, "BloodPressure": 120.0, "Temperature": 98.6, '
                   '"MedicalCondition": "Asthma", "RiskScore": 0.25, "EventTimestamp": "2026-03-05T08:00:00Z"}' % (patient, rate))
        return (patient, DAY, payload, ingestion, DAY.replace(minute=minute), DAY)

    data_dir = str(tmp_path / "data")
    silver = [reading("bad", "INVALID", "1", 300.0), reading("bad", "INVALID", "2", 300.0), reading("good", "VALID", "3"), reading("mixed", "INVALID", "4", 300.0),
              reading("mixed", "VALID", "5"), reading("hopeless", "INVALID", "6", 300.0), reading("known", "INVALID", "7", 300.0), reading("bad", "INVALID", "8", 300.0, DAY.replace(day=6))]
    bronze = [delivery("bad", 81.0, "a", 1), delivery("bad", 82.0, "b", 2), delivery("bad", 83.0, "c", 2), delivery("bad", 300.0, "d", 9), delivery("good", 84.0, "e", 1),
              delivery("mixed", 85.0, "f", 1), delivery("hopeless", 300.0, "g", 1), delivery("known", 86.0, "h", 1), delivery("new", 87.0, "i", 1)]
    for name, rows, schema in (("silver", silver, schemas.SILVER), ("gold", [reading("known", "VALID", "0")], schemas.GOLD), ("bronze", bronze, schemas.BRONZE)):
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}_readings.parquet")
    layers = Layers(spark, str(tmp_path / "store"), data_dir)

    def ids(table):
        return sorted(r[0] for r in layers.read(table).select("IngestionID").collect())

    with monkeypatch.context() as patch:  # a run that stops before its last step
        patch.setattr(VersionLog, "publish", lambda self, number, state: (_ for _ in ()).throw(OSError("made up for the test")) if "silver" in state else publish(self, number, state))
        with pytest.raises(OSError):
            refresh.reload_corrections(layers)
    assert ids("silver") == list("12345678") and ids("gold") == ["0"]

    found = refresh.reload_corrections(layers, NOW)
    assert sorted((r.Patient_ID, r.IngestionID, r.HeartRate, r.ProcessingTS.timestamp()) for r in found.collect()) == [("bad", "c", 83.0, NOW.timestamp()), ("known", "h", 86.0, NOW.timestamp())]
    assert ids("silver") == sorted("34568ch") and ids("gold") == ["0", "c"]
    assert refresh.reload_corrections(layers).count() == 0
    # What waited for gold before still gets there, and nothing twice.
    assert sorted(r.IngestionID for r in refresh.medallion_refresh(layers).gold_rows.collect()) == ["3", "5", "i"]
    assert refresh.reload_corrections(layers).count() == 0 and refresh.medallion_refresh(layers).appended().count() == 0


def test_named_jobs(spark, odd_dir):
    gold = q.ingest_to_gold(spark, odd_dir, NOW)
    assert gold.columns == [c for c in schemas.SILVER_COLUMNS if c != "IngestionID"]
    fixed = q.reload_corrections(spark, odd_dir, NOW)
    assert fixed.count() == fixed.select(*schemas.READING_KEY).distinct().count() > 0
    assert fixed.filter("DataQualityFlag != 'VALID'").count() == 0
