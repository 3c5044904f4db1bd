"""Episodes, latency, the patient board and audits against plain Python on the same tables."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from vitalflow import queries as q
from vitalflow.operators import alerts, models, reports
from vitalflow.plans import modeling
from vitalflow.sources import schemas
from vitalflow.sources.tables import read_named, stream_source
from vitalflow.streaming import jobs

NOW = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def messages_of(spark, data_dir):
    return read_named(spark, data_dir, "reading_messages", schemas.READING_MESSAGES)


def landing(messages, folder, parts):
    """The messages, shuffled, as several files."""
    messages.orderBy(F.xxhash64("message_id", F.lit(7))).repartition(parts).write.parquet(folder)
    return stream_source(messages.sparkSession, folder, schemas.READING_MESSAGES, max_files_per_trigger=1)


def episodes_by_hand(rows, gap, threshold=0.8):
    found = {}
    for r in rows:
        body = bf.parse_object(bytes(r.body))[0]
        if body is not None and bf.rule_score(body) >= threshold:
            found[r.message_id] = (bf.scalar_text(body, "Patient_ID"), r.publish_ts, bf.rule_score(body))
    by_patient = defaultdict(list)
    for patient, at, risk in found.values():
        by_patient[patient].append((at, risk))
    out = []
    for patient, own in by_patient.items():
        runs = []
        for at, risk in sorted(own):
            if runs and at - runs[-1][-1][0] <= gap:
                runs[-1].append((at, risk))
            else:
                runs.append([(at, risk)])
        out += [(patient, run[0][0], run[-1][0], len(run), max(risk for _, risk in run)) for run in runs]
    return Counter(out)


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(hours=9), timedelta(0)])
def test_episodes_equal_plain_python(spark, data_dir, gap):
    got = q.alert_episodes(spark, data_dir, threshold=0.5, gap=gap).collect()
    assert Counter(map(tuple, got)) == episodes_by_hand(messages_of(spark, data_dir).collect(), gap, 0.5)


def test_an_alert_after_exactly_the_gap_still_belongs(spark):
    # Made-up readings for the test.
    start, gap = datetime(2026, 3, 5, 8, 0, 0, 1), timedelta(minutes=30)

    def message(number, patient, at):
        return number, at, bytearray(json.dumps({"Patient_ID": patient, "HeartRate": 130, "BloodPressure": 170, "MedicalCondition": "Cardiac"}).encode())

    late = start + gap + gap + timedelta(microseconds=1)
    rows = [message(1, "a", start), message(2, "a", start + gap), message(2, "a", start + gap), message(3, "a", late), message(4, None, start), message(5, None, start)]
    got = alerts.alert_episodes(spark.createDataFrame(rows, schemas.READING_MESSAGES).repartition(4)).collect()
    assert {(r.Patient_ID, r.episode_start, r.episode_end, r.alerts) for r in got} == {("a", start, start + gap, 2), ("a", late, late, 1), (None, start, start, 2)}


def test_latency_counts_each_notification_once(spark, data_dir, tmp_path):
    messages, run = messages_of(spark, data_dir), str(tmp_path)
    source = landing(messages, f"{run}/in", 3)
    want = alerts.high_risk_alerts(messages).join(messages.select("message_id", "publish_ts").distinct(), "message_id").collect()
    for _ in range(2):  # the second run finds nothing new
        jobs.run_to_end(jobs.start_timed_alerts(source, f"{run}/alerts", f"{run}/a"))
        query = jobs.start_timed_notifications(spark, f"{run}/alerts", f"{run}/outbox", f"{run}/latency", f"{run}/b", now=NOW)
        jobs.run_to_end(query)
    got = jobs.read_batches(spark, f"{run}/latency", jobs.LATENCY).collect()
    latency = [(NOW.replace(tzinfo=None) - r.publish_ts).total_seconds() for r in want]
    assert sum(r.notifications for r in got) == len(want) == jobs.read_batches(spark, f"{run}/outbox", jobs.TIMED_OUTBOX).count()
    assert max(r.max_latency_s for r in got) == pytest.approx(max(latency))
    assert sum(r.avg_latency_s * r.notifications for r in got) == pytest.approx(sum(latency))
    assert sum(r.late for r in got) == sum(x >= 5 for x in latency) and len({r.batch_id for r in got}) == len(got)


def test_latency_query(spark, small_dir):
    got = q.alert_latency(spark, small_dir)
    assert got.columns == jobs.LATENCY.fieldNames()
    assert got.agg(F.sum("notifications")).first()[0] == q.high_risk_alerts(spark, small_dir).count()


def board_by_hand(rows):
    best = {}
    for r in rows:
        body = bf.parse_object(bytes(r.body))[0]
        patient = None if body is None or isinstance(body.get("Patient_ID"), bool) else bf.scalar_text(body, "Patient_ID")
        if patient is None:
            continue
        at = bf.parse_lenient(body["DateOfAdmission"]) if bf.admission_given(body) else r.publish_ts.replace(tzinfo=timezone.utc)
        if at is not None:
            rate, pressure = (bf.safe_double(bf.scalar_text(body, name)) for name in ("HeartRate", "BloodPressure"))
            best[patient] = max(best.get(patient, ((datetime.min.replace(tzinfo=timezone.utc),),)), ((at, r.publish_ts, r.message_id), str(rate), str(pressure), bf.rule_score(body)))
    return {p: (b[0][0].replace(tzinfo=None), *b[1:]) for p, b in best.items()}


def test_board_has_newest_readings_in_any_order(spark, data_dir, tmp_path):
    messages, run = messages_of(spark, data_dir), str(tmp_path)
    late, early = (messages.filter(f"message_id % 3 {sign} 0") for sign in ("=", "!="))
    source = landing(early, f"{run}/in", 3)
    first = jobs.start_patient_board(source, f"{run}/board", f"{run}/check")
    jobs.run_to_end(first)
    assert len(first.recentProgress) >= 3
    late.unionByName(early.limit(50)).coalesce(1).write.mode("append").parquet(f"{run}/in")
    jobs.run_to_end(jobs.start_patient_board(source, f"{run}/board", f"{run}/check"))
    got = {r[0]: (r[1], str(r[2]), str(r[3]), r[4]) for r in jobs.read_board(spark, f"{run}/board").collect()}
    assert got == board_by_hand(messages.collect())


def test_a_backlog_runs_in_several_batches(spark, small_dir, tmp_path):
    messages = messages_of(spark, small_dir)
    messages.repartition(4).write.parquet(str(tmp_path / "in"))
    source = stream_source(spark, str(tmp_path / "in"), schemas.READING_MESSAGES, max_bytes_per_trigger=1)
    query = jobs.start_bronze_ingest(source, str(tmp_path / "bronze"), str(tmp_path / "rejects"), str(tmp_path / "check"))
    jobs.run_to_end(query)
    assert len(query.recentProgress) >= 4
    assert jobs.read_batches(spark, str(tmp_path / "bronze"), schemas.BRONZE).count() == q.bronze_envelope(spark, small_dir).count()


def test_reconciliation_equals_plain_python(spark, data_dir):
    bronze, silver, gold = (f(spark, data_dir) for f in (q.bronze, q.silver, q.gold))
    keys = Counter()
    for r in bronze.select("payload").collect():
        fields = bf.silver_fields(r.payload)
        at = fields["EventTimestamp"]
        keys[(fields["Patient_ID"], at.replace(tzinfo=None)) if fields["Patient_ID"] is not None and at is not None else (None, None)] += 1
    rows = {t: Counter((r.Patient_ID, r.EventTimestamp) for r in df.collect()) for t, df in (("silver", silver), ("gold", gold))}
    valid = {(r.Patient_ID, r.EventTimestamp) for r in silver.filter("DataQualityFlag = 'VALID'").collect()}
    want = set()
    for key, n in keys.items():
        s, g = rows["silver"][key], rows["gold"][key]
        want.add((*key, n, s, g, "no_key" if key[1] is None else "in_gold" if g else "waiting_gold" if key in valid else "invalid" if s else "waiting_silver"))
    got = q.layer_reconciliation(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sum(r.bronze_rows for r in got) == bronze.count()


def test_quality_report_has_all_measures_every_day(spark, data_dir):
    got = q.quality_report(spark, data_dir).collect()
    days = {r[0] for r in reports.with_day(q.silver(spark, data_dir)).select("day").distinct().collect()}
    assert {(r.day, r.measure) for r in got} == {(d, m) for d in days for m in ("Age", *models.MEASURES)} and len(got) == 5 * len(days)
    assert any(r.missing == 0 for r in got) and all(r.missing + r.out_of_range <= r.readings for r in got)


def test_backtest_knows_only_earlier_days(spark, data_root):
    gold = q.gold(spark, f"{data_root}/sf0.01")
    got = modeling.forecast_backtest(gold, h=2, test_days=3).collect()
    frame = [(r.day + timedelta(days=2), r.label) for r in models.forecast_labels(models.daily_means(gold), 2).collect()]
    latest = sorted({day for day, _ in frame})[-3:]
    assert sorted(r.target_day for r in got) == latest
    for r in got:
        assert r.n_train == sum(day <= r.target_day - timedelta(days=2) for day, _ in frame)
        assert r.n_eval == sum(day == r.target_day for day, _ in frame)
        assert r.mae <= r.rmse
    assert sum(r.rmse**2 * r.n_eval for r in got) < sum(r.baseline_rmse**2 * r.n_eval for r in got)
    assert modeling.forecast_backtest(gold.limit(0)).count() == 0


def test_a_failed_save_leaves_the_model_in_service(spark, small_dir, tmp_path):
    snapshot = modeling.feature_snapshot(q.gold(spark, small_dir))
    store, model = modeling.ModelStore(spark, str(tmp_path)), models.fit_regressor(snapshot, "HeartRate", max_iter=2)
    assert not store.has("m")
    store.save(model, "m")

    class Broken:
        def save(self, path):
            model.stages[0].save(f"{path}/part")
            raise OSError("made up for the test")

    with pytest.raises(OSError):
        store.save(Broken(), "m")
    rows = models.predict(store.load("m"), snapshot, "HeartRate").select("predicted_HeartRate").collect()
    assert rows == models.predict(model, snapshot, "HeartRate").select("predicted_HeartRate").collect()
    store.save(models.fit_regressor(snapshot, "HeartRate", max_iter=1), "m")
    assert store.load("m").stages[1].getNumTrees == 1
