"""Threshold review, delivery report, model promotion and research export against plain Python."""

import hmac
from collections import defaultdict
from hashlib import sha256
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from vitalflow import queries as q
from vitalflow.operators import alerts, models, reports
from vitalflow.plans import modeling


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_threshold_review(spark, data_dir):
    found = {}
    for r in q.messages(spark, data_dir).collect():
        body = bf.parse_object(bytes(r.body))[0]
        if body is not None and bf.reported(body, "RiskScore") is not None:
            found[r.message_id] = (bf.rule_score(body), bf.reported(body, "RiskScore") >= 0.8)
    want = []
    for t in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0):
        n, good = (sum(score >= t and (risky or every) for score, risky in found.values()) for every in (True, False))
        risky = sum(risky for _, risky in found.values())
        want.append((t, n, good, risky - good, good / n if n else None, good / risky if risky else None))
    assert sorted(map(tuple, q.alert_threshold_review(spark, data_dir).collect())) == want


def test_delivery_report(spark, data_dir):
    times = {r.envelope_id: (r.received_ts, r.message and r.message.message_id) for r in q.envelopes(spark, data_dir).collect()}
    days, firsts = defaultdict(lambda: [0, 0, 0, 0, 0, []]), {}
    for r in alerts.decode_envelopes(q.envelopes(spark, data_dir)).collect():
        at, message = times[r.envelope_id]
        days[at.date()][0] += 1
        if not r.decoded or r.raw is not None:
            days[at.date()][1] += 1
            continue
        days[at.date()][3] += 1
        key = message if message is not None else r.envelope_id
        firsts[key] = min(firsts.get(key, (at, r.envelope_id, r.EventTimestamp)), (at, r.envelope_id, r.EventTimestamp), key=lambda x: x[:2])
    for at, _, text in firsts.values():
        day, event = days[at.date()], None if text is None else bf.parse_lenient(text)
        day[2], day[3] = day[2] + 1, day[3] - 1
        if event is not None:
            delay = (at - event.replace(tzinfo=None)).total_seconds()
            day[4] += delay >= 5
            day[5].append(delay)
    got = {r.day: tuple(r)[1:] for r in q.alert_delivery_report(spark, data_dir).collect()}
    assert {d: (*v[:5], pytest.approx(median(v[5])) if v[5] else None) for d, v in days.items()} == got


def test_promotion_keeps_the_better_model_in_service(spark, data_root, tmp_path):
    gold, store = q.gold(spark, f"{data_root}/sf0.01"), modeling.ModelStore(spark, str(tmp_path))
    runs = [{r.model: r for r in modeling.model_promotion(gold, store, max_iter=n).collect()} for n in (4, 1, 4)]
    name = models.MODEL_NAMES["HeartRate"]
    first, worse, same = (run[name] for run in runs)
    assert first.published and first.rmse_current is None and first.rmse_new < first.baseline_rmse
    assert first.n_train + first.n_eval == gold.count()
    assert not worse.published and worse.rmse_new > worse.rmse_current == pytest.approx(first.rmse_new)
    assert same.published and store.service(name)[1] == same.version
    assert len({r.version for run in runs for r in run.values()}) == 12
    assert [store.load(name, r.version).stages[1].getNumTrees for r in (first, worse)] == [4, 1]


def test_research_export_has_no_small_groups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    gold, got = q.gold(spark, data_dir), q.research_export(spark, data_dir, secret="made up for the test").cache()
    again = q.research_export(spark, data_dir, secret="made up for the test")
    assert got.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, again.collect()))
    for group in (["Gender", "age_from"], ["condition"]):
        small = got.groupBy(*group).agg(F.count_distinct("patient").alias("n")).filter("n < 5").collect()
        assert all(r.asDict().get("condition") == "other" for r in small)
    pairs = defaultdict(set)
    for r in gold.collect():
        pairs[r.Gender, min(r.Age // 10 * 10, 90)].add(r.Patient_ID)
    kept = sum((min(r.Age // 10 * 10, 90)) in {a for (g, a), p in pairs.items() if g == r.Gender and len(p) >= 5} for r in gold.collect())
    assert got.count() == kept
    assert {r.patient for r in got.collect()}.isdisjoint({r.patient for r in q.research_export(spark, data_dir).collect()})


def test_pseudonym_is_a_keyed_hash(spark):
    got = spark.range(1).select(reports.pseudonym(F.lit("Pé"), "made up for the test")).first()[0]
    assert got == hmac.new(sha256(b"made up for the test").digest(), "Pé".encode(), sha256).hexdigest()
