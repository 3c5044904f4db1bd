"""Queries with a SQL statement of their result, checked against DuckDB on the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from vitalflow import queries as q
from vitalflow.operators import reports
from vitalflow.sources.layers import days_of

TABLES = ["reading_messages", "bronze_readings", "silver_readings", "gold_readings", "alert_envelopes"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    return v


def _rows(rows):
    out = {}
    for r in rows:
        key = tuple(_norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def duck(request):
    path = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


def test_approximate_patients_within_five_percent(spark, odd_dir):
    exact = {(r.MedicalCondition, r.band): r for r in q.risk_levels(spark, odd_dir).collect()}
    approx = {(r.MedicalCondition, r.band): r for r in q.risk_levels_approx(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert r.readings == exact[k].readings
        assert r.patients >= 1
        assert abs(r.patients - exact[k].patients) <= math.ceil(0.05 * exact[k].patients)


def test_trend_refresh_equals_full_recompute(spark, small_dir):
    from pyspark.sql import functions as F

    from vitalflow.plans import trends
    from vitalflow.sources.tables import new_run_dir

    gold = q.gold(spark, small_dir)
    since = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    store = f"{new_run_dir(spark, 'trend-test')}/trends"
    trends.build_trends(gold.filter(F.col("ProcessingTS") < F.lit(since).cast("timestamp")), store)
    before = trends.read_trends(spark, store).collect()
    touched = set(days_of(gold.filter(F.col("ProcessingTS") >= F.lit(since).cast("timestamp"))))
    returned = trends.refresh_trends(spark, gold, store, since)
    full = reports.patient_trends(gold)
    assert _rows(returned.collect()) == _rows(full.filter(F.col("day").isin(list(touched))).collect())
    after = trends.read_trends(spark, store)
    assert _rows(after.collect()) == _rows(full.collect())
    untouched_before = [r for r in before if r.day not in touched]
    untouched_after = [r for r in after.collect() if r.day not in touched]
    assert untouched_before and _rows(untouched_before) == _rows(untouched_after)
