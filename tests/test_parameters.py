"""Parameters of the named queries, and the rows that incremental loads append."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vitalflow import queries as q

NOW = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("query", [q.high_risk_alerts, q.alert_filter, q.alert_payload, q.reported_risk_alerts, q.alert_stream])
def test_lower_threshold_gives_more_alerts(spark, small_dir, query):
    assert query(spark, small_dir, threshold=0.5).count() > query(spark, small_dir).count() > 0


@pytest.mark.parametrize("query,stamp", [
    
    (q.bronze_envelope, "IngestionTS"), (q.bronze_ingest_stream, "IngestionTS"),
])
def test_clock_can_be_fixed(spark, small_dir, query, stamp):
    rows = query(spark, small_dir, now=NOW)
    assert rows.count() > 0
    assert rows.filter(~F.col(stamp).eqNullSafe(F.lit(NOW).cast("timestamp"))).count() == 0


def test_forecast_distance(spark, small_dir):
    near, far = ({(r.Patient_ID, r.day, r.label) for r in q.risk_forecast_labels(spark, small_dir, h=h).collect()} for h in (1, 2))
    assert near and far and near != far
