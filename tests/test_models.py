"""Model training, storage and scoring: quality against the mean, store round trips, run tables."""

import os

import pytest
from pyspark.sql import functions as F

from vitalflow import queries as q
from vitalflow.operators import models


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_no_label_among_its_features():
    for target in models.MEASURES:
        assert target not in models.input_columns(target)
        assert "Age" in models.input_columns(target)


def test_metrics_laws_and_runs_kept(spark, mid_dir):
    first = q.model_metrics(spark, mid_dir, run_id="r1").collect()
    assert len(first) == 4
    for r in first:
        assert 0 <= r.mae <= r.rmse and r.r2 <= 1 and r.r2 > 0
    q.model_metrics(spark, mid_dir, run_id="r2").collect()
    again = q.model_metrics(spark, mid_dir, run_id="r1")
    assert again.count() == 4


def test_forecast_beats_mean_label(spark, mid_dir):
    daily = models.daily_means(q.gold(spark, mid_dir))
    labelled = models.with_eval_mark(models.forecast_labels(daily), key=models.FORECAST_KEY)
    train = labelled.filter(~F.col("is_eval"))
    mean = train.agg(F.avg("label")).first()[0]
    model = models.fit_forecast(train)
    held = model.transform(labelled.filter("is_eval"))
    r = held.agg(F.sqrt(F.avg((F.col("label") - F.col("forecast_risk")) ** 2)).alias("rmse"),
                 F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("base")).first()
    assert r.rmse < r.base
    out = q.risk_forecast(spark, mid_dir)
    assert out.count() == daily.count()
    assert out.filter(F.datediff("forecast_day", "day") != 1).count() == 0
