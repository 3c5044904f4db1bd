"""Physical plans: no Python evaluation anywhere, no shuffle where none is needed."""

import pytest

from vitalflow import queries as q
from vitalflow.operators import alerts, models
from vitalflow.plans import modeling
from vitalflow.sources import schemas
from vitalflow.sources.tables import read_named

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "high_risk_alerts", "bronze_envelope", "bronze_rejects", "alert_decode", "alert_render",
     "patient_trends", "risk_levels",
    "fn_to_json", "risk_forecast_labels",
])
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_alerting_is_one_narrow_stage_on_many_files(spark, small_dir, tmp_path):
    # many input files: the input is already parallel, so nothing is shuffled
    msgs = read_named(spark, small_dir, "reading_messages", schemas.READING_MESSAGES)
    msgs.repartition(16).write.parquet(str(tmp_path / "m"))
    many = spark.read.schema(schemas.READING_MESSAGES).parquet(str(tmp_path / "m"))
    plan = _plan(alerts.high_risk_alerts(many))
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["alert_filter", "high_risk_alerts"])
def test_alerts_work_out_each_score_once(spark, small_dir, name):
    # a filter that repeats the score's expression doubles its cost, and the generated code grows too large to be compiled
    assert _plan(getattr(q, name)(spark, small_dir)).count("hypertension") == 1


def test_prediction_report_adds_no_join_or_shuffle(spark, small_dir):
    gold = q.gold(spark, small_dir)
    fitted = modeling.ensure_models(spark, gold, q.model_store(spark, small_dir))
    plan = _plan(models.prediction_report(fitted, gold.select(*schemas.FEATURE_COLUMNS)))
    assert "Exchange" not in plan and "Join" not in plan
