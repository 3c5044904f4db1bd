"""Vital-sign models with Spark MLlib.

Four boosted-tree regressors each estimate one measure (heart rate, blood
pressure, temperature, risk score) from age and the other three measures of
the same reading. A logistic regression classifies high-risk readings, and a
boosted-tree regressor forecasts a patient's mean risk some days ahead from
daily means.

Held-out rows are chosen by a hash of the reading's identity and a seed, so
the split is reproducible and independent of partitioning and of the
measures. Scoring chains the fitted pipelines on one frame: one narrow stage,
no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.operators import reports
from vitalflow.sources.schemas import REPORT_COLUMNS

MEASURES = ["HeartRate", "BloodPressure", "Temperature", "RiskScore"]
# Saved model name of each target.
MODEL_NAMES = {
    "HeartRate": "model_heart_rate",
    "BloodPressure": "model_BloodPressure",
    "Temperature": "model_Temperature",
    "RiskScore": "model_RiskScore",
}
MAX_ITERATIONS = 50
EVAL_FRACTION = 0.2
DEFAULT_SEED = 42
SPLIT_KEY = ["Patient_ID", "EventTimestamp", "IngestionID"]


def input_columns(target: str) -> list[str]:
    """Age and the three measures other than the target, in measure order."""
    return ["Age"] + [m for m in MEASURES if m != target]


# The four labelled frames and the forecast labels in SQL, used to check the jobs.
TRAINING_FRAMES_SQL = """
WITH f AS (SELECT * FROM gold_readings WHERE RiskScore IS NOT NULL)
SELECT 'HeartRate' AS target, HeartRate AS label, CAST(Age AS DOUBLE) AS age,
       BloodPressure AS f1, Temperature AS f2, RiskScore AS f3 FROM f
UNION ALL
SELECT 'BloodPressure', BloodPressure, CAST(Age AS DOUBLE), HeartRate, Temperature, RiskScore FROM f
UNION ALL
SELECT 'Temperature', Temperature, CAST(Age AS DOUBLE), HeartRate, BloodPressure, RiskScore FROM f
UNION ALL
SELECT 'RiskScore', RiskScore, CAST(Age AS DOUBLE), HeartRate, BloodPressure, Temperature FROM f
"""

RISK_FORECAST_LABELS_SQL = """
WITH daily AS (
  SELECT Patient_ID, CAST(timezone('UTC', EventTimestamp) AS DATE) AS day,
         count(*) AS readings, avg(Age) AS avg_age, avg(HeartRate) AS avg_heart_rate,
         avg(BloodPressure) AS avg_blood_pressure, avg(Temperature) AS avg_temperature,
         avg(RiskScore) AS avg_risk
  FROM gold_readings GROUP BY 1, 2)
SELECT d.Patient_ID, d.day, d.readings, d.avg_age, d.avg_heart_rate, d.avg_blood_pressure,
       d.avg_temperature, d.avg_risk, l.avg_risk AS label
FROM daily d JOIN daily l ON l.Patient_ID = d.Patient_ID AND l.day = d.day + INTERVAL 1 DAY
"""


def training_frames(features: DataFrame) -> DataFrame:
    """The four labelled frames stacked: target, label, age, f1, f2, f3. The features are read once."""
    def row(target: str) -> Column:
        others = [m for m in MEASURES if m != target]
        return F.struct(F.lit(target).alias("target"), F.col(target).cast("double").alias("label"), F.col("Age").cast("double").alias("age"),
                        *[F.col(c).cast("double").alias(f"f{i + 1}") for i, c in enumerate(others)])

    return features.select(F.explode(F.array(*[row(t) for t in MEASURES])).alias("frame")).select("frame.*")


def eval_mark(key: list[Column], seed: int = DEFAULT_SEED, fraction: float = EVAL_FRACTION) -> Column:
    """True for held-out rows: a seeded 64-bit hash of the key, bucketed to 1e6."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1_000_000))
    return bucket < F.lit(int(round(fraction * 1_000_000)))


def with_eval_mark(rows: DataFrame, seed: int = DEFAULT_SEED, fraction: float = EVAL_FRACTION,
                   key: list[str] = SPLIT_KEY) -> DataFrame:
    return rows.withColumn("is_eval", eval_mark([F.col(k) for k in key], seed, fraction))


def regressor_pipeline(target: str, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITERATIONS) -> Pipeline:
    """Assembler + boosted trees predicting ``target`` into ``predicted_<target>``."""
    features = f"features_{target}"
    return Pipeline(stages=[
        VectorAssembler(inputCols=input_columns(target), outputCol=features, handleInvalid="keep"),
        GBTRegressor(featuresCol=features, labelCol=target, predictionCol=f"predicted_{target}", maxIter=max_iter, seed=seed),
    ])


def fit_regressor(train: DataFrame, target: str, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITERATIONS) -> PipelineModel:
    """Fit on every given row that has the target."""
    return regressor_pipeline(target, seed, max_iter).fit(train.filter(F.col(target).isNotNull()))


def predict(model: PipelineModel, rows: DataFrame, target: str) -> DataFrame:
    """Rows with ``predicted_<target>`` added (the assembled vector dropped)."""
    return model.transform(rows).drop(f"features_{target}")


def predict_all(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Apply every model to the observed values of each row; no model reads another's output."""
    out = rows
    for target in MEASURES:
        out = predict(models[target], out, target)
    return out


def prediction_report(models: dict[str, PipelineModel], features: DataFrame) -> DataFrame:
    scored = predict_all(models, features)
    return scored.select(*REPORT_COLUMNS, *[f"predicted_{t}" for t in MEASURES])


@dataclass(frozen=True)
class Fit:
    target: str
    model: PipelineModel
    train_mean: float
    n_train: int


def error_metrics(scored: DataFrame, label: str, prediction: str, train_mean: float) -> DataFrame:
    """n, MAE, RMSE, R-squared and the RMSE of predicting ``train_mean``, in one pass."""
    y, p = F.col(label), F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sqrt(F.avg((y - F.lit(train_mean)) * (y - F.lit(train_mean)))).alias("baseline_rmse"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.avg(y).alias("mean_y"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("n") * F.col("mean_y") * F.col("mean_y")
    return agg.select(
        F.col("n").cast("bigint").alias("n_eval"), "mae", "rmse", "baseline_rmse",
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def fit_with_holdout(marked: DataFrame, target: str, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITERATIONS) -> Fit:
    train = marked.filter(~F.col("is_eval") & F.col(target).isNotNull())
    stats = train.agg(F.avg(target).alias("m"), F.count(F.lit(1)).alias("n")).first()
    model = fit_regressor(train, target, seed, max_iter)
    return Fit(target, model, float(stats["m"]), int(stats["n"]))


def holdout_metrics(fit: Fit, marked: DataFrame) -> DataFrame:
    scored = predict(fit.model, marked.filter(F.col("is_eval") & F.col(fit.target).isNotNull()), fit.target)
    return error_metrics(scored, fit.target, f"predicted_{fit.target}", fit.train_mean)


# --- high-risk classifier -------------------------------------------------

CLASSIFIER_INPUTS = ["Age", "HeartRate", "BloodPressure", "Temperature"]


def risk_classifier(features_marked: DataFrame, threshold: float = 0.8, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Logistic regression of ``RiskScore >= threshold`` on age and the three vitals.

    Returns (scored rows, held-out rows with label and probability)."""
    labelled = features_marked.withColumn("high", F.col("RiskScore") >= F.lit(float(threshold)))
    labelled = labelled.withColumn("label", F.col("high").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLASSIFIER_INPUTS, outputCol="features_risk", handleInvalid="keep"),
        LogisticRegression(featuresCol="features_risk", labelCol="label", maxIter=100),
    ])
    model = pipeline.fit(labelled.filter(~F.col("is_eval")))
    scored = model.transform(labelled).withColumn(
        "probability", vector_to_array(F.col("probability"))[1])
    out = scored.select(
        "Patient_ID", "RiskScore", "high", "probability",
        (F.col("probability") >= F.lit(0.5)).alias("predicted"), "is_eval")
    return out.drop("is_eval"), out.filter(F.col("is_eval"))


# --- risk forecast ----------------------------------------------------------

FORECAST_INPUTS = ["readings", "avg_age", "avg_heart_rate", "avg_blood_pressure", "avg_temperature", "avg_risk"]


def daily_means(gold: DataFrame) -> DataFrame:
    """Per patient (exact text) and UTC day: reading count and mean age, vitals and risk."""
    return (reports.with_day(gold)
            .groupBy("Patient_ID", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("Age").alias("avg_age"),
                 F.avg("HeartRate").alias("avg_heart_rate"),
                 F.avg("BloodPressure").alias("avg_blood_pressure"),
                 F.avg("Temperature").alias("avg_temperature"),
                 F.avg("RiskScore").alias("avg_risk")))


def forecast_labels(daily: DataFrame, horizon_days: int = 1) -> DataFrame:
    """Daily means paired with the same patient's mean risk ``horizon_days`` later.

    An equi-join of the (small) daily table with itself on patient and shifted
    day; a patient contributes one row per day, so no key is hot."""
    later = daily.select(
        "Patient_ID",
        F.date_sub(F.col("day"), horizon_days).alias("day"),
        F.col("avg_risk").alias("label"))
    return daily.join(later, ["Patient_ID", "day"], "inner").select(
        "Patient_ID", "day", *FORECAST_INPUTS, "label")


FORECAST_KEY = ["Patient_ID", "day"]


def fit_forecast(labelled_train: DataFrame, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITERATIONS) -> PipelineModel:
    """Boosted trees of the later mean risk on the daily means."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features_forecast", handleInvalid="keep"),
        GBTRegressor(featuresCol="features_forecast", labelCol="label", predictionCol="forecast_risk", maxIter=max_iter, seed=seed),
    ]).fit(labelled_train)
