"""Training, model storage and scoring jobs.

Training reads one consistent snapshot of the feature rows: the frame is
checkpointed (written to the shared checkpoint folder, lineage cut) before
the four fits, so every model and every metric sees the same rows even when
gold grows meanwhile or executors are lost.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import medallion, models
from vitalflow.sources.tables import read_table
from vitalflow.sources.versions import VersionLog, VersionTaken


class ModelStore:
    """Named models under one folder. A new model is saved beside the old one and then published
    in one step, so readers, also during a save or after one that failed, find a whole model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, name: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/{name}/versions")

    def keep(self, model: PipelineModel, name: str) -> str:
        """Save a model as a new version, not yet in service; returns the version's name."""
        version = uuid.uuid4().hex[:12]
        model.save(f"{self.root}/{name}/{version}")
        return version

    def service(self, name: str) -> tuple[int, str | None]:
        """The version in service, and how many there were."""
        number, state = self._versions(name).latest()
        return number, state.get("version")

    def promote(self, name: str, version: str, after: int) -> None:
        """Put a version into service; raises VersionTaken if another one came into service after number ``after``."""
        self._versions(name).publish(after + 1, {"version": version})

    def save(self, model: PipelineModel, name: str) -> None:
        """Save a model and put it into service; of two saved at once, the later one counts."""
        version = self.keep(model, name)
        while True:
            try:
                return self.promote(name, version, self.service(name)[0])
            except VersionTaken:
                continue

    def load(self, name: str, version: str | None = None) -> PipelineModel:
        """The model in service, or an earlier version."""
        return PipelineModel.load(f"{self.root}/{name}/{version or self.service(name)[1]}")

    def has(self, name: str) -> bool:
        """Whether a model of this name was published."""
        return self._versions(name).latest()[0] > 0


def feature_snapshot(gold: DataFrame, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Feature rows with lineage and held-out marks, checkpointed."""
    return models.with_eval_mark(medallion.feature_rows(gold), seed).checkpoint(eager=True)


def train_models(snapshot: DataFrame, store: ModelStore, targets=models.MEASURES,
                 seed: int = models.DEFAULT_SEED) -> dict[str, models.Fit]:
    """Fit one regressor per target on the non-held-out rows and save each under its name.

    The fits are independent, so they are submitted from parallel threads and
    their Spark jobs share the cluster instead of queueing one model at a time.
    """
    def fit_and_save(target: str) -> models.Fit:
        fit = models.fit_with_holdout(snapshot, target, seed)
        store.save(fit.model, models.MODEL_NAMES[target])
        return fit

    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        fitted = list(pool.map(fit_and_save, targets))
    return {fit.target: fit for fit in fitted}


def training_report(fits: dict[str, models.Fit], snapshot: DataFrame) -> DataFrame:
    """One row per model: rows used for training and evaluation, held-out RMSE
    and the RMSE of predicting the training mean."""
    rows = None
    for target, fit in fits.items():
        m = models.holdout_metrics(fit, snapshot).select(
            F.lit(models.MODEL_NAMES[target]).alias("model"),
            F.lit(fit.n_train).cast("bigint").alias("n_train"),
            F.col("n_eval"), F.col("rmse"), F.col("baseline_rmse"))
        rows = m if rows is None else rows.unionByName(m)
    return rows


def metrics_report(fits: dict[str, models.Fit], snapshot: DataFrame, run_id: str) -> DataFrame:
    rows = None
    for target, fit in fits.items():
        m = models.holdout_metrics(fit, snapshot).select(
            F.lit(run_id).alias("run_id"), F.lit(models.MODEL_NAMES[target]).alias("model"),
            "n_eval", "mae", "rmse", "r2")
        rows = m if rows is None else rows.unionByName(m)
    return rows


def load_models(store: ModelStore, targets=models.MEASURES) -> dict[str, PipelineModel]:
    return {t: store.load(models.MODEL_NAMES[t]) for t in targets}


def ensure_models(spark: SparkSession, gold: DataFrame, store: ModelStore, targets=models.MEASURES,
                  seed: int = models.DEFAULT_SEED) -> dict[str, PipelineModel]:
    """Load the saved models of ``targets``, training and saving any that are missing."""
    missing = [t for t in targets if not store.has(models.MODEL_NAMES[t])]
    if missing:
        train_models(feature_snapshot(gold, seed), store, missing, seed)
    return load_models(store, targets)


def train_and_score(spark: SparkSession, gold: DataFrame, store: ModelStore,
                    seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Retrain all four models from one snapshot, save them, reload them from
    the store and score every feature row with all four."""
    snapshot = feature_snapshot(gold, seed)
    train_models(snapshot, store, models.MEASURES, seed)
    return models.prediction_report(load_models(store), snapshot)


def forecast_backtest(gold: DataFrame, h: int = 1, test_days: int = 7, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """Forecast each of the latest days with a model that knows only what was known ``h`` days before.

    One row per target day with training rows: target_day, n_train, n_eval, mae, rmse and baseline_rmse, the error
    of forecasting the mean training label. The models are independent and fitted side by side."""
    labelled = models.forecast_labels(models.daily_means(gold).checkpoint(), h)
    frame = labelled.withColumn("target_day", F.date_add("day", h)).checkpoint()
    latest = [r[0] for r in frame.select("target_day").distinct().orderBy(F.desc("target_day")).limit(test_days).collect()]

    def judged(day: date) -> DataFrame | None:
        train = frame.filter(F.col("target_day") <= F.lit(day - timedelta(days=h)))
        known = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
        if not known["n"]:
            return None
        scored = models.fit_forecast(train, seed).transform(frame.filter(F.col("target_day") == F.lit(day)))
        errors = models.error_metrics(scored, "label", "forecast_risk", known["mean"])
        return errors.select(F.lit(day).alias("target_day"), F.lit(known["n"]).cast("bigint").alias("n_train"), "n_eval", "mae", "rmse", "baseline_rmse")

    with ThreadPoolExecutor(max_workers=max(1, len(latest))) as pool:
        rows = [r for r in pool.map(judged, latest) if r is not None]
    return reduce(DataFrame.unionByName, rows) if rows else gold.sparkSession.createDataFrame([], BACKTEST)


PROMOTION = "model string, version string, n_train bigint, n_eval bigint, rmse_new double, rmse_current double, baseline_rmse double, published boolean"


def model_promotion(gold: DataFrame, store: ModelStore, seed: int = models.DEFAULT_SEED, max_iter: int = models.MAX_ITERATIONS) -> DataFrame:
    """Train each regressor anew as a further version, which enters service if it predicts no worse than the one there.

    Both are judged by the same held-out rows. These are chosen by a hash of the reading's
    identity, so no version has ever learned from them. One row per model."""
    snapshot = feature_snapshot(gold, seed)

    def trained(target: str) -> tuple:
        name, label = models.MODEL_NAMES[target], F.col(target)
        number, current = store.service(name)
        fit = models.fit_with_holdout(snapshot, target, seed, max_iter)
        version = store.keep(fit.model, name)

        def error(guess: Column) -> Column:
            return F.sqrt(F.avg((label - guess) * (label - guess)))

        scored = models.predict(fit.model, snapshot.filter("is_eval"), target).withColumnRenamed(f"predicted_{target}", "guess")
        if current:
            scored = models.predict(store.load(name, current), scored, target)
        now = scored.agg(F.count(F.lit(1)).alias("n"), error(F.col("guess")).alias("new"), error(F.lit(fit.train_mean)).alias("mean"),
                         (error(F.col(f"predicted_{target}")) if current else F.lit(None).cast("double")).alias("current")).first()
        better = now["current"] is None or now["new"] <= now["current"]
        if better:
            store.promote(name, version, number)
        return name, version, fit.n_train, now["n"], now["new"], now["current"], now["mean"], better

    with ThreadPoolExecutor(max_workers=len(models.MEASURES)) as pool:
        return gold.sparkSession.createDataFrame(list(pool.map(trained, models.MEASURES)), PROMOTION)


BACKTEST = "target_day date, n_train bigint, n_eval bigint, mae double, rmse double, baseline_rmse double"


def write_run_partition(df: DataFrame, table_dir: str) -> None:
    """Replace the ``run_id`` partitions present in ``df``; other runs stay."""
    (df.write.partitionBy("run_id").mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").parquet(table_dir))


def read_run(spark: SparkSession, table_dir: str, schema, run_id: str) -> DataFrame:
    return read_table(spark, table_dir, schema).filter(F.col("run_id") == F.lit(run_id))
