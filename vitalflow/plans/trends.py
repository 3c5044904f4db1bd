"""Stored daily patient trends, refreshed by touched day.

The trend table is partitioned by ``day``. A refresh finds the UTC days of
the gold rows processed since a given time, recomputes the trends of exactly
those days from all of gold, and overwrites only those partitions (dynamic
partition overwrite), leaving every other day's files untouched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import reports
from vitalflow.sources.layers import days_of
from vitalflow.sources.tables import read_table


def trend_schema(spark: SparkSession):
    return spark.createDataFrame([], "Patient_ID string, day date, readings bigint, avg_heart_rate double, "
                                     "avg_blood_pressure double, avg_temperature double, avg_risk double, "
                                     "max_risk double").schema


def write_trends(trends: DataFrame, store_dir: str, only_touched_days: bool) -> None:
    writer = trends.hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
    if only_touched_days:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(store_dir)


def read_trends(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_table(spark, store_dir, trend_schema(spark)).select(*reports.TREND_COLUMNS)


def build_trends(gold: DataFrame, store_dir: str) -> None:
    """Write the full trend table (replacing any earlier one)."""
    write_trends(reports.patient_trends(gold), store_dir, only_touched_days=False)


def refresh_trends(spark: SparkSession, gold: DataFrame, store_dir: str, since: datetime) -> DataFrame:
    """Recompute and store the trends of the days touched by rows processed at
    or after ``since``; returns the stored rows of those days.

    The days are looked up once and then known by value, so only their partitions are written and read."""
    days = days_of(gold.filter(F.col("ProcessingTS") >= F.lit(since).cast("timestamp")))
    touched = F.col("day").isin(days) if days else F.lit(False)
    write_trends(reports.patient_trends(reports.with_day(gold).filter(touched).drop("day")), store_dir, only_touched_days=True)
    return read_trends(spark, store_dir).filter(touched)
