"""Intermediate tables of the corpus jobs.

A job that needs a result more than once, or must freeze numbers it has given
out, writes it as a Parquet table under the session's checkpoint folder, which
all executors share. A lost executor then costs only its own running tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.sources.tables import new_run_dir, table_path

#: White space that separates words, as the inside of a regular-expression class.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back. What was shuffled for it is
    deleted once the table is there, as nothing needs it any more."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(cleanup, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back."""
    return written(df, new_run_dir(df.sparkSession, label))


def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null matching null; the keys come from ``left``."""
    other = {k: f"_right_{k}" for k in keys}
    return left.join(right.withColumnsRenamed(other), reduce(and_, [F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()]), how).drop(*other.values())


def in_remainder(id_col: str, modulus: int, remainder: int):
    """Whether crc32 of the id's text leaves ``remainder``; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))
