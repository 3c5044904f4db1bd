"""Exact deduplication by deterministic block naming.

Every text is cut into fixed-size blocks. Distinct blocks are sorted and
numbered; then adjacent names are paired and the distinct pairs numbered in
turn, until each document is down to one integer. Two documents get the same
integer at the same level exactly when their texts are the same. Only digests of
blocks and integers are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.store import documents, stored

BLOCK_CHARS = 4096


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by one integer ``name``, the same for the same keys.

    The numbers are written down before use, so a repeated task can't hand out
    others, and Spark can split a key that very many rows share.
    """
    names = stored(
        rows.select(*keys).distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()),
        "block-names",
    )
    return rows.join(names, keys).drop(*keys)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as the empty text. Of
    equal texts the row with the largest id stays, a null id only if there is no
    other, and of rows that repeat an id one stays. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blocks = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
        .select("row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("sha"), F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"))
        .select("row", F.size("blocks").alias("n"), "doc_id", "sha", F.posexplode("blocks").alias("pos", "block"))
        .select("row", "n", "pos", F.when(F.col("pos") == 0, F.struct("doc_id", "sha")).alias("doc"), F.unhex(F.sha2(F.col("block").cast("binary"), 256)).alias("block")),
        "blocks",
    )
    most = rows.agg(F.max("n")).first()[0] or 1
    rows, done, level = _named(rows, ["block"]), [], 0
    while True:
        rows = stored(rows, "named-blocks") if most > 1 else rows
        done.append(rows.filter("n = 1").select("row", "doc.*", F.lit(level).alias("level"), "name"))
        if most == 1:
            break
        pairs = rows.filter("n > 1").groupBy("row", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.first(F.expr("(n + 1) div 2").cast("int")).alias("n"),
            F.max("doc").alias("doc"),
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        rows, most, level = _named(stored(pairs, "block-pairs"), ["left", "right"]), (most + 1) // 2, level + 1
    named = stored(reduce(DataFrame.unionByName, done), "document-names")
    groups = stored(
        named.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")),
        "document-groups",
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by identical text and mark the one that stays."""
    return exact_groups(documents(spark, data_dir))
