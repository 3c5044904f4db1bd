"""From raw documents to training sequences, in five stages.

Poor texts go, then exact copies, then near copies; what stays is mixed to the target
weights of its sources and packed. Each stage reads what the one before it wrote.

In all stages a null text counts as empty, and an empty table gives an empty one. Rows that repeat an
id are rows of their own, except that near copies go or stay by id. Further columns are kept up to packing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.exact_dedup import exact_groups
from vitalflow.llm.jaccard import similar_groups
from vitalflow.llm.mixing import mixed_documents
from vitalflow.llm.packing import pack
from vitalflow.llm.quality import good_documents, learn, measured
from vitalflow.llm.store import documents, joined, stored
from vitalflow.sources.tables import table_path


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_any_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that carries further columns along, whatever their names: on the way they are one struct."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        more = [c for c in docs.columns if c not in COLUMNS]
        if not more:
            return stage(spark, docs, data_dir)
        known = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*known, F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(more)]).alias("more"))
        kept = stage(spark, packed, data_dir)
        return kept.select(*[F.col(c) if c in COLUMNS else F.col(f"more.c{more.index(c)}").alias(c) for c in docs.columns])

    return run


@with_any_columns
def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model, learned from all labels, finds good."""
    return good_documents(docs, learn(measured(docs), spark.read.parquet(table_path(data_dir, "labels"))))


@with_any_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id.

    Id and text are told by one key, so that texts are shuffled once for both the join and repeated rows."""
    def key(sha: Column) -> Column:
        return F.concat_ws(":", sha, F.col("doc_id").cast("string")).alias("_row")  # a null id adds nothing, not even the colon

    kept = stored(exact_groups(docs).filter("kept").select(key(F.col("text_sha256"))), "kept-texts")
    texts = docs.select("*", key(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)))
    return texts.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


@with_any_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    kept = similar_groups(docs).filter("doc_id <=> component_id").select("doc_id").distinct()
    return joined(docs, stored(kept, "kept-groups"), ["doc_id"]).select(*docs.columns)


@with_any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
