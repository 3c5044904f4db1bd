"""Mixing sources to target weights.

Each source gets a target number of words. The words are cut into blocks of equal
size, and blocks are handed to sources by Sainte-Laguë apportionment (the highest
quotients weight / (2k + 1) win), then in the same way to the shards of a source.
Within a shard the documents are put in a seeded order and the shard's quota takes
that many blocks from the front, after as many full passes as it allows. So
documents stay whole, but for one per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.store import WORD, documents, joined, stored

BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
WEIGHTS = (3, 1, 2)


def apportion(parties: DataFrame, within: list[str], weight: str, seats: str, out: str) -> DataFrame:
    """Add column ``out``: how many of ``seats`` each row gets by Sainte-Laguë.

    ``seats`` is the same on all rows that share ``within``. A threshold on the
    quotients first gives each row the seats that are surely its own; only the few
    seats left, about one a row, are ranked by quotient. Equal quotients go to the
    row that comes first by ``party``, a column that must tell the rows apart.
    """
    group = Window.partitionBy(*within)
    w, n, s = F.col(weight), F.count("*").over(group), F.col(seats)
    base = (
        parties.withColumn("_share", F.coalesce(w / F.nullif(F.sum(w).over(group), F.lit(0.0)), F.lit(0.0)))
        .withColumn("_sure", F.floor(F.greatest(s - n / 2, F.lit(0)) * F.col("_share") + 0.5 - 1e-9).cast("long"))
        .withColumn("_left", s - F.sum("_sure").over(group))
        .withColumn("_most", F.ceil(F.col("_share") * (F.col("_left") + n)).cast("long") + 1)
    )
    ranked = (
        base.filter("_share > 0 and _left > 0")
        .select(*within, "party", "_sure", "_share", "_left", F.explode(F.sequence(F.lit(0).cast("long"), "_most")).alias("_k"))
        .withColumn("_rank", F.row_number().over(group.orderBy(F.desc(F.col("_share") / (2 * (F.col("_sure") + F.col("_k")) + 1)), F.asc_nulls_last("party"), "_k")))
        .filter("_rank <= _left")
        .groupBy(*within, "party").agg(F.count("*").alias("_won"))
    )
    return joined(base, ranked, [*within, "party"], "left").select(*parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias(out))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source (column ``party``): its size and the words the mix should take.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all words. No target exceeds ``most`` times its source's
    size; what is cut off is shared again by weight among the others.
    """
    every = Window.partitionBy()
    by_source = sizes.groupBy("party").agg(F.sum("size").alias("source_size"))
    order = every.orderBy(F.asc_nulls_last("party"))
    full = every.orderBy("_level", F.asc_nulls_last("party"))
    weighted = (
        by_source.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("_cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("_level", F.col("_cap") / F.col("_w"))
    )
    # Sources fill up in order of cap / weight. At the first that needn't fill up,
    # what is left, shared by weight, is the level for it and all after it.
    return (
        weighted.withColumn("_before", F.sum("_cap").over(full) - F.col("_cap"))
        .withColumn("_open", F.sum("_w").over(every) - F.sum("_w").over(full) + F.col("_w"))
        .withColumn("_rate", (F.lit(float(budget)) * F.sum("source_size").over(every) - F.col("_before")) / F.col("_open"))
        .withColumn("_water", F.first(F.when(F.col("_rate") <= F.col("_level"), F.col("_rate")), ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("party", "source_size", F.least(F.col("_cap"), F.coalesce(F.col("_water"), F.col("_level")) * F.col("_w")).alias("target"))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
        budget: float = 1.5, most: float = 2.0, seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, passes, part_words.

    The mix holds the whole document ``passes`` times and its first ``part_words``
    words once more; ``taken`` is the sum in words. Null texts have size 0, null
    sources form one source, rows that repeat an id count each on their own. The
    same rows and seed give the same mix. An empty table gives no rows.
    """
    sizes = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("party"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes",
    )
    targets = stored(source_targets(sizes, weights, budget, most), "source-targets")
    placed = (
        joined(sizes, targets, ["party"]).withColumnRenamed("party", "source")
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("shard", F.pmod("order", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).cast("long")))
    )
    shards = (
        placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("blocks", F.ceil(F.col("words") / block_words).cast("long"))
        .withColumn("wanted", F.col("target") * F.col("blocks") / F.greatest(F.col("words"), F.lit(1)))
    )
    sources = shards.groupBy(F.col("source").alias("party")).agg(F.sum(F.col("wanted") * F.col("words") / F.greatest("source_size", F.lit(1))).alias("wanted"))
    sources = sources.withColumn("seats", F.round(F.sum("wanted").over(Window.partitionBy())).cast("long"))
    quotas = stored(apportion(sources, [], "wanted", "seats", "quota"), "source-quotas").select(F.col("party").alias("source"), "quota")
    parts = joined(shards, quotas, ["source"]).select("source", F.col("shard").alias("party"), "words", "blocks", "quota")
    # No quota takes a document more often than ``most``; blocks of a shard are equal to within a word.
    blocks, won = F.greatest("blocks", F.lit(1)), F.least("won", F.floor(F.lit(float(most)) * F.col("blocks")).cast("long"))
    parts = (
        stored(apportion(parts, ["source"], "blocks", "quota", "won"), "shard-quotas")
        .select("source", F.col("party").alias("shard"), "words", blocks.alias("blocks"), won.alias("won"))
        .select("source", "shard", F.expr("won div blocks").alias("passes"), F.expr("won % blocks * words div blocks").alias("front"))
    )
    ahead = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        joined(placed, parts, ["source", "shard"])
        .withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .withColumn("part_words", F.greatest(F.least(F.col("size"), F.col("front") - F.col("ahead")), F.lit(0)))
        .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part_words")).alias("taken"), "passes", "part_words")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each whole copy of a
    document and one for the front part that some give besides."""
    plan = mix(docs, text_col=text_col, **settings)
    key = settings.get("id_col", "doc_id")
    plan = plan.groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(F.first("passes").alias("_passes"), F.max("part_words").alias("_part"))
    sized = docs.withColumn("_words", F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long"))
    front = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(f"{WORD}\\s*"), F.lit(0)), F.lit(1), F.col("_part").cast("int")), "")
    return (
        sized.join(plan, sized[key].eqNullSafe(plan["_id"]) & (sized["_words"] == plan["_size"]))
        .withColumn("_copy", F.explode(F.expr("sequence(if(_part > 0, 0, 1), greatest(_passes, if(_part > 0, 0, 1)))")))
        .filter("_copy > 0 and _copy <= _passes or _copy = 0 and _part > 0")
        .withColumn(text_col, F.when(F.col("_copy") > 0, F.col(text_col)).otherwise(front))
        .select(*docs.columns)
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 3, 1, 2 in turn."""
    return mix(documents(spark, data_dir))
