"""Connected components of large graphs, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.store import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one among them and the node."""
    if larger:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = edges.join(least, "u")
    tied = tied.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if larger else tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return tied.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (columns a, b).

    The component is its smallest node. Rounds of large and small stars bring every
    node next to that one in about as many rounds as the longest path has binary
    digits. No links give no rows.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while state != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())):
        edges = stored(_star(stored(_star(edges, larger=True), "large-stars"), larger=False), "small-stars")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
