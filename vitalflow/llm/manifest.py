"""Merkle manifest of a dataset, with a proof for every row.

Every row has a digest, its leaf. Within each part of the data, leaves in key order are
joined in runs of ``fanout``, and the runs' digests again, up to one; the parts' roots give the
dataset's root in the same way. A row's proof has the digests beside its path, so
anyone with a row and its proof can check it against the root alone.

The tree is built by a butterfly exchange. Each task turns an aligned block of leaves into one
subtree. Then groups of blocks swap the roots of their subtrees, round by round: first
neighbours, then neighbouring groups. Every block hashes the common ancestor for itself and
keeps what it got as the next part of its proof. After the last round each block holds the root
and all upper proofs, with no way back down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.store import joined, stored

FANOUT = 2
#: Leaves of a block at most.
BLOCK = 4096
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(rows: DataFrame, part: str, keys: list[str]) -> DataFrame:
    """Add ``place``, the number of each row within its part from 0 on in the order of ``keys``
    (null first), and ``size``, the rows of the part. Large parts are spread over many tasks."""
    order = [part, *keys, "_spread"]
    rows = stored(rows.withColumn("_spread", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                  .drop("_spread").withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered-rows")
    pieces = rows.groupBy(part, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(part)
    pieces = pieces.select(part, "_task", F.sum("_n").over(whole).alias("size"), (F.sum("_n").over(whole.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return joined(rows, stored(pieces, "ordered-pieces"), [part, "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")


def _text(run: Column) -> Column:
    """Digests of some nodes in a row."""
    return F.array_join(F.transform(run, lambda x: x["node"]), "")


def exchanged(nodes: DataFrame, group: str, fanout: int = FANOUT) -> DataFrame:
    """Climb from the nodes of each group (``place``, ``size``, ``node``) to its root: ``node`` becomes the
    root and ``proof`` what lies beside the way there, for every row."""
    nodes, step = stored(nodes.select(group, "place", "size", "node", F.array().cast(PROOF).alias("proof")), "subtrees"), 1
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while step < largest:
        # The partner in each subtree of the run; where the last one is not complete, its last block helps out.
        run = F.expr(f"place div {step * fanout} * {fanout}")
        asked = nodes.filter(F.col("size") > step).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1)))).withColumn("first", (run + F.col("turn")) * step)
        asked = asked.filter("first < size").select(group, F.col("place").alias("asks"), "turn", F.least(F.col("first") + F.col("place") % step, F.col("size") - 1).alias("place"))
        got = joined(asked, nodes.select(group, "place", "node"), [group, "place"]).groupBy(group, F.col("asks").alias("place")).agg(F.array_sort(F.collect_list(F.struct("turn", "node"))).alias("run"))
        own = F.expr(f"place div {step} % {fanout}").cast("int")
        before = F.slice("run", F.lit(1), own)
        after = F.slice("run", own + 2, F.lit(fanout))
        climbed = joined(nodes, got, [group, "place"], "left").select(
            group, "place", "size", F.when(F.col("run").isNull(), F.col("node")).otherwise(F.sha2(_text(F.col("run")), 256)).alias("node"),
            F.when(F.col("run").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(F.struct(_text(before).alias("before"), _text(after).alias("after"))))).alias("proof"))
        nodes, step = stored(climbed, "subtrees"), step * fanout
    return nodes


def _levels(leaves: list[str], fanout: int, depth: int | None) -> list[list[str]]:
    """Nodes of a subtree by level, up to one node, or ``depth`` levels above the leaves."""
    levels = [leaves]
    while len(levels[-1]) > 1 if depth is None else len(levels) <= depth:
        last = levels[-1]
        levels.append([sha256("".join(last[k : k + fanout]).encode()).hexdigest() for k in range(0, len(last), fanout)])
    return levels


def with_proofs(rows: DataFrame, part_col: str, key_col: str, leaf_col: str = "leaf", fanout: int = FANOUT, block: int = BLOCK) -> DataFrame:
    """All rows with ``subroot`` (of their part), ``root`` and ``proof``, a list of what lies before
    and after the path on each level.

    Parts are ordered by name, rows by key, then by leaf; null comes first, as a part of its own.
    Rows may repeat and are leaves each. An empty table gives no rows. Further columns are
    kept, except those named like the new ones.
    """
    depth = int(np.log(block) / np.log(fanout) + 1e-9)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    names = dict(zip(kept, (f"c{k}" for k in range(len(kept))), strict=True))
    part, key, leaf = names[part_col], names[key_col], names[leaf_col]
    placed = _numbered(rows.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), part, [key, leaf])
    blocks = placed.groupBy(part, F.expr(f"place div {fanout**depth}").alias("place")).agg(
        F.ceil(F.first("size") / fanout**depth).cast("long").alias("size"), F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), leaf, F.struct(*[n for n in names.values() if n != part]).alias("row")))).alias("rows"))
    blocks = stored(blocks.select(part, "place", "size", F.col(f"rows.{leaf}").alias("leaves"), F.col("rows.row").alias("rows")), "leaf-blocks")

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(leaves, fanout, None if size == 1 else depth)[-1][0] for size, leaves in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], names=["part", "place", "size", "node"])

    part_type = blocks.schema[part].dataType.simpleString()
    upper = exchanged(blocks.select(part, "place", "size", "leaves").mapInArrow(roots, f"part {part_type}, place long, size long, node string"), "part", fanout)
    parts = _numbered(upper.filter("place = 0").select(F.lit(0).alias("all"), "part", F.col("node").alias("subroot")), "all", ["part"])
    parts = stored(parts, "parts")
    tops = exchanged(parts.withColumnRenamed("subroot", "node"), "all", fanout).select("place", F.col("node").alias("root"), F.col("proof").alias("top"))
    parts = stored(parts.join(tops, "place").select("part", "subroot", "root", "top"), "part-roots")
    upper = joined(upper, parts, ["part"]).select(F.col("part").alias(part), "place", "subroot", "root", F.concat("proof", "top").alias("upper"))

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (size, leaves, above) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("size", "leaves", "upper")), strict=True)):
                levels, at = _levels(leaves, fanout, None if size == 1 else depth)[:-1], np.arange(len(leaves))
                before, after, path = [], [], []
                for n, level in enumerate(levels):
                    path.append(len(before) + at // fanout**n)
                    before += ["".join(level[i // fanout * fanout : i]) for i in range(len(level))]
                    after += ["".join(level[i + 1 : i // fanout * fanout + fanout]) for i in range(len(level))]
                path += [np.full(len(at), len(before) + n) for n in range(len(above))]
                beside = pa.StructArray.from_arrays([pa.array(before + [x["before"] for x in above], pa.string()), pa.array(after + [x["after"] for x in above], pa.string())], names=["before", "after"])
                order = np.stack(path, axis=1).ravel() if path else np.zeros(0, np.int64)
                proof = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(path), pa.int32()), beside.take(pa.array(order)))
                same = pa.array(np.full(len(at), k))
                yield pa.RecordBatch.from_arrays([batch.column(part).take(same), batch.column("rows").slice(k, 1).flatten(), batch.column("subroot").take(same), batch.column("root").take(same), proof], names=["part", "row", "subroot", "root", "proof"])

    row_type = blocks.schema["rows"].dataType.elementType.simpleString()
    found = joined(blocks, upper, [part, "place"]).select(part, "size", "leaves", "rows", "subroot", "root", "upper").mapInArrow(proofs, f"part {part_type}, row {row_type}, subroot string, root string, proof {PROOF}")
    return found.select(*[(F.col("part") if n == part else F.col(f"row.{n}")).alias(c) for c, n in names.items()], "subroot", "root", "proof")
