"""Repeated passages, found by content-defined chunks.

A gear rolling hash runs over the bytes of a text, and a chunk begins wherever the hash
is lowest for 16 bytes around. Where chunks begin thus depends on the nearby text only:
after an insertion the old chunks come back at once. Chunks with the same digest repeat;
of each, the first by document id and place stays. Neighbouring repeated chunks make up
a run, which reaches into the chunks around it as far as the bytes are those around the
chunks that stay. That is the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.store import documents, joined, stored
from vitalflow.llm.words import hashes, scramble, slices, text_bytes

REACH = 16
#: Shortest passage reported, in bytes from its first to its last repeated word.
LEAST_BYTES = 150
#: Chunks on either side that a run can reach into. Any further, and a whole chunk among
#: them would be the same and begin a run of its own.
AROUND = 4
_GEAR = (scramble(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _shifted(x: np.ndarray, by: int, fill: int) -> np.ndarray:
    return np.concatenate([np.full(min(by, len(x)), fill, x.dtype), x[: max(len(x) - by, 0)]])


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks of the texts begin; every text begins one."""
    h = _GEAR[data]
    for by in (1, 2, 4, 8, 16):  # sums over 32 bytes, each shifted by its distance
        h = h + (_shifted(h, by, 0) << np.uint32(by))
    top = np.uint32(0xFFFFFFFF)
    h[(data & 0xC0) == 0x80] = top  # never within a character
    before = _shifted(h, 1, top)
    for by in (1, 2, 4, 8):
        before = np.minimum(before, _shifted(before, by, top))
    after = _shifted(h[::-1], 1, top)
    for by in (1, 2, 4, 8):
        after = np.minimum(after, _shifted(after, by, top))
    lowest = (h < before) & (h <= after[::-1]) & (h < top)
    return np.unique(np.concatenate([np.flatnonzero(lowest), offsets[:-1][np.diff(offsets) > 0]]))


def chunks(docs: DataFrame) -> DataFrame:
    """All chunks of all texts: digest, doc_id, start and length in bytes of UTF-8, and
    the bytes in the next few chunks to the left and right."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_bytes(part.column(1))
                start = chunk_starts(data, offsets)
                end = np.append(start[1:], len(data))[: len(start)]
                doc = np.searchsorted(offsets, start, "right") - 1
                left = start - np.maximum(_shifted(start, AROUND, 0), offsets[doc])
                right = np.minimum(_shifted(end[::-1], AROUND, len(data))[::-1], offsets[doc + 1]) - end
                yield pa.RecordBatch.from_arrays([pa.array(hashes(data, start, end).astype(np.int64)), part.column(0).take(pa.array(doc)), *map(pa.array, (start - offsets[doc], end - start, left, right))], names=["digest", "doc_id", "start", "length", "left", "right"])

    return docs.mapInArrow(run, "digest long, doc_id long, start long, length long, left long, right long")


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _extent(data: bytes, start: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """Where the passage around a run begins and ends, given what is around the chunks that
    stay. Words that are the same only in part are left out."""
    first = start - _shared(data[max(start - len(before), 0) : start][::-1], before[::-1])
    last = end + _shared(data[end : end + len(after)], after)
    if first and not data[first - 1 : first].isspace() and (gap := re.search(rb"\s", data[first:start])):
        first += gap.start()
    if last < len(data) and not data[last : last + 1].isspace() and (gap := re.search(rb"\s\S*\Z", data[end:last])):
        last = end + gap.start()
    while first < start and (data[first] & 0xC0 == 0x80 or data[first : first + 1].isspace()):
        first += 1
    while last > end and (data[last : last + 1] and data[last] & 0xC0 == 0x80 or data[last - 1 : last].isspace()):
        last -= 1
    return first, last


def _surroundings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes on either side of where the chunks that stay begin or end: doc_id, at, before, after."""
    edges = runs.select(F.explode(F.array("head", "tail")).alias("edge")).select("edge.*").groupBy("doc_id", "at").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    edges = edges.groupBy("doc_id").agg(F.collect_list(F.struct("at", "left", "right")).alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, own in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data, at = (text or "").encode().lower(), [e["at"] for e in own]
                before, after = [data[max(e["at"] - e["left"], 0) : e["at"]] for e in own], [data[e["at"] : e["at"] + e["right"]] for e in own]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.int64()), pa.array(at, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=["doc_id", "at", "before", "after"])

    return stored(joined(docs, edges, ["doc_id"]).mapInArrow(run, "doc_id long, at long, before binary, after binary"), "surroundings")


def _extended(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Passages around the runs, which may overlap: doc_id, start, end, kept_doc_id."""
    around = _surroundings(docs, runs)
    runs = runs.select("doc_id", "start", "length", F.col("head.doc_id").alias("kept_doc_id"), F.col("head.at").alias("head_at"), F.col("tail.doc_id").alias("tail_doc_id"), F.col("tail.at").alias("tail_at"))
    runs = joined(runs, around.select(F.col("doc_id").alias("kept_doc_id"), F.col("at").alias("head_at"), "before"), ["kept_doc_id", "head_at"])
    runs = joined(runs, around.select(F.col("doc_id").alias("tail_doc_id"), F.col("at").alias("tail_at"), "after"), ["tail_doc_id", "tail_at"])
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "kept_doc_id", "before", "after")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, own in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data = (text or "").encode().lower()
                found = [(*_extent(data, r["start"], r["start"] + r["length"], r["before"], r["after"]), r["kept_doc_id"]) for r in own if r["start"] + r["length"] <= len(data)]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.int64()), *(pa.array([f[k] for f in found], pa.int64()) for k in range(3))], names=["doc_id", "start", "end", "kept_doc_id"])

    return joined(docs, runs, ["doc_id"]).mapInArrow(run, "doc_id long, start long, end long, kept_doc_id long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """One row per repeated passage: doc_id, start, length (bytes of UTF-8), kept_doc_id.

    The passage occurred before, first in ``kept_doc_id``, which may be the document
    itself. Case of A to Z doesn't matter. Null and empty texts have no passages. Rows
    that repeat an id are taken as one document. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = chunks(docs)
    firsts = found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = found.join(stored(firsts, "repeated-chunks"), "digest").filter("not (doc_id <=> kept.doc_id and start = kept.start)")
    again = stored(again.groupBy("doc_id", "start", "length", "kept").agg(F.max("left").alias("left"), F.max("right").alias("right")), "repeats")
    along = Window.partitionBy("doc_id").orderBy("start")
    breaks = again.withColumn("new", (F.lag(F.col("start") + F.col("length"), 1, -1).over(along) != F.col("start")).cast("int"))
    runs = breaks.withColumn("run", F.sum("new").over(along)).groupBy("doc_id", "run")
    none = F.lit(0).cast("long")
    head = F.struct("kept.doc_id", F.col("kept.start").alias("at"), "left", none.alias("right"))
    tail = F.struct("kept.doc_id", (F.col("kept.start") + F.col("length")).alias("at"), none.alias("left"), "right")
    runs = stored(runs.agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.min_by(head, "start").alias("head"), F.max_by(tail, "start").alias("tail")).drop("run"), "repeated-runs")
    # Passages that meet are one.
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    met = _extended(docs, runs).withColumn("new", F.coalesce(F.max("end").over(before) < F.col("start"), F.lit(True)).cast("int"))
    spans = met.withColumn("run", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run")
    spans = spans.agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"), F.min_by("kept_doc_id", "start").alias("kept_doc_id"))
    return spans.filter(F.col("length") >= least_bytes).drop("run")


def without_repeats(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts."""
    at, columns = docs.columns.index(text_col), docs.columns
    cuts = passages.groupBy(F.col("doc_id").alias(id_col)).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True):
                if text and own:
                    data, ends = text.encode(), [0, *(c["start"] + c["length"] for c in own)]
                    text = b"".join(data[a:b] for a, b in zip(ends, [*(c["start"] for c in own), len(data)], strict=True)).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.types[k]) if k == at else batch.column(k) for k in range(len(columns))], names=columns)

    return joined(docs, cuts, [id_col], "left").mapInArrow(run, docs.schema)


def repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that repeat within or across all documents."""
    return repeated_passages(documents(spark, data_dir))
