"""Similarity join of documents by their five-word runs.

Documents and shingles form a sparse matrix, and the overlap of two documents is a
cell of its product with itself. Only columns where a link can begin are multiplied:
with a document's shingles in ascending order of their frequency, two documents that
share three quarters have some in common within the first quarter of each. These are
counted; as only what is left of the sets can add to them, pairs whose count is too low
for their sizes are dropped before whole sets are compared.

The product is worked out in blocks. First each column ties its documents to the most
typical one among them. Only where this leaves a column with several groups, pairs
across groups follow. So large sets of near copies cost a pair for each document, not
one for every two, and no link is lost. Documents with the same shingles count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.components import components
from vitalflow.llm.store import documents, joined, stored
from vitalflow.llm.words import scramble, shingles, slices, words

SHINGLE_WORDS = 5
#: Shared part of all shingles of both, in hundredths, from which on two documents link.
ALIKE = 75
#: Shingle frequencies are kept by the leading bits of the hash: 2 MB, however large the corpus.
_BITS = 18
#: Documents that are compared with one in a single task.
BLOCK = 1000
#: Bits that say which documents are compared: at most a million 64-bit words are broadcast.
_MARKS = 1 << 26


def _sets(column: pa.Array, frequency: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, by text, then by frequency if given, then by hash;
    where each text's begin; and a number that tells sets apart."""
    h, doc = shingles(words(column), SHINGLE_WORDS)
    order = np.lexsort((h, doc) if frequency is None else (h, frequency[h >> np.uint64(64 - _BITS)], doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    h, doc = h[new], doc[new]
    first = np.searchsorted(doc, np.arange(len(column) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(h))])[first]
    return h, first, scramble(total[1:] - total[:-1]).astype(np.int64)


def _frequencies(texts: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                total += np.bincount((_sets(part.column(0))[0] >> np.uint64(64 - _BITS)).astype(np.int64), minlength=1 << _BITS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    counts = texts.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return counts.treeAggregate(np.zeros(1 << _BITS, np.int64), np.add, np.add)


def _profiles(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Per document: size and number of its set, and the shingles where a link can begin."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, 1):
                h, first, number = _sets(part.column(1), shared.value)
                size = np.diff(first)
                lead = size - (size * ALIKE + 99) // 100 + (size > 0)
                for row, n in enumerate(number.tolist()):
                    if n in seen:
                        lead[row] = 0  # the first document of this task with the same set stands for it
                    elif len(seen) < 1_000_000:
                        seen.add(n)
                ends = np.cumsum(lead)
                at = np.arange(ends[-1]) + np.repeat(first[:-1] - ends + lead, lead)
                common = np.concatenate([[0], np.cumsum(shared.value[h[at] >> np.uint64(64 - _BITS)])])
                common = (common[ends] - common[ends - lead]) / np.maximum(lead, 1)
                heads = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(h[at].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(size.astype(np.int64)), pa.array(number), pa.array(common.astype(np.float32)), heads], names=["doc_id", "n", "set", "common", "heads"])

    return docs.mapInArrow(run, "doc_id long, n long, set long, common float, heads array<long>")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id isn't in ``wanted``, so that few texts are shuffled."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS))
    marks = wanted.select(F.floor(mark / 64).alias("word"), (mark % 64).cast("int").alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    marked = docs.withColumns({"mark_word": F.floor(mark / 64), "mark_bit": (mark % 64).cast("int")}).join(F.broadcast(marks), F.col("mark_word") == F.col("word"))
    return marked.filter("shiftrightunsigned(bits, mark_bit) & 1L = 1L").select(*docs.columns)


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (sets a, b) that share enough, by comparing all shingles.

    Each block has one set and up to about ``BLOCK`` others to compare it with.
    """
    pairs = stored(pairs, "pairs")
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = stored(pairs.join(many, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block")), "pair-blocks")
    places = pairs.select(F.col("a").alias("set"), "a", "block", F.lit(0).alias("part")).distinct().union(pairs.select(F.col("b").alias("set"), "a", "block", F.lit(1)))
    places = places.groupBy("set").agg(F.collect_list(F.struct("a", "block", "part")).alias("places"))
    wanted = stored(places.join(sets.select("set", "doc_id"), "set"), "compared-sets")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                h, first, number = _sets(part.column(0))
                for row, (name, own) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)):
                    if number[row] == name:  # another row may have the same id
                        n, data = len(own), h[first[row] : first[row + 1]].tobytes()
                        yield pa.RecordBatch.from_pydict({"a": pa.array([p["a"] for p in own], pa.int64()), "block": pa.array([p["block"] for p in own], pa.int64()), "part": pa.array([p["part"] for p in own], pa.int32()),
                                                          "set": pa.array([name] * n, pa.int64()), "shingles": pa.array([data] * n, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, part, b, data in zip(*(batch.column(k) for k in (0, 2, 3, 4)), strict=True):
                other = np.frombuffer(data.as_buffer(), np.uint64)
                if part.as_py() == 0:
                    one = other
                    continue
                at = np.searchsorted(one, other)
                both = int((one[np.minimum(at, len(one) - 1)] == other).sum())
                if 100 * both >= ALIKE * (len(one) + len(other) - both):
                    found.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    texts = joined(_marked(docs, wanted), wanted, ["doc_id"]).select("text", "set", "places")
    blocks = texts.mapInArrow(expand, "a long, block long, part int, set long, shingles binary")
    return stored(blocks.repartition("a", "block").sortWithinPartitions("a", "block", "part").mapInArrow(compare, "a long, b long"), "linked-sets")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when they share at least 75% of all distinct five-word runs of
    both; a shorter text is one run. ``component_id`` is the smallest id that links
    lead to. A document without words, or a null text, has no shingles and is alone.
    Rows that repeat an id are compared each on their own. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(docs, _frequencies(docs.select("text"))), "profiles")
    sets = stored(profiles.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")), "sets")

    column = Window.partitionBy("shingle").orderBy(F.desc("common"), "set")
    heads = profiles.select("set", "n", "common", F.explode("heads").alias("shingle"))
    whole = column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = heads.select("*", F.first(F.struct("set", "n")).over(whole).alias("top"), F.last("set").over(whole).alias("last"), F.lag("set").over(column).alias("before"))
    columns = columns.filter("not set <=> before and top.set != last").select("shingle", "set", "n", "top")
    columns = stored(columns, "shared-columns")

    # Two sets can share no more of their first shingles than each shares with anyone.
    most = stored(columns.groupBy("set").agg(F.count("*").alias("most")), "shared-counts")
    fits = f"100 * least(n, m) >= {ALIKE} * greatest(n, m)"
    # What sets of n and m shingles that link share of their first ones: only the rest of the larger set can come on top.
    least = f"(({ALIKE} * (n + m) + {99 + ALIKE}) div {100 + ALIKE} - ({ALIKE} * greatest(n, m) + 99) div 100 + 1)"

    # A set may be tied to several others in place of one, so a third of the count will do here.
    first = columns.filter("set != top.set").groupBy(F.col("top.set").alias("a"), F.col("set").alias("b")).agg(F.max("top.n").alias("n"), F.max("n").alias("m"), F.count("*").alias("shared"))
    first = first.filter(f"{fits} and 3 * shared >= {least}")
    for side in ("a", "b"):
        first = first.join(most.withColumnsRenamed({"set": side}), side).filter(f"most >= {least}").drop("most")
    first = first.select("a", "b")
    links = _linked(first, docs, sets)
    groups = stored(components(links), "groups").withColumnsRenamed({"node": "set", "component": "group"})
    grouped = columns.join(most.join(groups, "set", "left"), "set").withColumn("group", F.coalesce("group", "set"))
    tops = groups.select(F.col("set").alias("top_set"), F.col("group").alias("top_group"))
    grouped = grouped.join(tops, F.col("top.set") == F.col("top_set"), "left").select("shingle", "set", "n", "most", "group", F.coalesce("top_group", "top.set").alias("top_group"))
    grouped = stored(grouped, "grouped-columns")
    apart = grouped.filter("group != top_group").select("shingle", F.col("set").alias("b"), F.col("n").alias("m"), F.col("most").alias("other_most"), F.col("group").alias("other_group"))
    rest = grouped.join(apart, "shingle").filter(f"group != other_group and (group = top_group or set < b) and {fits} and least(most, other_most) >= {least}")
    rest = rest.groupBy(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).agg(F.first(F.least("n", "m")).alias("n"), F.first(F.greatest("n", "m")).alias("m"), F.count("*").alias("shared"))
    rest = rest.filter(f"shared >= {least}").select("a", "b")
    groups = components(links.union(_linked(rest, docs, sets))).withColumnsRenamed({"node": "set", "component": "group"})

    named = stored(sets.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")), "grouped-sets")
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(smallest, "group").select("set", "component_id"), "set-components")
    return profiles.join(named, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share most of their five-word runs."""
    return similar_groups(documents(spark, data_dir))
