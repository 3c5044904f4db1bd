"""Token ids in word-aligned binary blocks (Simple-8b).

A 64-bit word holds a 4-bit selector and 60 bits of ids: the selector says how many
ids of how many bits. An id of over 60 bits takes an escape: selector 0 and then a
word with the plain id. Every 1,024 ids start a new block at a known word, so many
blocks are read, or packed, at once.

A written set is a Parquet table, which any store that Spark writes to can hold. A
row is a run of whole documents: their ids and lengths, the ids as packed words,
and where each block starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.encoder import encoder, shared
from vitalflow.llm.store import documents, stored, written
from vitalflow.llm.words import slices
from vitalflow.sources.tables import new_run_dir

#: By selector: ids in a word, and bits of each. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024
#: Ids from which on a row is closed.
ROW_IDS = 1_000_000
SCHEMA = "shard int, run int, doc_ids array<long>, lengths array<long>, blocks array<int>, words binary"


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words of ``ids`` and the word at which each block starts."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    place = np.arange(n)
    room = (np.minimum((place // BLOCK + 1) * BLOCK, n) - place).astype(np.int16)
    widest, seen = np.ones(n, np.int8), 1  # first selector with room for the next ``seen`` ids
    most = int(ids.max())
    narrow = ids.astype(np.uint32) if most < 1 << 32 else ids
    for bits in BITS[1:][most >> BITS[1:].astype(object) > 0].tolist():
        widest += narrow >= 1 << bits
    choice, own = np.zeros(n, np.int8), widest.copy()
    for s in range(len(COUNTS) - 1, 0, -1):  # the last that fits holds the most ids
        for step in range(seen, int(COUNTS[s])):
            ahead = own[step:]
            np.maximum(widest[: len(ahead)], ahead, out=widest[: len(ahead)])
        seen = int(COUNTS[s])
        fits = (widest <= s) & (room >= COUNTS[s])
        if not fits.any():
            break
        choice[fits] = s
    starts, at, lane = [], np.arange(0, n, BLOCK), np.arange(-(-n // BLOCK))
    while len(at):  # one word of every block in each step
        starts.append(np.stack([lane, at]))
        at = at + COUNTS[choice[at]]
        going = at < np.minimum((lane + 1) * BLOCK, n)
        at, lane = at[going], lane[going]
    lane, at = np.concatenate(starts, axis=1)
    order = np.argsort(at, kind="stable")
    lane, at = lane[order], at[order]
    selector = choice[at]
    size = np.where(selector == 0, 2, 1)
    to = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    words[to] = selector.astype(np.uint64)
    for s in np.unique(selector):
        own = selector == s
        if s == 0:
            words[to[own] + 1] = ids[at[own]]
            continue
        first, packed = at[own], np.full(int(own.sum()), s, np.uint64)
        for k in range(COUNTS[s]):
            packed |= ids[first + k] << np.uint64(4 + k * BITS[s])
        words[to[own]] = packed
    return words, to[np.searchsorted(lane, np.arange(lane[-1] + 1))].astype(np.int32)


def unpack_words(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The ids behind packed words, all blocks read side by side."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int8)
    plain = np.zeros(len(words), bool)
    if (selector == 0).any():  # which words are plain ids shows only from the start of a block on
        at, end = blocks.astype(np.int64), np.append(blocks[1:], len(words))
        while len(at):
            escaped = selector[at] == 0
            plain[at[escaped] + 1] = True
            at = at + 1 + escaped
            at, end = at[at < end], end[at < end]
    selector[plain] = 0
    count = np.where(plain, 0, COUNTS[selector])
    to = np.cumsum(count) - count
    ids = np.zeros(int(count.sum()), np.uint64)
    for s in np.unique(selector[~plain]):
        own = np.flatnonzero(~plain & (selector == s))
        if s == 0:
            ids[to[own]] = words[own + 1]
            continue
        for k in range(COUNTS[s]):
            ids[to[own] + k] = words[own] >> np.uint64(4 + k * BITS[s]) & np.uint64((1 << int(BITS[s])) - 1)
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Write the ids of all texts, each with ``end_id`` after it, in ascending order of id.

    Null counts as the empty text; null ids come first; rows that repeat an id lie
    side by side. An empty table gives an empty set.
    """
    definition = shared(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, number = encoder(definition, keeps_space=True).encode, TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            words, blocks = pack_words(np.concatenate(held))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "run": pa.array([number], pa.int32()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) for x in held]], pa.list_(pa.int64())), "blocks": pa.array([blocks], pa.list_(pa.int32())), "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
            })

        size = 0
        for batch in chain.from_iterable(slices(b, 1) for b in batches):
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist(), end_id), strict=True):
                names.append(name)
                held.append(ids)
                size += len(ids)
                if size >= ROW_IDS:
                    yield row()
                    names, held, size, number = [], [], 0, number + 1
        if held:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written(ordered.mapInArrow(run, SCHEMA), path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a written set: doc_id, start (ids before it), n_tokens,
    ids_crc32 (of its ids as little-endian 32-bit integers), and the ids if ``with_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_words(np.frombuffer(row["words"], "<u8"), np.array(row["blocks"], np.int64)).astype("<u4")
                ends = np.cumsum(row["lengths"])
                each = np.split(ids, ends[:-1])
                out = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["before"] + ends - row["lengths"], pa.int64()), "n_tokens": pa.array(row["lengths"], pa.int64()), "ids_crc32": pa.array([zlib.crc32(x) for x in each], pa.int64())}
                yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64()))} if with_ids else {}))

    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.select("shard", "run", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    # Shards are few, one for each task that wrote; runs are counted within their shard.
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("ahead"))
    runs = sizes.select("shard", "run", (F.sum("size").over(Window.partitionBy("shard").orderBy("run")) - F.col("size")).alias("within"))
    # Stored, so that Spark knows how small this is and needn't shuffle the ids to join it.
    starts = stored(runs.join(shards, "shard").select("shard", "run", (F.col("ahead") + F.col("within")).alias("before")), "token-starts")
    return rows.join(starts, ["shard", "run"]).select("doc_ids", "lengths", "blocks", "words", "before").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents from them."""
    path = new_run_dir(spark, "token-files")
    write_tokens(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)
