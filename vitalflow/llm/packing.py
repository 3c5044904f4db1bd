"""Packing documents into training sequences of equal cost.

A piece of n tokens costs n + n * n / length: linear work plus attention. Within a
few thousand sequences at a time, pieces go in descending order to the sequence
with the lowest cost so far that has room; a piece that is too long for the room is
cut, and the rest goes on to the next. All sequences come out full. What is left at
the end of a partition fills sequences whose lengths are powers of two, so nothing
is padded.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.encoder import encoder, shared
from vitalflow.llm.store import documents
from vitalflow.llm.words import slices

LENGTH = 2048
#: Sequences that are filled together.
TOGETHER = 1024
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def capacities(tokens: int, length: int, last: bool) -> list[int]:
    """Room of the sequences for ``tokens``; the rest of the last ones is split into powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << b for b in reversed(range(rest.bit_length())) if last and rest >> b & 1]


def balance(sizes: list[int], rooms: list[int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, size, sequence, offset) that fill ``rooms``.

    Documents that find no room are left out, in whole or from some start on.
    """
    heap = [(0.0, k) for k in range(len(rooms))]
    filled, pieces = [0] * len(rooms), []
    for doc in sorted(range(len(sizes)), key=lambda d: (-sizes[d], d)):
        start = 0
        while start < sizes[doc] and heap:
            cost, k = heapq.heappop(heap)
            size = min(sizes[doc] - start, rooms[k] - filled[k])
            pieces.append((doc, start, size, k, filled[k]))
            start, filled[k] = start + size, filled[k] + size
            if filled[k] < rooms[k]:
                heapq.heappush(heap, (cost + size + size * size / length, k))
    return pieces


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, and the ids themselves if ``with_ids``.

    A document is its token ids and then ``end_id``; null counts as the empty text,
    so every row has at least one token. Rows that repeat an id are packed each on
    their own. An empty table gives no rows. Memory holds ``TOGETHER`` sequences and
    the documents that reach into them.
    """
    definition = shared(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(definition, keeps_space=False).encode, TaskContext.get().partitionId() << 40
        waiting: list[tuple[int | None, int, np.ndarray, int]] = []  # id, start, ids from there on, tokens of the whole

        def fill(last: bool) -> pa.RecordBatch:
            nonlocal number, waiting
            rooms = capacities(sum(len(w[2]) for w in waiting), length, last)
            pieces = balance([len(w[2]) for w in waiting], rooms, length)
            rows = []
            for d, start, size, k, offset in pieces:
                doc, before, ids, tokens = waiting[d]
                piece = ids[start : start + size].astype("<u4")
                rows.append((doc, before + start, size, zlib.crc32(piece), tokens, number + k, offset, *([piece.astype(np.int32)] if with_ids else [])))
            number += len(rooms)
            used = [0] * len(waiting)
            for d, _, size, _, _ in pieces:
                used[d] += size
            waiting = [(w[0], w[1] + u, w[2][u:].copy(), w[3]) for w, u in zip(waiting, used, strict=True) if u < len(w[2])]
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        total = 0
        for batch in chain.from_iterable(slices(b, 1) for b in batches):
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist(), end_id), strict=True):
                waiting.append((doc, 0, ids, len(ids)))
                total += len(ids)
                if total >= TOGETHER * length:
                    yield fill(last=False)
                    total = sum(len(w[2]) for w in waiting)
        if waiting:
            yield fill(last=True)

    schema = SCHEMA + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
