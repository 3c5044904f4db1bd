"""Words of whole Arrow columns at a time, in numpy.

A word is a stretch without ASCII white space, compared without regard to the case
of A to Z. Words are known by a 64-bit hash of their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once, if a single text isn't longer.
AT_ONCE = 2 << 20
_WINDOW = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = np.asarray(x, np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    factor = np.uint64(pow(int(_FACTOR), -1, 1 << 64)) if inverse else _FACTOR
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor)]))


_POWER, _INVERSE = _powers(_WINDOW), _powers(_WINDOW, inverse=True)


class Words(NamedTuple):
    """The words of some texts: ``doc`` numbers the text of each word, ``first`` says
    where each text's words begin (with the total at the end)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) in a row, and where each begins."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int, most: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``most`` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, k = np.zeros(len(start), np.uint64), 0
    while k < len(start):
        stop = max(k + 1, int(np.searchsorted(end, start[k] + _WINDOW, "right")))
        piece = data[start[k] : end[stop - 1]]
        power, inverse = (_POWER, _INVERSE) if len(piece) <= _WINDOW else (_powers(len(piece)), _INVERSE)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[piece] * power[: len(piece)])])
        a, b = start[k:stop] - start[k], end[k:stop] - start[k]
        out[k:stop] = (total[b] - total[a]) * inverse[a]
        k = stop
    return scramble(out + (end - start).astype(np.uint64))


def words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # no word reaches over the end of a text
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    first = np.searchsorted(start, offsets)
    first[-1] = len(start)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, doc, first, hashes(data, start, end))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text has one run."""
    count = np.diff(w.first)
    if not len(w.hash):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([w.hash, np.zeros(size, np.uint64)])
    last = w.first[1:][w.doc]
    place, total = np.arange(len(w.hash)), np.zeros(len(w.hash), np.uint64)
    for k in range(size):
        total = scramble(total * _FACTOR + np.where(place + k < last, padded[k : k + len(place)], np.uint64(k + 1)))
    whole = place < np.maximum(last - size, w.first[:-1][w.doc]) + 1
    return total[whole], w.doc[whole] if len(count) else w.doc
