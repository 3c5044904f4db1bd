"""Exact removal of repeated byte strings, by a Burrows-Wheeler transform.

A string of ``LEAST`` bytes repeats if it starts at two places. All places with the same
string must meet in one task, so each string is dealt by its anchor: of its runs of
``GRAM`` bytes the one with the lowest hash, the first of equals. Equal strings have equal
anchors. Neighbouring strings mostly share theirs, and are sent as one stretch of text;
stretches whose anchor occurs once are left out before any text moves.

Tasks put stretches together and sort them into a Burrows-Wheeler transform. Starting from
the empty string, intervals of places that begin alike are extended backwards by one byte,
breadth first. So borders between neighbours turn up by ascending length of what these have
in common. After ``LEAST`` rounds it stops: places with no border between them share at least
so many bytes.

An anchor with very many different stretches is split: the strings in which it lies further to the
left and those in which it lies further to the right get anchors of their own, which are
longer, up to the whole string. So no group outgrows a task, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.store import documents, joined, stored
from vitalflow.llm.words import AT_ONCE, scramble, slices, text_bytes

#: Bytes that must be the same, and bytes of an anchor.
LEAST, GRAM = 200, 64
#: Bytes of different stretches that one anchor may bring to a task, and that are sorted at once.
GROUP_BYTES = 1_000_000
#: Neighbouring stretches are put together within such parts of a text.
PIECE = 100_000
#: Places of an interval that are looked at one by one; larger ones are searched for each byte.
FEW = 40
_BYTE = scramble(np.arange(2000, 2256, dtype=np.uint64))
_ODD = scramble(np.arange(3000, 3010, dtype=np.uint64)) | np.uint64(1)
_PLACE = 28


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    """``x`` as seen ``by`` places further on; the end repeats its last value."""
    return np.concatenate([x[by:], np.full(min(by, len(x)), x[-1] if len(x) else 0, x.dtype)])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Lowest of ``width`` values from each place on."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x, _ahead(x, done)), 2 * done
    return np.minimum(x, _ahead(x, width - done)) if width > done else x


def stretches(data: np.ndarray, offsets: np.ndarray, least: int = LEAST, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: where the first starts (``at``), how many there are (``n``),
    how far the anchor is from it (``off``), a hash of the anchor (``key``) and one of all bytes (``same``)."""
    start = np.arange(len(data))
    start = start[start + least <= np.repeat(offsets[1:], np.diff(offsets))]
    if not len(start):
        return {k: np.zeros(0, np.int64) for k in ("at", "n", "off", "key", "same")}
    h, size, block = _BYTE[data], 1, 1 << (least.bit_length() - 1)
    while size < block:
        key = scramble(h) if size == gram else key if size > gram else h
        h, size = h * _ODD[size.bit_length()] + _ahead(h, size), 2 * size
    lowest = _lowest(key >> np.uint64(_PLACE) << np.uint64(_PLACE) | np.arange(len(key), dtype=np.uint64), least - gram + 1)
    anchor = (lowest[start] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    at, n, anchor = start[new], np.diff(np.append(new, len(start))), anchor[new]
    last, same = at + n - 1 + least - block, scramble(n.astype(np.uint64))
    for place in (at, np.minimum(at + block, last), np.maximum(last - block, at), last):  # four blocks cover all bytes
        same = scramble(same + h[place])
    return {"at": at, "n": n, "off": anchor - at, "key": key[anchor].view(np.int64), "same": same.view(np.int64)}


def _order(key: np.ndarray) -> np.ndarray:
    """Stable order of numbers from 0 on. Sorting them with their places in the low bits is much faster than ``argsort``."""
    bits = len(key).bit_length()
    if len(key) and int(key.max()).bit_length() + bits > 63:
        return np.argsort(key, kind="stable")
    return np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)


def _sorted_places(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """All places, ordered by the next ``depth`` bytes or more; the end of each text is a
    symbol of its own. ``data`` has one place for each of these ends."""
    n = len(data)
    symbol = data.astype(np.int64) + 1
    symbol[ends] = 0
    left = np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(n)
    key = symbol
    for k in range(1, 4):
        key = key << 9 | np.where(left >= k, _ahead(symbol, k), 0)
    order, size = _order(key), 4
    # ``open_``: where in the order places follow that can't be told apart yet. Those with an end among their bytes can.
    open_, key, rank, whole = np.arange(n), key[order], np.zeros(n, np.int64), left[order] < 4
    while True:
        new = np.append(True, (key[1:] != key[:-1]) | whole[1:])[: len(key)]
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_ = open_[~(new & np.append(new[1:], True)[: len(new)])]
        if size >= depth or not len(open_):
            return order
        own = order[open_]
        key = rank[own] * n + rank[own + size]
        turn = _order(key)
        order[open_], key, size = own[turn], key[turn], 2 * size
        whole = np.zeros(len(key), bool)


def repeated(texts: list[bytes], copies: np.ndarray, least: int = LEAST) -> list[np.ndarray]:
    """For each text, the places where a string of ``least`` bytes starts that also starts
    elsewhere in these texts. ``copies`` says how often each text counts."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    order, is_end = _sorted_places(data, ends, least), np.zeros(len(data), bool)
    is_end[ends] = True
    before = order - 1  # the transform has what comes before each place: nothing at the start of a text
    transform = np.where((before < 0) | is_end[before], -1, data[before].astype(np.int16))
    # Places by what comes before them: they stand where the places one byte further to the left are in the order; ends come first.
    by_byte = np.argsort(transform, kind="stable")
    first = np.append(0, np.flatnonzero(np.diff(transform[by_byte])) + 1)[1:]
    number = np.repeat(np.arange(len(first) + 1), np.diff(np.concatenate([[0], first, [len(data)]]))) * len(data) + by_byte
    longer, earlier = np.empty(len(data), np.int32), np.full(len(data), -1, np.int32)
    longer[by_byte] = np.where(transform[by_byte] < 0, len(data), np.arange(len(data)))
    earlier[by_byte[1:]] = by_byte[:-1]  # the same byte before
    earlier[by_byte[first]] = -1
    each = np.arange(1, len(first) + 1)[:, None] * len(data)
    border = np.zeros(len(data) + 1, bool)
    border[[*range(len(texts)), *first, len(data)]] = True
    new = np.flatnonzero(border[:-1])
    for _ in range(least - 1):
        found, left, at = [], new, new
        for _ in range(FEW):  # each interval gives a new one for each different byte before it
            found.append(longer[at[earlier[at] < left]])
            going = ~border[at + 1]
            left, at = left[going], at[going] + 1
        found.append(np.searchsorted(number, (each + left).ravel()))
        new = np.concatenate(found)
        new = np.sort(new[~border[new]])
        new = new[np.diff(new, prepend=-1) > 0]
        if not len(new):
            break
        border[new] = True
    starts = np.flatnonzero(border[:-1])
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(-1, ends)))
    again = np.add.reduceat(copies[text[order]], starts) > 1
    out = np.zeros(len(data), bool)
    out[order] = np.repeat(again, np.diff(np.append(starts, len(data))))
    out &= ends[text] - np.arange(len(data)) >= least
    return [np.flatnonzero(part[:-1]) for part in np.split(out, ends[:-1] + 1)]


#: What tells the forms of a stretch apart. Its anchor lies ``lo`` to ``hi`` bytes into its strings.
_FORM = ["key", "same", "n", "off", "lo", "hi"]
_FORM_TYPES = "key long, same long, n int, off int, lo int, hi int"
_FORM_FIELDS = _FORM_TYPES.replace(", ", ",").replace(" ", ": ").replace(",", ", ")


def _anchored(docs: DataFrame, least: int) -> DataFrame:
    """All stretches of all texts (doc_id, print, text)."""
    gram = min(GRAM, 1 << (least.bit_length() - 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                data, offsets = text_bytes(part.column(2))
                for begin in range(0, max(len(data), 1), AT_ONCE) if part.num_rows == 1 else (0,):
                    piece = data[begin : begin + AT_ONCE + least - 1] if part.num_rows == 1 else data
                    found = stretches(piece, offsets if part.num_rows > 1 else np.array([0, len(piece)]), least, gram)
                    doc = np.searchsorted(offsets, found["at"] + begin, "right") - 1
                    whole = np.full(len(doc), least - gram)
                    numbers = [found["key"], found["same"], found["n"], found["off"], 0 * whole, whole, found["at"] + begin - offsets[doc]]
                    columns = [part.column(k).take(pa.array(doc)) for k in (0, 1)] + [pa.array(x.astype(np.int64 if k < 2 else np.int32)) for k, x in enumerate(numbers)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "print", *_FORM, "at"])

    return docs.mapInArrow(run, f"doc_id long, print long, {_FORM_TYPES}, at int")


def _met(found: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs more than once. The anchors are stored first, so that Spark can split one that very many stretches have."""
    anchors = stored(found.groupBy("key").count().filter("count > 1").select("key"), "repeated-anchors")
    return stored(found.join(anchors, "key", "left_semi").select("doc_id", "print", *_FORM, "at"), "shared-anchors")


def _with_bytes(docs: DataFrame, forms: DataFrame, least: int) -> DataFrame:
    """Bytes of all forms, each from one of the texts that have it: key, copies, large, bytes and the ``forms`` in them.

    Where anchors have one form only, neighbouring ones overlap for nothing and are taken as one piece of text."""
    own = forms.groupBy("one.doc_id", "one.print").agg(F.array_sort(F.collect_list(F.struct("one.at", *_FORM, "copies", "large", "alone"))).alias("forms"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, forms = text_bytes(batch.column(0).slice(k, 1))[0], batch.column(1).slice(k, 1).flatten()
                at, n, alone = (forms.field(c).to_numpy(zero_copy_only=False) for c in ("at", "n", "alone"))
                joins = np.append(False, alone[1:] & alone[:-1] & (at[1:] == at[:-1] + n[:-1]) & (at[1:] // PIECE == at[:-1] // PIECE))
                first = np.flatnonzero(~joins)
                start = np.repeat(at[first], np.diff(np.append(first, len(at))))
                texts = [data[a:b].tobytes() for a, b in zip(at[first].tolist(), (at + n - 1 + least)[np.append(first[1:], len(at)) - 1].tolist(), strict=True)]
                members = pa.StructArray.from_arrays([*(forms.field(c) for c in _FORM), pa.array(at - start, pa.int32())], names=[*_FORM, "start"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), members)
                yield pa.RecordBatch.from_arrays([*(forms.field(c).take(pa.array(first)) for c in ("key", "copies", "large")), lists, pa.array(texts, pa.binary())], names=["key", "copies", "large", "forms", "bytes"])

    return joined(docs, own, ["doc_id", "print"]).select("text", "forms").mapInArrow(run, f"key long, copies int, large boolean, forms array<struct<{_FORM_FIELDS}, start: int>>, bytes binary")


def _searched(pieces: DataFrame, least: int) -> DataFrame:
    """The parts of each form that repeat, as ``spans`` of bytes from its start. Forms with one anchor are searched together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            places = repeated(rows["bytes"].to_pylist(), rows["copies"].to_numpy(), least)
            members = rows["forms"].combine_chunks()
            forms, spans = members.flatten(), []
            for piece, start, n in zip(pc.list_parent_indices(members).to_pylist(), forms.field("start").to_pylist(), forms.field("n").to_pylist(), strict=True):
                low, high = np.searchsorted(places[piece], (start, start + n))
                at = places[piece][low:high] - start
                gap = np.flatnonzero(np.diff(at) > least)
                spans.append([{"start": a, "end": b + least} for a, b in zip(at[np.append(0, gap + 1)].tolist(), at[np.append(gap, -1)].tolist(), strict=True)] if len(at) else [])
            return pa.RecordBatch.from_arrays([*(forms.field(c) for c in _FORM), pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))], names=[*_FORM, "spans"])

        size, last = 0, None
        for batch in batches:
            keys, length = batch.column(0).to_numpy(), pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy()
            begin = 0
            for end in np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)).tolist():
                if size > GROUP_BYTES and keys[begin] != last:
                    yield results()
                    held, size = [], 0
                held.append(batch.slice(begin, end - begin))
                size, last, begin = size + int(length[begin:end].sum()), keys[begin], end
        if held:
            yield results()

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, f"{_FORM_TYPES}, spans array<struct<start: int, end: int>>")


def _split(forms: DataFrame, least: int) -> DataFrame:
    """Both halves of each form: strings with the anchor nearer to their start, and the others.
    What all strings of a half have in common around the old anchor is the new one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                middle = (row["lo"] + row["hi"]) // 2
                for lo, hi in ((row["lo"], middle), (middle + 1, row["hi"])):
                    first, last = max(row["off"] - hi, 0), min(row["off"] - lo, row["n"] - 1)
                    if first <= last:
                        core, own = row["bytes"][row["off"] - lo : row["off"] - hi + least], row["bytes"][first : last + least]
                        key, same = (int.from_bytes(blake2b(x, digest_size=8, salt=bytes([lo, hi])).digest(), "little", signed=True) for x in (core, own))
                        out.append({k: row[k] for k in _FORM} | {"part": {"key": key, "same": same, "n": last - first + 1, "off": row["off"] - first, "lo": lo, "hi": hi, "shift": first}})
            yield pa.RecordBatch.from_pylist(out, schema)

    number = {"key": pa.int64(), "same": pa.int64(), "n": pa.int32(), "off": pa.int32(), "lo": pa.int32(), "hi": pa.int32()}
    schema = pa.schema(number | {"part": pa.struct(number | {"shift": pa.int32()})})
    return forms.mapInArrow(run, f"{_FORM_TYPES}, part struct<{_FORM_FIELDS}, shift: int>")


def repeated_spans(docs: DataFrame, least: int = LEAST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Parts of texts (doc_id, print, text) that repeat: doc_id, print, start, end. They may overlap."""
    found, spans = _met(stored(_anchored(docs, least), "stretches")), []
    while True:
        forms = stored(found.groupBy(*_FORM).agg(F.count("*").cast("int").alias("copies"), F.min(F.struct("doc_id", "print", "at")).alias("one")), "stretch-forms")
        large = F.sum(F.col("n") + least) > group_bytes
        anchors = forms.groupBy("key").agg(large.alias("large"), (~large & (F.count("*") == 1)).alias("alone"))
        forms = stored(_with_bytes(docs, forms.join(anchors, "key"), least), "stretch-bytes")
        hits = stored(_searched(forms.filter("not large"), least).filter("size(spans) > 0"), "repeats")
        spans.append(found.join(hits, _FORM).select("doc_id", "print", "at", F.explode("spans").alias("span")).select("doc_id", "print", (F.col("at") + F.col("span.start")).alias("start"), (F.col("at") + F.col("span.end")).alias("end")))
        if forms.filter("large").isEmpty():
            return reduce(DataFrame.union, spans)
        parts = stored(_split(forms.filter("large").select("forms", "bytes").selectExpr("inline(forms)", "bytes"), least), "stretch-halves")
        found = _met(stored(found.join(parts, _FORM).select("doc_id", "print", "part.*", "at").withColumn("at", F.col("at") + F.col("shift")).drop("shift"), "half-stretches"))


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per input row: doc_id, n_bytes, ``spans`` (start, end) of removed bytes, and ``kept``, the others.

    A byte goes if a string of ``least`` bytes (8 to 200) around it also starts anywhere else, in the same text or
    in another, so the first copy goes as well. Places count in bytes of UTF-8; as characters can be
    cut, ``kept`` is binary. Null counts as the empty text, which has nothing to remove. Rows that
    repeat an id, or a whole row, are texts of their own. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    spans = repeated_spans(docs, least, group_bytes).groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_bytes(part.column(1))
                own, doc = part.column(2).flatten(), pc.list_parent_indices(part.column(2)).to_numpy()
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, own.field("start").to_numpy() + offsets[doc], 1)
                np.subtract.at(change, own.field("end").to_numpy() + offsets[doc], 1)
                gone = np.append(np.cumsum(change[:-1]) > 0, False)
                kept = np.append(0, np.cumsum(~gone[:-1]))[offsets]
                edge = np.append(True, gone[1:] != gone[:-1])
                edge[offsets] = True  # what goes ends with its text
                start, end = (np.flatnonzero(edge & flag) for flag in (gone, np.append(False, gone[:-1])))
                first, text = np.searchsorted(start, offsets), np.searchsorted(offsets, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(start - offsets[text]), pa.array(end - offsets[text])], names=["start", "end"])
                left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone[:-1]])])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), left.cast(pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return joined(docs, spans, ["doc_id", "print"], "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the bytes that repeat, and say what is left of each."""
    rows = without_repeated_bytes(documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
