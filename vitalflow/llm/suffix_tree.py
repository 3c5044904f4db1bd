"""Text scoring with probabilistic suffix trees.

A context is kept if it is frequent and what follows it differs enough from what follows
its shorter form. Distributions are smoothed with those of the shorter context, and the
longest context that fits what came before is used.

One tree spells words: its contexts are the last one to seven bytes of a word so far, its
leading space included. Smoothed with it, the word counts give every word a probability,
known or not, worked out once for each distinct word. The other tree chooses words: its
contexts are the last one or two whole words, counted over all texts. It is a table that
grows with the texts. Each of its rows says what a context, or a word after a context, adds
to the log10 of the probability, so a text's score is a sum over the rows that fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.store import SPACE, documents, in_remainder, stored
from vitalflow.llm.words import Words, scramble, slices, text_bytes, words

DEPTH = 7
#: Share of all letters of distinct words that a context must follow; so a level has a
#: hundred thousand contexts at most.
FREQUENT = 1e-5
#: Least divergence (nats) from the shorter context.
DIVERGENCE = 0.01
#: Share of all words from which on a word's score is sent to every task: a million words at most.
COMMON = 1e-6
#: Words in the longest context, and how often a word must follow a context to have a
#: probability of its own there. The rest share what is left as they do after the shorter context.
WORDS, LEAST = 2, 20
#: Taken off each count, for words that were not seen after a context.
DISCOUNT = 0.75
#: Runs of words that are sorted together while counting.
TOGETHER = 2_000_000
#: Keys are marked in a table of 2 ** 28 bits (32 MB). When it fills up, more keys are looked up in vain.
_MARKS = 28
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Level(NamedTuple):
    """Contexts of one length, ascending: how often each occurs, how many bytes follow
    it, and (as context * 256 + byte) how often each of them does."""

    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    key: np.ndarray
    count: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _find_hashes(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_find`` for many 64-bit hashes. They are looked up in the order of their leading 16 bits, so that
    each search stays near the last one and finds that part of a large table in the processor's cache."""
    order = np.argsort((wanted.view(np.uint64) >> np.uint64(48)).astype(np.uint16), kind="stable")
    at, found = np.empty(len(wanted), np.int64), np.empty(len(wanted), bool)
    at[order], found[order] = _find(values, wanted[order])
    return at, found


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, each between two spaces; the places to predict (all but the
    first space of a word); and the word of each."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    text = np.full(len(data) + 2 * len(size), 32, np.uint64)
    word = np.repeat(np.arange(len(size)), size)
    text[np.arange(len(data)) + 2 * word + 1] = data
    word = np.repeat(np.arange(len(size)), size + 1)
    return text, np.arange(len(word)) + word + 1, word


def _contexts(levels: list[Level], text: np.ndarray, place: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: which places have a context of it whose shorter form is in the
    tree, that context, and where its shorter form stands."""
    own, context = np.arange(len(place)), np.zeros(len(place), np.uint64)
    yield own, context, own
    for depth, level in enumerate(levels, 1):
        at, found = _find(level.context, context)
        found &= place[own] - depth >= start[own]
        own = own[found]
        context = context[found] + (text[place[own] - depth] << np.uint64(8 * (depth - 1)))
        yield own, context, at[found]


def log_probability(levels: list[Level], column: pa.Array) -> np.ndarray:
    """log10 of the probability of each word and the space after it."""
    text, place, word = _symbols(column)
    _, offsets = text_bytes(column)
    start = (offsets[:-1] + 2 * np.arange(len(column)))[word]
    p = np.full(len(place), 1 / 256)
    for level, (own, context, _) in zip(levels, _contexts(levels, text, place, start), strict=False):
        at, found = _find(level.context, context)
        own, context, at = own[found], context[found], at[found]
        pair, seen = _find(level.key, context << np.uint64(8) | text[place[own]])
        if len(own):
            kinds = level.kinds[at]
            p[own] = (np.where(seen, level.count[pair], 0) + kinds * p[own]) / (level.total[at] + kinds)
    return np.bincount(word, np.log10(p), len(column))


def _level(lexicon: DataFrame, levels: list[Level], least: float) -> Level:
    """Count what follows the contexts that are one byte longer than the last level's."""
    known = lexicon.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0

        def summed() -> pa.RecordBatch:
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(8)).astype(np.int64)), pa.array((key & np.uint64(255)).astype(np.int32)), pa.array(total)], names=["context", "next", "count"])

        for batch in batches:
            text, place, word = _symbols(batch.column(0))
            _, offsets = text_bytes(batch.column(0))
            start = (offsets[:-1] + 2 * np.arange(batch.num_rows))[word]
            *_, (own, context, _) = _contexts(known.value, text, place, start)
            keys.append(context << np.uint64(8) | text[place[own]])
            counts.append(np.ones(len(own)))
            size += len(own)
            if size > 4_000_000:
                yield summed()
                keys, counts, size = [], [], 0
        if size:
            yield summed()

    pairs = lexicon.filter("learned > 0").select("word").mapInArrow(run, "context long, next int, count long").groupBy("context", "next").agg(F.sum("count").alias("count"))
    rows = pairs.groupBy("context").agg(F.sum("count").alias("total"), F.collect_list(F.struct("next", "count")).alias("after")).filter(F.col("total") >= least)
    got = rows.select("context", "total", F.explode("after").alias("after")).select("context", "total", "after.*").toArrow()
    context, total, after, count = (got[c].to_numpy() for c in ("context", "total", "next", "count"))
    key = context.astype(np.uint64) << np.uint64(8) | after.astype(np.uint64)
    order = np.argsort(key)
    unique, first, kinds = np.unique(context[order].astype(np.uint64), return_index=True, return_counts=True)
    return Level(unique, total[order][first], kinds, key[order], count[order])


def _pruned(levels: list[Level], divergence: float) -> list[Level]:
    """Drop contexts that tell no more than their shorter form, if no longer one stays."""
    out, needed = [], np.zeros(0, np.uint64)
    for depth in range(len(levels) - 1, 0, -1):
        level, shorter, mask = levels[depth], levels[depth - 1], np.uint64((1 << 8 * (depth - 1)) - 1)
        context = level.key >> np.uint64(8)
        own, _ = _find(level.context, context)
        above, _ = _find(shorter.context, context & mask)
        pair, _ = _find(shorter.key, (context & mask) << np.uint64(8) | level.key & np.uint64(255))
        if len(own):
            share = level.count / level.total[own]
            gain = np.bincount(own, share * np.log(share / (shorter.count[pair] / shorter.total[above])), len(level.context))
            keep = (gain >= divergence) | np.isin(level.context, needed)
            pairs = keep[own]
            level = Level(level.context[keep], level.total[keep], level.kinds[keep], level.key[pairs], level.count[pairs])
        needed = np.unique(level.context & mask)
        out.append(level)
    return [levels[0], *reversed(out)] if levels else []


def fit_spelling(lexicon: DataFrame, depth: int = DEPTH, frequent: float = FREQUENT, divergence: float = DIVERGENCE) -> list[Level]:
    """Grow the tree from all learned words (columns word, learned: how often it was seen).

    Each counts once: the tree is there for new words, and these are like the rare ones."""
    symbols = lexicon.filter("learned > 0").agg(F.sum(F.octet_length("word") + 1)).first()[0] or 0
    levels: list[Level] = []
    while symbols and len(levels) <= depth and (not levels or len(levels[-1].context)):
        levels.append(_level(lexicon, levels, max(1.0, frequent * symbols)))
    return _pruned(levels, divergence)


def _marks(keys: DataFrame) -> np.ndarray:
    """Bits that say which keys (column key) there are."""
    bit = F.shiftrightunsigned("key", 64 - _MARKS)
    rows = keys.select(F.shiftrightunsigned(bit, 6).alias("at"), bit.bitwiseAND(63).cast("int").alias("bit")).groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    marks = np.zeros(1 << _MARKS - 6, np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - _MARKS)
    return (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _before(w: Words, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of one word, two words and so on: the words that have one, and its key."""
    place, context = np.arange(len(w.hash)), np.zeros(len(w.hash), np.uint64)
    behind = place - w.first[w.doc]
    for k in range(1, depth + 1):
        longer = behind[place] >= k
        place = place[longer]
        context = scramble(context[longer] * np.uint64(3) + w.hash[place - k] + np.uint64(k))
        yield place, context


def _frequent(texts: DataFrame, marks: np.ndarray, total: int, depth: int, least: int) -> DataFrame:
    """Keys (column key) of all runs of up to ``depth`` words and one more that occur at least
    ``least`` times, and perhaps of a few others: only 48 bits of each are compared.

    ``marks`` has the frequent words; no run with another one is frequent. Keys travel sorted,
    many in a row, as there are nearly as many as words."""
    known, groups = texts.sparkSession.sparkContext.broadcast(marks), 1 + total * depth // TOGETHER

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(found) >> np.uint64(16), return_counts=True)
        group = ((key >> np.uint64(16)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        own, first = np.unique(group, return_index=True)
        ends = [*first[1:].tolist(), len(key)]
        digits, n = key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6], np.minimum(n, least).astype(np.int32)
        parts = [(digits[i:j].T.tobytes(), n[i:j].tobytes()) for i, j in zip(first.tolist(), ends, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(own), *[pa.array(c, pa.binary()) for c in zip(*parts, strict=True)]], names=["group", "keys", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                w = words(part.column(0))
                own = frequent = _marked(known.value, w.hash)
                for k, (place, context) in enumerate(_before(w, depth), 1):
                    own = own & np.concatenate([np.zeros(min(k, len(own)), bool), frequent[:-k]])
                    some = own[place]
                    found.append(context[some] ^ w.hash[place[some]])
                    size += len(found[-1])
                if size > TOGETHER:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    def merged(table: pa.Table) -> pa.Table:
        key = np.concatenate([np.pad(np.frombuffer(k.as_py(), np.uint8).reshape(6, -1).T, ((0, 0), (0, 2))).reshape(-1).view("<u8") for k in table["keys"]])
        n = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table["n"]])
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return pa.table({"key": (key[first][np.add.reduceat(n[order].astype(np.int64), first) >= least] << np.uint64(16)).view(np.int64)})

    return stored(texts.mapInArrow(run, "group long, keys binary, n binary").groupBy("group").applyInArrow(merged, "key long"), "frequent-runs")


def _followers(texts: DataFrame, marks: np.ndarray, depth: int, least: int) -> DataFrame:
    """How often each word follows each context, at least ``least`` times: words (in the
    context), context, shorter (its shorter form), word (0: any), n.

    ``marks`` has the frequent words and runs; the others are not counted."""
    known = texts.sparkSession.sparkContext.broadcast(marks)

    def summed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        _, first, n = np.unique(columns[1] ^ columns[3], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c[first].view(np.int64)) for c in columns] + [pa.array(n)], names=["words", "context", "shorter", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                w = words(part.column(0))
                above, shorter = _marked(known.value, w.hash), np.zeros(len(w.hash), np.uint64)
                for k, (place, context) in enumerate(_before(w, depth), 1):
                    pair, longer = np.zeros(len(w.hash), bool), np.zeros(len(w.hash), np.uint64)
                    pair[place], longer[place] = _marked(known.value, context ^ w.hash[place]), context
                    for own, word in ((place[above[place - 1]], np.zeros(len(w.hash), np.uint64)), (place[pair[place]], w.hash)):
                        found.append((np.full(len(own), k, np.int64), longer[own], shorter[own], word[own]))
                        size += len(own)
                    above, shorter = pair, longer
                if size > TOGETHER // 2:
                    yield summed(found)
                    found, size = [], 0
        if size:
            yield summed(found)

    pairs = texts.mapInArrow(run, "words long, context long, shorter long, word long, n long")
    return stored(pairs.groupBy("words", "context", "shorter", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "followers")


def fit(texts: DataFrame, rated: DataFrame, depth: int = WORDS, least: int = LEAST, divergence: float = DIVERGENCE) -> DataFrame:
    """Grow the tree of words from all texts: key, value, n.

    A context's key has what it adds to the log10 of the probability of any next word; the
    exclusive or of its key and a word's has what it adds for that word besides. ``rated`` has
    each word's own log10 and count (word, value, learned)."""
    frequent = _marks(rated.filter(F.col("learned") >= least).select(F.col("word").alias("key")))
    total = rated.agg(F.sum("learned")).first()[0] or 0
    followers = _followers(texts, frequent | _marks(_frequent(texts, frequent, total, depth, least)), depth, least)
    above, levels = rated.select(F.lit(0).cast("long").alias("shorter"), "word", F.col("value").alias("plain")), []
    for k in range(1, depth + 1):
        counted = followers.filter(F.col("words") == k).drop("words")
        pairs = counted.filter("word != 0")
        seen = pairs.groupBy("context").agg(F.sum("n").alias("seen"), F.count("*").alias("kinds"))
        rest = (F.col("total") - F.col("seen") + DISCOUNT * F.col("kinds")) / F.col("total")
        contexts = counted.filter("word = 0").select("context", F.col("n").alias("total")).join(seen, "context").select("context", "total", rest.alias("rest"))
        share = (F.col("n") - DISCOUNT) / F.col("total") + F.col("rest") * F.pow(F.lit(10.0), "plain")
        pairs = stored(pairs.join(above, ["shorter", "word"]).join(contexts, "context").withColumn("share", share), f"shares-{k}")
        gain = F.sum(F.col("share") * (F.ln("share") - F.col("plain") * float(np.log(10)))) + F.greatest(F.lit(0.0), 1 - F.sum("share")) * F.ln(F.first("rest"))
        kept = stored(pairs.groupBy("context").agg(F.first("total").alias("n"), F.log10(F.first("rest")).alias("value"), gain.alias("gain")).filter(F.col("gain") >= divergence), f"kept-{k}")
        both = pairs.join(kept.select("context", "value"), "context", "left")
        levels += [kept.select(F.col("context").alias("key"), "value", "n"), both.filter("value is not null").select(F.col("context").bitwiseXOR(F.col("word")).alias("key"), (F.log10("share") - F.col("plain") - F.col("value")).alias("value"), "n")]
        above = both.select(F.col("context").alias("shorter"), "word", F.when(F.col("value").isNull(), F.col("plain")).otherwise(F.log10("share")).alias("plain"))
    return stored(reduce(DataFrame.unionAll, levels), "context-tree")


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``held_out`` is false. Tokens are words, A to Z
    taken as lower case, and one end. ``base_score`` is the log10 probability under
    word counts alone, ``score`` under the suffix tree. A null text has just the end;
    rows that repeat an id are scored each on their own. With nothing to learn from, all
    bytes are equally likely. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spoken = docs.select("held_out", F.explode(F.split(F.translate("text", _UPPER, _LOWER), f"[{SPACE}]+")).alias("word")).filter("word != ''")
    lexicon = stored(spoken.groupBy("word").agg(F.sum(F.when(F.col("held_out"), 0).otherwise(1)).alias("learned"), F.count("*").alias("n")), "lexicon")
    ends = docs.filter("not held_out").count()
    total, distinct, every = lexicon.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("n")).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)
    unit, ending = np.log10(total + distinct + 1), (ends + 1) / (total + 2)
    kinds = max(distinct - (ends > 0), 1)
    tree = docs.sparkSession.sparkContext.broadcast(fit_spelling(lexicon))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy()
            spelled = 10.0 ** log_probability(tree.value, batch.column(0))
            value = np.log10(np.maximum((learned + kinds * spelled) / (total - ends + kinds), 1e-300))
            # Each row is one word, so its hash is the one found in texts.
            yield pa.RecordBatch.from_arrays([pa.array(words(batch.column(0)).hash.astype(np.int64)), pa.array((learned > 0).astype(np.int64)), pa.array(np.log10(learned + 1) - unit), pa.array(value), batch.column(1), batch.column(2)], names=["word", "known", "base", "value", "learned", "n"])

    rated = stored(lexicon.select("word", "learned", "n").mapInArrow(rate, "word long, known long, base double, value double, learned long, n long"), "rated-words")
    contexts = fit(docs.filter("not held_out").select("text"), rated)
    marks = docs.sparkSession.sparkContext.broadcast(_marks(contexts))
    rated = rated.drop("learned").unionByName(contexts.select(F.col("key").alias("word"), F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "value", "n"))
    common = rated.filter(F.col("n") >= max(1.0, COMMON * (every or 0))).select("word", "known", "base", "value").toArrow()
    order = np.argsort(common["word"].to_numpy())
    table = docs.sparkSession.sparkContext.broadcast([common[c].to_numpy()[order] for c in ("word", "known", "base", "value")])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, *values = table.value
        for batch in batches:
            for part in slices(batch, 1):
                w = words(part.column(1))
                keys, doc = [w.hash], [w.doc]
                for place, context in _before(w, WORDS):
                    own = _marked(marks.value, context)
                    place, context = place[own], context[own]
                    pair = context ^ w.hash[place]
                    own = _marked(marks.value, pair)
                    keys += [context, pair[own]]
                    doc += [w.doc[place], w.doc[place[own]]]
                key, own = np.concatenate(keys).view(np.int64), np.concatenate(doc)
                at, found = _find_hashes(word, key)
                sums = [np.bincount(own[found], v[at[found]], part.num_rows) if len(v) else np.zeros(part.num_rows) for v in values]
                key, own = key[~found], own[~found]
                rare = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=part.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(key[np.argsort(own, kind="stable")]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(np.diff(w.first) + 1, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), lists], names=["doc_id", "held_out", "n_tokens", "known", "base", "value", "rare"])

    added = docs.mapInArrow(add, "doc_id long, held_out boolean, n_tokens long, known long, base double, value double, rare array<long>")
    added = stored(added.withColumn("row", F.monotonically_increasing_id()), "scored-common-words")
    rare = added.select("row", F.explode("rare").alias("word")).join(rated.drop("n"), "word").groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "value")])
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "value")}
    return added.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (both["known"] + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both["base"] + float(np.log10(ends + 1) - unit)).alias("base_score"), (both["value"] + (F.col("n_tokens") - 1) * float(np.log10(1 - ending)) + float(np.log10(ending))).alias("score"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    return score(documents(spark, data_dir), in_remainder("doc_id", 7, 2))
