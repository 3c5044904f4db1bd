"""Text quality by a generalised additive model with pairwise interactions.

A text is measured once, and each measure put in one of up to 32 bins. Shallow trees,
boosted one feature after the other, add up to a lookup table for each feature, and
then for the pairs of features that explain most of what is left. A score is the sum
of the looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.store import documents, in_remainder, stored
from vitalflow.llm.words import slices, words
from vitalflow.sources.tables import table_path

BINS, PAIR_BINS, PAIRS = 32, 8, 6
#: Labelled rows a model is fitted on at most, those with the smallest hash of their id.
MOST_ROWS = 50_000
#: Score from which on a text counts as good.
GOOD = 0.3
_CLASSES = {
    "lower": [*range(97, 123)], "upper": [*range(65, 91)], "digit": [*range(48, 58)], "space": [*b" \t\v\f"], "line": [*b"\n\r"],
    "stop": [*b".,;:'\"-()"], "loud": [*b"!?"], "bar": [*b"|"], "sign": [*b"#$%&*+/<=>@[\\]^_`{}~"], "high": [*range(128, 256)],
}


def measures(column: pa.Array) -> np.ndarray:
    """A row of measures for each text; null counts as the empty text."""
    w = words(column)
    size = np.maximum(np.diff(w.offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(np.isin(np.arange(256), codes)[w.data], dtype=np.int64)])[w.offsets]) / size for codes in _CLASSES.values()]
    count = np.diff(w.first)
    some = np.maximum(count, 1)
    again = np.bincount(w.doc[1:][(w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])], minlength=len(count))
    order = np.lexsort((w.hash, w.doc))
    h, d = w.hash[order], w.doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    distinct = np.bincount(d[new], minlength=len(count))
    return np.stack([*shares, np.log1p(count), size / some, again / some, distinct / some, np.log1p(distinct)], axis=1).astype(np.float32)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a small regression tree over the cells of a table."""
    value, best = np.full(g.shape, g.sum() / (h.sum() + 1.0)), (1e-9, 0, 0)
    if depth:
        for axis in range(g.ndim):
            other = tuple(a for a in range(g.ndim) if a != axis)
            gs, hs = np.cumsum(g.sum(other)), np.cumsum(h.sum(other))
            gain = gs**2 / (hs + 1) + (gs[-1] - gs) ** 2 / (hs[-1] - hs + 1) - gs[-1] ** 2 / (hs[-1] + 1)
            if len(gain) > 1 and gain[:-1].max() > best[0]:
                best = (gain[:-1].max(), axis, int(gain[:-1].argmax()) + 1)
        if best[2]:
            sides = (range(best[2]), range(best[2], g.shape[best[1]]))
            value = np.concatenate([_tree(np.take(g, r, best[1]), np.take(h, r, best[1]), depth - 1) for r in sides], axis=best[1])
    return value


class Model(NamedTuple):
    start: float
    edges: list[np.ndarray]
    tables: list[tuple[tuple[int, ...], np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely label 1 is for each row of measures."""
        bins = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)]
        total = np.full(len(x), self.start)
        for features, table in self.tables:
            total += table[tuple(bins[f] if len(features) == 1 else bins[f] * PAIR_BINS // BINS for f in features)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 30, rate: float = 0.1) -> Model:
    """Fit on measures and 0/1 labels; with no rows every score is 0.5."""
    if not len(y):
        return Model(0.0, [], [])
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T, strict=True)]
    total, tables = np.full(len(y), start), []

    def boost(parts: list[tuple[int, ...]], cells: int, index: list[np.ndarray], times: int) -> None:
        nonlocal total
        own = [np.zeros((cells,) * len(p)) for p in parts]
        for _ in range(times):
            for table, at in zip(own, index, strict=True):
                p = 1 / (1 + np.exp(-total))
                g, h = (np.bincount(at, v, table.size).reshape(table.shape) for v in (y - p, p * (1 - p)))
                step = rate * _tree(g, h, 2)
                table += step
                total = total + step.ravel()[at]
        tables.extend(zip(parts, own, strict=True))

    boost([(k,) for k in range(len(bins))], BINS, bins, rounds)
    p = 1 / (1 + np.exp(-total))
    coarse = [b * PAIR_BINS // BINS for b in bins]
    gains = []
    for a, b in combinations(range(len(bins)), 2):
        g, h = (np.bincount(coarse[a] * PAIR_BINS + coarse[b], v, PAIR_BINS**2) for v in (y - p, p * (1 - p)))
        gains.append((float((g**2 / (h + 1)).sum()), (a, b)))
    chosen = [pair for _, pair in sorted(gains, reverse=True)[:PAIRS]]
    boost(chosen, PAIR_BINS, [coarse[a] * PAIR_BINS + coarse[b] for a, b in chosen], pair_rounds)
    return Model(start, edges, tables)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its measures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                x = measures(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))], names=["doc_id", "x"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, x array<float>")


def learn(measured_docs: DataFrame, labels: DataFrame, label_col: str = "quality", most_rows: int = MOST_ROWS) -> Model:
    """Fit a model on at most ``most_rows`` labelled documents; null labels don't count."""
    rows = measured_docs.join(labels.select("doc_id", F.col(label_col).cast("int").alias("y")).filter("y in (0, 1)"), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "y").limit(most_rows).select("x", "y").toArrow()
    x = np.array(rows["x"].to_pylist(), np.float32).reshape(len(rows), -1)
    return fit(x, rows["y"].to_numpy().astype(float))


def good_documents(docs: DataFrame, model: Model, text_col: str = "text", good: float = GOOD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``good``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(model.score(measures(part.column(at))) >= good))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, learning from four fifths of the labels.

    Returns doc_id, held_out, score and predicted, one row per document. Null and
    empty texts are scored by their measures like all others.
    """
    rows = stored(measured(documents(spark, data_dir)).withColumn("held_out", in_remainder("doc_id", 5, 0)), "measures")
    model = learn(rows.filter("not held_out"), spark.read.parquet(table_path(data_dir, "labels")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            score = model.score(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array((score >= GOOD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return rows.select("doc_id", "held_out", "x").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
