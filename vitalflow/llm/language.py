"""Language identification in two steps: first the family, then the language.

Linear support vector machines on letter trigrams decide between two classes at a
time: every pair of families, and within a family every pair of its languages. The
class that wins most of its duels is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.store import documents, in_remainder
from vitalflow.llm.words import slices, text_bytes

#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
SIZE = 4096
#: Texts learned from at most, and the bytes of each that are read when learning.
MOST_TEXTS = 4000
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Number of the trigram that ends at each byte; all but letters count as a space."""
    x = np.concatenate([np.full(2, 32, np.uint32), _LETTER[data]])
    return ((x[2:] + x[1:-1] * np.uint32(257) + x[:-2] * np.uint32(66049)) * np.uint32(2654435761)) >> np.uint32(20)


def _separate(x: np.ndarray, y: np.ndarray, steps: int = 300, keep: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; y is 1 or -1. The last weight is the constant."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        norm = np.linalg.norm(v)
        v /= norm
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - (keep * ahead - x.T @ (weight * y * slack)) / (norm + keep)
    return w


class Model(NamedTuple):
    """``classes``: families, each with its languages. ``duels``: for each, the pair that it decides and its weights."""

    families: list[list[str]]
    duels: list[tuple[int, int, int]]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is (0 to 1)."""
        data, offsets = text_bytes(pc.utf8_lower(column))
        grams, size = _grams(data), np.maximum(np.diff(offsets), 1)
        margins = [(np.diff(np.concatenate([[0], np.cumsum(w[:-1][grams], dtype=np.float64)])[offsets]) / size + w[-1]) for w in self.weights]

        def won(group: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
            votes, sure = np.zeros((classes, len(column))), np.ones((classes, len(column)))
            for (g, a, b), margin in zip(self.duels, margins, strict=True):
                if g == group:
                    p = 1 / (1 + np.exp(-3 * margin))
                    votes[a] += (margin >= 0) + p / classes
                    votes[b] += (margin < 0) + (1 - p) / classes
                    sure[a], sure[b] = np.minimum(sure[a], p), np.minimum(sure[b], 1 - p)
            best = votes.argmax(axis=0)
            return best, sure[best, np.arange(len(column))]

        family, sure = won(-1, len(self.families))
        names, score = np.full(len(column), "und", object), np.zeros(len(column))
        for k, languages in enumerate(self.families):
            best, surer = won(k, len(languages))
            own = family == k
            names[own], score[own] = np.array(languages, object)[best[own]], (sure * surer)[own]
        plain = np.diff(np.concatenate([[0], np.cumsum(_LETTER[data] != 32)])[offsets]) if len(data) else np.zeros(len(column))
        ascii_letters = np.diff(np.concatenate([[0], np.cumsum((_LETTER[data] != 32) & (data < 128))])[offsets]) if len(data) else plain
        for row in np.flatnonzero(ascii_letters == 0):
            if not any(map(str.isalpha, column[int(row)].as_py() or "")):
                names[row], score[row] = "und", 0.0
        return names.tolist(), score


def fit(x: np.ndarray, languages: list[str]) -> Model:
    """Fit on trigram shares and the language of each row; without rows every text is ``und``."""
    known = sorted(set(languages))
    groups: dict[str, list[str]] = {}
    for code in known:
        groups.setdefault(FAMILY.get(code, code), []).append(code)
    families, y = list(groups.values()), np.array(languages, object)
    scale = (1 / np.sqrt(x.mean(axis=0) + 1e-6)).astype(np.float32) if len(x) else np.ones(SIZE, np.float32)
    duels, weights = [], []
    for group, classes in [(-1, families), *((k, [[c] for c in f]) for k, f in enumerate(families))]:
        for a, b in combinations(range(len(classes)), 2):
            rows = np.isin(y, classes[a] + classes[b])
            w = _separate(x[rows] * scale, np.where(np.isin(y[rows], classes[a]), 1, -1).astype(np.float32))
            duels.append((group, a, b))
            weights.append(np.append(w[:-1] * scale, w[-1]))
    return Model(families, duels, np.array(weights, np.float32))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", most_texts: int = MOST_TEXTS) -> Model:
    """Fit on about ``most_texts`` texts, as many of each language, chosen by a hash of
    their id. Rows without text or language don't count."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(v) for code, n in counts.items() for v in (code, min(1.0, most_texts / len(counts) / n))]) if counts else F.create_map()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for part in slices(batch, 0):
                data, offsets = text_bytes(pc.utf8_lower(part.column(0)))
                grams = _grams(data)
                vectors += [(np.bincount(grams[a:b], minlength=SIZE) / max(b - a, 1)).astype(np.float32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column(1)], names=["x", "lang"])

    if not counts:
        return fit(np.zeros((0, SIZE), np.float32), [])
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    got = drawn.mapInArrow(run, "x binary, lang string").toArrow()
    return fit(np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(-1, SIZE), got["lang"].to_pylist())


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score. A text that is null or has no
    letter is ``und`` with score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names, score = model.predict(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = in_remainder("doc_id", 4, 2)
    return identify(docs, learn(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
