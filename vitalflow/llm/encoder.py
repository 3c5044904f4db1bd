"""Fast token ids from public tokenizer files.

Both kinds of tokenizer first take out their added tokens, such as an end marker, and then
split what lies between at white space, and words before punctuation. So each stretch can
be encoded alone and its ids reused wherever it occurs again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

_SPACE = r"\t-\r \x85\xa0  -     　"
#: A word up to its end or first punctuation. Tokenizers never join a letter or digit with a mark after it,
#: so a word is encoded once, whatever marks it comes with.
_BARE = rf"[0-9A-Za-zÀ-ÖØ-öø-ÿ]++(?![^!-/:-@\[-`{{-~{_SPACE}])"
#: Stretches that byte-level tokenizers never join: a word with the one space before it, marks, or white space.
WITH_SPACE = re.compile(f" ?{_BARE}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The same for tokenizers that drop white space.
WITHOUT_SPACE = re.compile(f"{_BARE}|[^{_SPACE}]+")
#: Letters that tokenizers spell one by one, whatever letters stand beside them.
LETTERS = "".join(c for c in map(chr, range(ord("A"), 256)) if re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
_PLAIN = re.compile(f" ?[{LETTERS}]+")

#: Stretches a Python worker remembers at most (about 100 MB), handles at once, and gives the
#: tokenizer at once: its answer takes far more memory than the ids.
REMEMBERED, AT_ONCE, ENCODED = 500_000, 100_000, 10_000


class Encoder:
    """Ids of texts, as the tokenizer's own ``encode`` gives them."""

    def __init__(self, definition: str, keeps_space: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.pattern = WITH_SPACE if keeps_space else WITHOUT_SPACE
        added = sorted((t["content"] for t in json.loads(definition).get("added_tokens") or []), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.model, self.spelling = self.tokenizer.model, {ord(c): self._spelled(c) for c in f" {LETTERS}"}
        self._forget()

    def _spelled(self, text: str) -> str:
        """A text as the tokenizer's model gets it."""
        normalizer = self.tokenizer.normalizer
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text))

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, new: list[str]) -> None:
        """Words of letters go straight to the model, which takes a quarter of the time; the tokenizer splits the others."""
        plain, others = [], []
        for word in new:
            (plain if _PLAIN.fullmatch(word) else others).append(word)
        flat, length = array("I"), array("i")
        for word in "\n".join(plain).translate(self.spelling).split("\n") if plain else []:
            tokens = self.model.tokenize(word)
            flat.extend([t.id for t in tokens])
            length.append(len(tokens))
        for k in range(0, len(others), ENCODED):
            for found in self.tokenizer.encode_batch_fast(others[k : k + ENCODED], add_special_tokens=False):
                flat.extend(ids := found.ids)
                length.append(len(ids))
        self.number.update(zip(chain(plain, others), range(len(self.number), len(self.number) + len(new)), strict=True))
        length = np.array(length, np.int32)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length, dtype=np.int64) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.array(flat, np.uint32)])

    def _stretches(self, text: str) -> Iterator[str]:
        """What can be encoded alone; white space before an added token ends there, as at the end of a text."""
        between = self.added.split(text) if self.added else [text]
        return chain.from_iterable([part] if k % 2 else (m.group() for m in self.pattern.finditer(part)) for k, part in enumerate(between))

    def _known(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each part has."""
        where = np.fromiter(map(self.number.get, parts, repeat(-1)), np.int64, len(parts))
        if (missing := np.flatnonzero(where < 0)).size:
            if len(self.number) > REMEMBERED:
                self._forget()
                missing = np.arange(len(parts))
            self._learn(list(dict.fromkeys(parts[i] for i in missing.tolist())))
            where[missing] = np.fromiter((self.number[parts[i]] for i in missing.tolist()), np.int64, len(missing))
        length = self.length[where].astype(np.int64)
        ends = np.cumsum(length)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[where] - ends + length, length)], length

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty) with ``end_id`` after them."""
        end, parts, counts = np.array([end_id], np.uint32), [], []
        for text in texts:
            if text and len(text) > 8 * AT_ONCE:
                yield from self._flush(parts, counts, end)
                parts, counts, found = [], [], self._stretches(text)
                pieces = []
                while some := list(islice(found, AT_ONCE)):
                    pieces.append(self._known(some)[0])
                yield np.concatenate([*pieces, end]).astype(np.uint32)
                continue
            if text and self.added and self.added.search(text):
                found = list(self._stretches(text))
            else:
                found = self.pattern.findall(text) if text else []
            parts += found
            counts.append(len(found))
            if len(parts) > AT_ONCE:
                yield from self._flush(parts, counts, end)
                parts, counts = [], []
        yield from self._flush(parts, counts, end)

    def _flush(self, parts: list[str], counts: list[int], end: np.ndarray) -> Iterator[np.ndarray]:
        if not counts:
            return
        ids, length = self._known(parts)
        stops = np.concatenate([[0], np.cumsum(length)])[np.cumsum(counts)]
        start = 0
        for stop in stops.tolist():
            yield np.concatenate([ids[start:stop], end]).astype(np.uint32)
            start = stop


_ENCODERS: dict[int, Encoder] = {}


def shared(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer's definition for the tasks (a few MB); only the driver reads the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition: Broadcast, keeps_space: bool) -> Encoder:
    """This worker's encoder, kept from task to task."""
    key = hash((definition.value, keeps_space))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition.value, keeps_space)
    return _ENCODERS[key]
