"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the k smallest distinct hashes of a text's five-word runs. Two
fingerprints tell how alike their texts are, how much of one lies in the other and
how many runs a text has; merged, they are the fingerprint of both texts together.
All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalflow.llm.store import SPACE

SHINGLE_WORDS = 5
SIZE = 128


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words, without regard to case; a shorter text has
    one run, and a null text or one without words has none."""
    bare = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    hashes = F.when(bare == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(bare, f"[{SPACE}]+"), lambda w: F.xxhash64(w)))

    def runs(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        # slice() would copy the whole array for every run.
        return F.when(F.size(h) > 0, F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))).otherwise(F.array().cast("array<bigint>"))

    # One step of transform binds the word hashes, so they are worked out once.
    return F.coalesce(F.element_at(F.transform(F.array(hashes), runs), 1), F.array().cast("array<bigint>"))


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending; empty without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, words))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part (0 to 1) of all shingles of both; 1 for two empty fingerprints."""
    shared = F.transform(F.array(merged(a, b, size)), lambda m: F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(F.element_at(shared, 1))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part (0 to 1) of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(both / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
