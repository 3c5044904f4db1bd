"""Text cleaning expressions.

Spark's built-in ``trim`` and ``initcap`` know only the space character, so
trimming and title-casing here are written with Unicode-aware regular
expressions and higher-order functions that stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which title-casing starts a new word, besides white space.
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

# Condition keywords that add the condition weight to the rule score.
CONDITION_KEYWORDS = ("cardiac", "hypertension", "diabetes")

_TRIM = r"(?U)^\s+|\s+$"


def _char_class(chars: str) -> str:
    return "".join("\\" + c if c in "[]\\^-" else c for c in chars)


_WORD_START = r"(?U)(?<=[\s" + _char_class(WORD_DELIMITERS) + "])"


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, newlines, no-break spaces...)."""
    return F.regexp_replace(text, _TRIM, "")


def initcap_words(text: Column) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    A word starts at the beginning or after white space or one of
    ``WORD_DELIMITERS``; an apostrophe does not start one, so
    ``mary-jane o'neil`` becomes ``Mary-Jane O'neil``. White space is kept.
    """
    pieces = F.split(text, _WORD_START)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def contains_any(text: Column, keywords=CONDITION_KEYWORDS) -> Column:
    """True when the lower-cased text contains any keyword as a substring (null text gives false)."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    result = F.lit(False)
    for word in keywords:
        result = result | lowered.contains(word)
    return result


def normalize_gender(text: Column) -> Column:
    """``male``/``m`` -> Male, ``female``/``f`` -> Female, anything else -> Unknown.

    Case is ignored; surrounding white space is not trimmed.
    """
    lowered = F.lower(text)
    return (
        F.when(lowered.isin("male", "m"), F.lit("Male"))
        .when(lowered.isin("female", "f"), F.lit("Female"))
        .otherwise(F.lit("Unknown"))
    )
