"""Safe numeric casts from JSON field text.

Spark's ``try_cast`` is more lenient than the rules below (it accepts ``1d``,
``1f`` and surrounding control characters), so each cast is guarded by a
pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalflow.functions.json import NUMBER, STRING

# Optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits and/or fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, with surrounding white space allowed (captured core in group 1).
PADDED_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"


def safe_bigint(text: Column) -> Column:
    """bigint when the text is an optional sign and digits (in range), else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def safe_double(text: Column) -> Column:
    """double when the text is a decimal number or ``NaN``, else null."""
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
    )


def reported_number(text: Column, kind: Column) -> Column:
    """A field given as a JSON number, or as a string holding a decimal number
    (white space allowed around it); anything else, ``"NaN"`` included, is null."""
    core = F.regexp_extract(text, PADDED_DECIMAL_TEXT, 1)  # empty, and so null as a number, if there is none
    return (
        F.when(kind == NUMBER, text.try_cast("double"))
        .when(kind == STRING, core.try_cast("double"))
    )


def number_or_zero(text: Column, kind: Column) -> Column:
    """Scoring input: ``reported_number`` with every unusable value read as 0.0."""
    return F.coalesce(reported_number(text, kind), F.lit(0.0))
