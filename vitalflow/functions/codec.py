"""Binary and identifier expressions: base64, UTF-8 and random ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: alphabet characters in groups of four, with at most two '=' of padding.
BASE64_TEXT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def base64_utf8_text(data: Column) -> Column:
    """Decode standard base64 and read the bytes as UTF-8; null when the data is
    null, not valid base64 or not valid UTF-8."""
    raw = F.when(data.rlike(BASE64_TEXT), F.try_to_binary(data, F.lit("base64")))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def base64_of_text(text: Column) -> Column:
    """UTF-8 bytes of a text in standard base64 (how a push envelope carries a
    message). Spark may break long base64 output into 76-character lines;
    the line breaks are removed."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")


def random_uuid() -> Column:
    """A random version-4 UUID per row, lower-case 8-4-4-4-12 hex."""
    return F.expr("uuid()")
