"""Timestamp parsing and formatting, independent of the session time zone.

All times are UTC instants. Text is parsed with an explicit zone designator
and rendered from the UTC wall clock, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional dot and 1-6 fraction digits, then Z.
STRICT_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
# Date, T or space, time, optional 1-6 fraction digits, optional Z or +00:00.
LENIENT_UTC_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|\+00:00)?\z"

DAY_MICROS = 86_400_000_000

_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def utc_now() -> datetime:
    """The current time as an aware UTC datetime, read once on the Spark driver."""
    return datetime.now(timezone.utc)


def now_literal(now: datetime | None) -> Column:
    """A fixed timestamp literal for a job run (``now`` or the current time)."""
    return F.lit(now or utc_now()).cast("timestamp")


def parse_strict_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z`` as UTC; anything else gives null."""
    return F.when(text.rlike(STRICT_UTC_TEXT), F.try_to_timestamp(text, F.lit(_PARSE_PATTERN)))


def parse_lenient_utc(text: Column) -> Column:
    """Parse date, ``T`` or space, time, 0-6 fraction digits and an optional
    ``Z`` or ``+00:00`` as UTC; anything else gives null."""
    normalized = F.concat(
        F.regexp_extract(text, LENIENT_UTC_TEXT, 1), F.lit("T"),
        F.regexp_extract(text, LENIENT_UTC_TEXT, 2), F.lit("Z"),
    )
    return F.when(text.rlike(LENIENT_UTC_TEXT), F.try_to_timestamp(normalized, F.lit(_PARSE_PATTERN)))


def format_utc(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))

    def part(unit: int, size: int, width: int) -> Column:
        return F.lpad((F.floor(micros / F.lit(unit)) % size).cast("string"), width, "0")

    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), part(3_600_000_000, 24, 2), F.lit(":"), part(60_000_000, 60, 2), F.lit(":"),
        part(1_000_000, 60, 2), F.lit("."), part(1, 1_000_000, 6), F.lit("Z"))


def format_utc_python(ts: datetime) -> str:
    """The same rendering for a driver-side datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant.

    Division gives a double, which is exact for whole days only: so the time of day goes first."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int"))
