"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return timestamp.astimezone(UTC).date()


def _to_utc_ntz(instant: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp column."""
    return _to_utc_ntz(instant).cast("date")


def iso_time(instant: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting the fractional seconds when zero."""
    formatted = F.replace(_to_utc_ntz(instant).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        formatted.contains("."),
        F.rpad(formatted, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0"),
    ).otherwise(formatted)
    return F.concat(padded, F.lit("+00:00"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null for any other format or an invalid date."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss[.ffffff]`` timestamp with a required UTC offset, returning null if invalid."""
    local_time_as_utc = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    offset = F.when(text.endswith("Z"), "00:00").otherwise(
        F.right(text, F.lit(len("+hh:mm")))
    )
    return local_time_as_utc - offset.try_cast("interval hour to minute")
