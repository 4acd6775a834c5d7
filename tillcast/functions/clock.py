"""Wall-clock arithmetic on `timestamp_ntz` columns.

Time of day is represented as microseconds since midnight. Spark's `date_format`, `date_trunc` and
`timestampdiff` convert through the session time zone and shift times that fall in a daylight-saving
gap, so they are never applied to a timestamp here.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def to_micros(value: time | timedelta) -> int:
    """Convert a time of day or a duration to microseconds."""
    if isinstance(value, time):
        value = datetime.combine(date.min, value) - datetime.min
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def time_of_day(timestamp_col: str) -> Column:
    """Return the microseconds since midnight for a timestamp column."""
    return F.expr(
        f"pmod(({timestamp_col} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND, {DAY})"
    )


def minute_of_day(timestamp_col: str) -> Column:
    """Return the whole minutes since midnight for a timestamp column."""
    return F.expr(f"hour({timestamp_col}) * 60 + minute({timestamp_col})")


def at_time(day: Column | str, offset_micros: Column | int) -> Column:
    """Return the timestamp `offset_micros` microseconds after the start of `day`."""
    return (
        F.to_date(day).cast("timestamp_ntz")
        + F.expr("INTERVAL 1 MICROSECOND") * offset_micros
    )


def minute_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the minute."""
    return at_time(timestamp_col, minute_of_day(timestamp_col).cast("bigint") * MINUTE)


def to_event_time(timestamp_col: str) -> Column:
    """Interpret a wall-clock column as UTC, truncated to the second. Watermarks require zoned timestamps."""
    return F.expr(
        f"timestamp_seconds(floor(CAST({timestamp_col} - {_EPOCH} AS DECIMAL(18, 6))))"
    )


def from_event_time(timestamp_col: str) -> Column:
    """Convert a zoned timestamp column to UTC wall-clock time, truncated to the second."""
    return F.expr(f"{_EPOCH} + INTERVAL 1 SECOND * unix_seconds({timestamp_col})")


def format_date(timestamp_col: str) -> Column:
    """Format the date as `dd/MM/yyyy`."""
    return F.date_format(F.to_date(timestamp_col), "dd/MM/yyyy")


def format_minute(timestamp_col: str) -> Column:
    """Format the time of day as `HH:mm`."""
    return _format_time_parts(timestamp_col, "hour", "minute")


def format_time(timestamp_col: str) -> Column:
    """Format the time of day as `HH:mm:ss`, dropping fractional seconds."""
    return _format_time_parts(timestamp_col, "hour", "minute", "second")


def _format_time_parts(timestamp_col: str, *parts: str) -> Column:
    return F.expr(
        " || ':' || ".join(
            f"lpad(string({part}({timestamp_col})), 2, '0')" for part in parts
        )
    )
