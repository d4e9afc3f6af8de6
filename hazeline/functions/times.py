"""UTC time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    timestamp_add,
    trim,
    unix_micros,
    when,
)

from hazeline.functions.sql_text import identifier, literal

# Bucket size for splitting ordered processing of hot keys. Must divide an hour evenly.
TIME_SLICE = timedelta(minutes=10)

_EPOCH = datetime(1970, 1, 1)
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. A naive `timestamp` is treated as UTC."""
    return expr(literal(timestamp))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_literal(_EPOCH))


def parse_iso_utc(column: str) -> Column:
    """Parse ISO-8601 strings with `Z`, an offset or no zone to UTC; return null for anything else.

    The format is validated first because Spark also accepts bare dates, zone names and more.
    """
    text = trim(column)
    text_with_zone = when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return to_utc_ntz(text_with_zone.try_cast("timestamp_ltz"))


def utc_date(column: str = "recorded_at") -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return expr(f"CAST({identifier(column)} AS DATE)")


def hour_number(column: str = "recorded_at") -> Column:
    """Return whole hours since the Unix epoch, a compact key for grouping and hour ranges."""
    timestamp = identifier(column)
    return expr(f"unix_date(CAST({timestamp} AS DATE)) * 24L + hour({timestamp})")


def time_slice(column: str = "recorded_at") -> Column:
    """Return the number of whole `TIME_SLICE` intervals since the Unix epoch."""
    slice_minutes = TIME_SLICE // timedelta(minutes=1)
    slice_in_hour = expr(f"minute({identifier(column)}) DIV {slice_minutes}")
    return hour_number(column) * (60 // slice_minutes) + slice_in_hour


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an `hour_number` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, utc_literal(_EPOCH))


def span(**duration: float) -> Column:
    """Build an interval literal from `timedelta` keyword arguments, e.g. `span(hours=6)`."""
    microseconds = timedelta(**duration) // timedelta(microseconds=1)
    return expr(f"INTERVAL {microseconds} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def daily_harmonics(hour_col: str) -> list[Column]:
    """Return sine and cosine features of an hour column for 24-hour and 12-hour periods."""
    return [
        expr(f"{trig_func}(2 * pi() * {identifier(hour_col)} / {period})")
        for period in (24, 12)
        for trig_func in ("sin", "cos")
    ]
