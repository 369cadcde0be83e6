"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone,
which shifts them around daylight-saving transitions. These functions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return whole_seconds_between(timestamp_literal(EPOCH), timestamp)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def format_timestamp(timestamp: Column, fraction_digits: int) -> Column:
    """Format a timestamp like `2025-10-01 13:00:00.000`, with fixed fractional-second precision."""
    text = timestamp.cast("string")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), fraction_digits, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def format_cursor_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for a feed request cursor, like `2025-10-01T13:00:00.000000Z`."""
    return F.concat(F.translate(format_timestamp(timestamp, 6), " ", "T"), F.lit("Z"))
