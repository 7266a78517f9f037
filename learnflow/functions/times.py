"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
DAY_FORMAT = "yyyyMMdd"

_MICROSECOND = "INTERVAL 1 MICROSECOND"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Counting from year 1 keeps every difference positive, so truncation always rounds down.
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_TO_EPOCH = 719_162 * SECONDS_PER_DAY

_DEVICE_TIME_PATTERN = (
    r"\A(19[7-9]\d|20\d\d)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)


def wall_clock() -> str:
    """Return the current UTC time in the table storage format, ``yyyy-MM-dd HH:mm:ss``."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from ``yyyy-MM-dd`` with an optional time of day."""
    return lit(text).cast("timestamp_ntz")


def parse_device_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null if invalid or outside 1970-2099."""
    return when(text.rlike(_DEVICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return time_bucket_index(timestamp, 1) - _SECONDS_TO_EPOCH


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type required for watermarks."""
    return timestamp_micros(epoch_micros(timestamp_ntz))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return call_function(
        "div", timestamp - expr(_YEAR_ONE), expr(f"INTERVAL {bucket_seconds} SECONDS")
    )


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the start of the bucket containing ``timestamp``; buckets are aligned to midnight."""
    return expr(_YEAR_ONE) + expr(
        f"INTERVAL {bucket_seconds} SECONDS"
    ) * time_bucket_index(timestamp, bucket_seconds)


def date_from_timestamp(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def date_from_millis(millis: Column) -> Column:
    """Convert non-negative epoch milliseconds to a UTC date."""
    epoch_days = call_function("div", millis, lit(SECONDS_PER_DAY * 1000))
    return date_from_unix_date(epoch_days.cast("int"))


def format_partition_date(timestamp: Column) -> Column:
    """Format a timestamp as an archive partition date (``yyyyMMdd``)."""
    return date_format(date_from_timestamp(timestamp), DAY_FORMAT)
