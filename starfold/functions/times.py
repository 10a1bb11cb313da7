"""Conversions between epoch seconds and UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, when

# Later epoch values are invalid, usually because they are in milliseconds.
_EPOCH_SECONDS_UPPER_BOUND = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval."""
    return lit(seconds).cast("interval second")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounding down."""
    return floor((timestamp - _epoch()).cast("decimal(20, 6)")).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1970 to 2099."""
    return when(
        (seconds >= 0) & (seconds < _EPOCH_SECONDS_UPPER_BOUND),
        _epoch() + seconds_interval(seconds),
    )
