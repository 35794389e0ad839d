"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, timestamp_add, unix_micros

from chargelens.functions.exact import truncating_div

MICROS_PER_SECOND = 1_000_000


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated towards zero."""
    return truncating_div(micros_between(start, end), lit(MICROS_PER_SECOND))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp")


def to_utc_date(timestamp: Column) -> Column:
    return to_utc_ntz(timestamp).cast("date")
