"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import as_column

# Durations in microseconds, the unit of Spark's timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    value = as_column(value)
    divisor_column = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_column), divisor_column)


def time_slot(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide time bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))
