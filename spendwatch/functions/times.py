"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_micros`` and ``date_format`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    substring_index,
)

# Timestamp resolution, used to convert an exclusive range bound to an inclusive one.
ONE_MICROSECOND = timedelta(microseconds=1)


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {duration // ONE_MICROSECOND} MICROSECONDS")


def event_day(timestamp_col: str = "fecha_hora") -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp_col).cast("date")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``. Plain ``isin`` fails on dates before the year 1000."""
    return date_col.isin([lit(day.isoformat()).cast("date") for day in dates])


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - time_literal(datetime(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)
