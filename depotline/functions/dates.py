"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def at_utc_time(d: Column, seconds_after_midnight: int) -> Column:
    """Timestamp of ``d`` at a UTC time of day."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 + F.lit(seconds_after_midnight))


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal for a naive UTC ``datetime``."""
    epoch = dt.datetime(1970, 1, 1)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def week_start(d: Column) -> Column:
    """Monday on or before ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def days_between(later: Column, earlier: Column) -> Column:
    """Signed whole days ``later - earlier``; NULL if either is NULL."""
    return F.datediff(later, earlier)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed hours between two timestamps, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
