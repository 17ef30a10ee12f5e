"""Timestamps, epoch seconds, durations and pickup calendar parts.

Trip times are instants holding wall-clock times recorded as UTC.  Calendar
parts are taken from the UTC day of the instant, computed from epoch seconds so
that they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, fraction dropped toward minus infinity."""
    return F.unix_seconds(ts)


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``; negatives kept, NULL if either is."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with a fraction if there is one, whatever the session zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def pickup_month(ts: Column) -> Column:
    """Calendar month (1-12) in UTC."""
    return F.month(utc_date(ts))


def pickup_year(ts: Column) -> Column:
    """Calendar year in UTC."""
    return F.year(utc_date(ts))


def pickup_weekday(ts: Column) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(ts))
