"""UTC time buckets computed from epoch microseconds.

These do not depend on ``spark.sql.session.timeZone``: a minute, hour, day or
week always starts at a whole UTC boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the ``micros``-long bucket holding ``ts`` (aligned to the epoch)."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def minute_start(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def hour_start(ts: Column) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_start(ts: Column) -> Column:
    """The Monday (UTC) of the week holding ``ts``; 1970-01-01 was a Thursday."""
    d = utc_day_number(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(MICROS_PER_SECOND))
