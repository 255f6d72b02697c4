"""UTC date parts of an instant, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The instant rendered as UTC wall-clock time in any session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts)).cast("long")


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall_clock(ts)).cast("long")


def month_start(d: Column) -> Column:
    """First day of the month of a date; the storage partition key."""
    return F.trunc(d, "month")
