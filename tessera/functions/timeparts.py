"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end`` / 3600; null if either is null."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end)) / F.lit(3600.0)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(as_col(col)), "month")


def year_month_label(col: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(as_col(col), "yyyy-MM")


def seconds_of_day(col: Column | str) -> Column:
    """Seconds since midnight of a timestamp."""
    c = as_col(col)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("int")


def is_after_time_of_day(col: Column | str, hh_mm_ss: str) -> Column:
    """True when the time of day is at or after ``hh_mm_ss``; null timestamps give false."""
    h, m, s = (int(x) for x in hh_mm_ss.split(":"))
    return F.coalesce(seconds_of_day(col) >= F.lit(h * 3600 + m * 60 + s), F.lit(False))


def relative_date(as_of: dt.datetime | dt.date, days: int = 0) -> Column:
    """A fixed as-of time shifted by whole days (instead of reading the wall clock)."""
    base = F.lit(as_of)
    if isinstance(as_of, dt.datetime):
        return F.timestamp_add("DAY", F.lit(days), base)
    return F.date_add(base, days)


def as_of_ntz(value: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` literal as ``timestamp_ntz``."""
    return F.lit(value).cast("timestamp_ntz")
