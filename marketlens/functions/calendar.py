"""Reporting calendar: month and week labels and whole-day differences."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp's calendar date; NULL stays NULL.

    Built from the date's year and month, so the label never depends on the session's
    time zone.
    """
    d = F.to_date(_col(ts))
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def week_label(ts: Column | str) -> Column:
    """``yyyy-ww`` week of a timestamp, weeks starting on Monday.

    The number is ``floor((day_of_year - weekday + 10) / 7)`` with Monday = 1 ... Sunday = 7,
    so week 01 is the first week with four or more days in the calendar year; days before
    it fall in week 00 and a late-December Monday can open week 53. The year is always
    the calendar year of the date (unlike ISO weeks). Spark's ``weekday`` counts
    Monday = 0, hence the ``+ 9``. A NULL timestamp gives NULL, never ``null-null``.
    """
    d = F.to_date(_col(ts))
    number = F.floor((F.dayofyear(d) - F.weekday(d) + F.lit(9)) / F.lit(7)).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(number.cast("string"), 2, "0"))


def day_count(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
