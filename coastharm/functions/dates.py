"""Sampling-date expressions.

The service sends ISO text such as ``2016-05-23``, ``2016-05-23Z`` or
``2016-05-23T00:00:00Z``.  Only the first ten characters are read, as a
calendar date without any time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sampling_date(text: Column | str) -> Column:
    """First ten characters as a ``yyyy-MM-dd`` date; NULL when unreadable."""
    head = F.substring(_as_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def year_of(date: Column | str) -> Column:
    return F.year(_as_col(date)).cast("int")


def month_text(date: Column | str) -> Column:
    """Two-character zero-padded month."""
    return F.lpad(F.month(_as_col(date)).cast("string"), 2, "0")


def day_text(date: Column | str) -> Column:
    """Two-character zero-padded day of month."""
    return F.lpad(F.dayofmonth(_as_col(date)).cast("string"), 2, "0")


def season(date: Column | str, fill_july_gap: bool = False) -> Column:
    """Sampling season of a date.

    January and February are Winter; March to June and 10-15 July are
    Spring; 16 July to December is Autumn.  The source rule compares the
    day as zero-padded text, so 1-9 July match no branch and get NULL; set
    ``fill_july_gap`` to call them Spring instead.
    """
    d = _as_col(date)
    m = F.month(d)
    day = F.dayofmonth(d)
    july_spring = (day >= 10) & (day <= 15)
    if fill_july_gap:
        july_spring = day <= 15
    return (
        F.when(m.isin(1, 2), F.lit("Winter"))
        .when(m.between(3, 6), F.lit("Spring"))
        .when((m == 7) & july_spring, F.lit("Spring"))
        .when((m == 7) & (day >= 16), F.lit("Autumn"))
        .when(m.between(8, 12), F.lit("Autumn"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_as_col(ts)) / F.lit(86400)).cast("int"))
