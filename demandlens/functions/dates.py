"""Date expressions: compact yyyyMMdd integers, backward week index, UTC day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a DATE; NULL unless it is a real 8-digit date.

    Built from arithmetic and a range check rather than a parser, so
    ``20171131``, ``0`` and ``2017113`` give NULL under ANSI mode instead of
    raising, and the result does not depend on the parser's leniency.
    """
    d = F.col(c) if isinstance(c, str) else c
    y = F.floor(d / 10000).cast("int")
    m = (F.floor(d / 100) % 100).cast("int")
    day = (d % 100).cast("int")
    month_ok = d.between(10000101, 99991231) & m.between(1, 12)
    month_days = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    valid = F.coalesce(month_ok & day.between(F.lit(1), month_days), F.lit(False))
    return F.when(valid, F.make_date(y, m, day))


def week_index(date_col: Column | str, anchor: dt.date) -> Column:
    """Whole weeks before the anchor, by floor division: week 0 ends on it."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.floor(F.datediff(F.lit(anchor), d) / 7).cast("int")


def newest_weeks(anchor: dt.date, weeks: int) -> tuple[dt.date, dt.date]:
    """The first and the last day of weeks 0..weeks-1."""
    return anchor - dt.timedelta(days=7 * weeks - 1), anchor


def within_days(c: Column | str, first: dt.date, last: dt.date) -> Column:
    """Whether a ``yyyyMMdd`` integer lies between two dates, inclusive.

    It compares the stored integer, so a scan can skip row groups by it.
    """
    d = F.col(c) if isinstance(c, str) else c
    return d.between(*(x.year * 10000 + x.month * 100 + x.day for x in (first, last)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def end_of_day(day: dt.date) -> dt.datetime:
    """The last microsecond of a UTC day."""
    return dt.datetime.combine(day, dt.time.max, dt.timezone.utc)


def days_between(later: Column | str | dt.date, earlier: Column | str) -> Column:
    a = F.lit(later) if isinstance(later, dt.date) else (F.col(later) if isinstance(later, str) else later)
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b)
