"""Date helpers: month arithmetic on an integer month index, strict parsing and day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import ColumnLike, _col


def month_index(c: ColumnLike) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), so month arithmetic is integer arithmetic."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def month_index_of(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def month_start(index: ColumnLike) -> Column:
    """First day of the month with the given month index."""
    i = _col(index)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def two_digit_month(c: ColumnLike) -> Column:
    """``'01'`` to ``'12'``: the month of a date or timestamp as text."""
    return F.lpad(F.month(_col(c)).cast("string"), 2, "0")


def parse_yyyymmdd(c: ColumnLike) -> Column:
    """Eight-digit ``yyyyMMdd`` text that names a real calendar day, as a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def date_id(c: ColumnLike) -> Column:
    """``yyyyMMdd`` integer id of a date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def minus_one_month(day: dt.date) -> dt.date:
    """Calendar month back; a month end maps to the month end, a missing day to the shorter month's last day."""
    import calendar

    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    last = calendar.monthrange(year, month)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return dt.date(year, month, last if is_month_end else min(day.day, last))
