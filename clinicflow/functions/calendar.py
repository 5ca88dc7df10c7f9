"""Reporting windows as column expressions.

A nightly extract runs for an as-of date and a feed's day offsets.  Written as
expressions, one plan computes the window of every logged run at once, so backfills
need no driver loop.  ``start = as_of + start_day`` and ``end = as_of + end_day``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def ymd(c) -> Column:
    """A date as ``yyyyMMdd`` text, the form used in published names."""
    return F.date_format(_as_col(c), "yyyyMMdd")


def day_window(as_of, start_day, end_day, add_day) -> tuple[Column, Column, Column]:
    """(start, end, add): the day window and its exclusive upper bound ``end + add_day``."""
    start = F.date_add(_as_col(as_of), _as_col(start_day))
    end = F.date_add(_as_col(as_of), _as_col(end_day))
    return start, end, F.date_add(end, _as_col(add_day))


def month_window(start, end) -> tuple[Column, Column, Column]:
    """Whole calendar months around a day window: first day, last day, the day after."""
    last = F.last_day(_as_col(end))
    return F.trunc(_as_col(start), "month"), last, F.date_add(last, 1)


def period_keys(start) -> tuple[Column, Column]:
    """(year_month, year) of the window start, as ``yyyyMM`` and ``yyyy`` text."""
    return F.date_format(_as_col(start), "yyyyMM"), F.date_format(_as_col(start), "yyyy")


def year_days(as_of, start) -> Column:
    """Whole days from 1 January of the start's year to the as-of date."""
    return F.datediff(_as_col(as_of), F.trunc(_as_col(start), "year"))


def year_window(year) -> tuple[Column, Column]:
    """1 January and 31 December of a year."""
    y = _as_col(year)
    return F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31))


def resolve_window(monthly, as_of, start_day, end_day, add_day) -> tuple[Column, Column, Column]:
    """The window a feed uses: whole months when ``monthly`` is true, else days."""
    start, end, add = day_window(as_of, start_day, end_day, add_day)
    m_start, m_end, m_add = month_window(start, end)
    flag = _as_col(monthly)
    return (F.when(flag, m_start).otherwise(start),
            F.when(flag, m_end).otherwise(end),
            F.when(flag, m_add).otherwise(add))


def period_label(name, label_kind, window_start, window_end, start, year) -> Column:
    """The published name of an extract: by range, month, year or the bare name."""
    kind = _as_col(label_kind)
    base = _as_col(name)
    return (F.when(kind == "range",
                   F.concat_ws("_", base, ymd(window_start), ymd(window_end)))
            .when(kind == "month", F.concat_ws("_", base, F.date_format(_as_col(start), "yyyyMM")))
            .when(kind == "year", F.concat_ws("_", base, _as_col(year).cast("string")))
            .when(kind == "bare", base))
