"""Date expressions over the job start and end dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_year(date_col: str | Column = "fromDate") -> Column:
    """Calendar year of a date as an integer; null stays null."""
    return F.year(_col(date_col)).cast("int")


def month_start(date_col: str | Column = "fromDate") -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date_col), "month").cast("date")


def started_in_years(years: int | Iterable[int] | None,
                     date_col: str | Column = "fromDate") -> Column:
    """Predicate: the date falls in one of the given calendar years.

    A year Y means the half-open range [Y-01-01, (Y+1)-01-01).  Written as
    plain range comparisons (not ``year(d) IN (...)``) so a Parquet scan can
    push the filter down and skip row groups.  ``None`` keeps every row,
    null dates included; an empty list keeps nothing; a null date never
    passes a list.
    """
    if years is None:
        return F.lit(True)
    if isinstance(years, int):
        years = [years]
    years = sorted(set(int(y) for y in years))
    if not years:
        return F.lit(False)
    c = _col(date_col)
    # Adjacent years merge into one range, so [2018, 2019, 2020] is one test.
    ranges: list[list[int]] = []
    for y in years:
        if ranges and ranges[-1][1] == y:
            ranges[-1][1] = y + 1
        else:
            ranges.append([y, y + 1])
    cond = None
    for lo, hi in ranges:
        term = (c >= F.lit(dt.date(lo, 1, 1))) & (c < F.lit(dt.date(hi, 1, 1)))
        cond = term if cond is None else (cond | term)
    return cond
