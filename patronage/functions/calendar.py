"""Rolling years named by their last day.

A rolling year is the twelve calendar months ending with the month of its period end. An
order's age at a period end counts whole calendar months back from the period's month: 0 is
the period's own month, 11 the first month of the year, and a negative age is an order after
the period. Months are handled as integers ``12 * year + month`` so that no day arithmetic
(which drifts on month ends) is involved.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column | str) -> Column:
    """``12 * year + month`` of a date column, as an int."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(c) * 12 + F.month(c)).cast("int")


def first_day(month: Column) -> Column:
    """The first day of a month given as ``12 * year + month``."""
    return F.make_date(F.floor((month - 1) / 12).cast("int"), ((month - 1) % 12 + 1).cast("int"), F.lit(1))


def month_index_of(day: dt.date) -> int:
    return day.year * 12 + day.month


def month_end(year: int, month: int) -> dt.date:
    first_next = dt.date(year + month // 12, month % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def period_start(period_end: dt.date) -> dt.date:
    """First day of the month eleven months before the period end's month."""
    m = month_index_of(period_end) - 11
    y, mo = divmod(m - 1, 12)
    return dt.date(y, mo + 1, 1)


def year_ends(month: int, years: Iterable[int]) -> list[dt.date]:
    """The last day of ``month`` in each of ``years``."""
    return [month_end(y, month) for y in years]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from ``first``'s month to ``last``'s month, inclusive."""
    out = []
    m = month_index_of(first)
    while m <= month_index_of(last):
        y, mo = divmod(m - 1, 12)
        out.append(month_end(y, mo + 1))
        m += 1
    return out


def check_period_ends(period_ends: Sequence[dt.date]) -> list[dt.date]:
    """Validate and sort period ends; each must be the last day of its month."""
    ends = sorted(set(period_ends))
    if not ends:
        raise ValueError("at least one period end is required")
    for p in ends:
        if month_end(p.year, p.month) != p:
            raise ValueError(f"period end {p} is not the last day of its month")
    return ends


# Default reporting calendar: rolling years ending 31 October 2021 to 2024.
OCTOBER_YEAR_ENDS = tuple(year_ends(10, range(2021, 2025)))
CURRENT = dt.date(2024, 10, 31)
PRIOR = dt.date(2023, 10, 31)
