"""Exact ratios and rounding.

Metrics are ratios of sums, reported rounded half away from zero. Rounding a binary
double can land on the wrong side of a tie (1.005 is stored just below 1.005), so every
ratio here is divided in decimal arithmetic and rounded as a decimal, then handed out as a
double. A ratio whose denominator is 0 or NULL is NULL, which also keeps ANSI mode from
raising on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for ratios: 24 digits, 2 after the point, holds any count or money sum.
_OPERAND = "decimal(24,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quotient(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` as a decimal with 14 fractional digits; NULL when den is 0 or NULL.

    The 14 digits are enough to round the quotient correctly to 0-2 decimals: a quotient
    that is not itself a tie stays at least ``1 / (20 * den)`` away from one.
    """
    n = (_col(num) * F.lit(factor)).cast(_OPERAND)
    d = _col(den).cast(_OPERAND)
    return n / F.nullif(d, F.lit(0).cast(_OPERAND))


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(_col(value), digits).cast("double")


def ratio(num: Column | str, den: Column | str, digits: int, factor: int = 1) -> Column:
    """``round(factor * num / den, digits)``, exact, half away from zero, as a double."""
    return round_half_away(exact_quotient(num, den, factor), digits)


def pct(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """Percentage ``round(100 * num / den, digits)``."""
    return ratio(num, den, digits, factor=100)


def growth_pct(current: Column | str, prior: Column | str, digits: int = 1) -> Column:
    """Percent change ``round(100 * (current - prior) / prior, digits)``; NULL if either is NULL."""
    return ratio(_col(current) - _col(prior), prior, digits, factor=100)


def sum_or_null(c: Column | str) -> Column:
    """SQL ``SUM``: skips NULLs and is NULL over no values (Spark's ``sum`` already is)."""
    return F.sum(_col(c))
