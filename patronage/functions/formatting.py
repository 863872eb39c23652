"""Display text for metric values, chosen by the measure's name.

The first matching rule wins, names compared case-insensitively:

1. the name contains ``pct``, ``rate`` or ``growth``: a percentage with one decimal and no
   thousands separator (``12.5%``, ``-20.0%``);
2. it contains ``revenue`` or ``demand``: dollars with separators and two decimals
   (``$1,234.00``, ``$-1,234.00``);
3. it is one of the head counts in ``COUNT_MEASURES``: the whole number, no separators;
4. anything else (revenue per customer too): separators and two decimals (``1,234.50``).

Values are rounded half away from zero to the shown decimals; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = ("current_acquired", "prior_acquired", "multi_buyers_year1", "total_buyers_year1")


def _fixed(value: Column, digits: int) -> Column:
    return F.round(value.cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})")


def format_measure(measure: Column, value: Column) -> Column:
    name = F.lower(measure)
    is_pct = name.contains("pct") | name.contains("rate") | name.contains("growth")
    is_money = name.contains("revenue") | name.contains("demand")
    is_count = name.isin(*COUNT_MEASURES)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(is_pct, F.concat(_fixed(value, 1).cast("string"), F.lit("%")))
        .when(is_money, F.concat(F.lit("$"), F.format_number(_fixed(value, 2), 2)))
        .when(is_count, _fixed(value, 0).cast("bigint").cast("string"))
        .otherwise(F.format_number(_fixed(value, 2), 2))
    )
