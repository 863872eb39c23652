"""How customers move between lifecycle states from one rolling year to the next.

At each period end a customer of a category is in exactly one state:

- ``new``: bought this rolling year, and never before;
- ``returning``: bought this rolling year, and before it;
- ``lapsed_13_24``, ``lapsed_25_36``, ``lapsed_37_plus``: last bought that many months ago;
- ``prospect``: no purchase yet at that period end.

The transition table counts customers per (category, period end, state a year earlier, state
now), the basis of churn and win-back reporting. It comes from the same per-customer history as
the segments; the previous state is a ``lag`` over a customer's few period rows (one per
period end), so no customer's orders are gathered and no join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import OCTOBER_YEAR_ENDS, check_period_ends, month_end
from patronage.operators.periods import customer_periods

STATES = ("prospect", "new", "returning", "lapsed_13_24", "lapsed_25_36", "lapsed_37_plus")


def lifecycle_state(last_age: Column, first_age: Column) -> Column:
    return (
        F.when(last_age.isNull(), "prospect")
        .when((last_age <= 11) & (first_age <= 11), "new")
        .when(last_age <= 11, "returning")
        .when(last_age <= 23, "lapsed_13_24")
        .when(last_age <= 35, "lapsed_25_36")
        .otherwise("lapsed_37_plus")
    )


def _year_before(p: dt.date) -> dt.date:
    return month_end(p.year - 1, p.month)


def segment_transitions(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS[1:], rows: int = 0) -> DataFrame:
    """Customers per (category, period_end, from_state, to_state), comparing each period end
    with the same month end a year earlier. Customers who are prospects at both ends are not
    counted. ``rows`` is at least the number of facts, as in ``periods.customer_months``."""
    ends = check_period_ends(period_ends)
    calendar = sorted(set(ends) | {_year_before(p) for p in ends})
    base = customer_periods(facts, calendar, horizons=(), rows=rows).select(
        "category", "customer_id", "period_end", lifecycle_state(F.col("last_age"), F.col("first_age")).alias("state")
    )
    # look the state of a year earlier up among the customer's own periods; without one the
    # customer was still a prospect then
    w = Window.partitionBy("category", "customer_id")
    states = F.map_from_entries(F.collect_list(F.struct("period_end", "state")).over(w))
    before = F.coalesce(F.try_element_at(states, F.col("_year_before")), F.lit("prospect"))
    year_before = F.to_date(F.last_day(F.add_months("period_end", -12)))
    moves = (
        base.withColumn("_year_before", year_before)
        .withColumn("from_state", before)
        .where(F.col("period_end").isin(*ends))
    )
    return moves.groupBy("category", "period_end", "from_state", F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("customers")
    )
