"""The active-buyer rollup: rolling-year buyers per category, counted many ways.

All of these read one base, ``customer_periods``: a row per (category, customer, period end).
A rolling year's buyers are the customers with a fact aged 0-11; their returning status comes
from the least age of their earlier facts (12 or more months back), computed in the same
aggregate rather than by joining earlier activity back in. ``rows`` is at least the number of facts:
with it, more facts are spread over more tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import OCTOBER_YEAR_ENDS
from patronage.operators.periods import customer_periods, tag_periods
from patronage.operators.segments import band_counts
from patronage.functions.calendar import month_index
from patronage.schema import ACTIVE, MONEY, ROLLUP_BAND_EDGES

KEYS = ("category", "period_end")


def rolling_periods(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS) -> DataFrame:
    """Tag each fact with every rolling year it falls in and its age in months there.

    A narrow projection plus a generator: no shuffle, and facts outside every year drop.
    """
    tagged = tag_periods(facts.withColumn("_m", month_index("order_date")), "_m", period_ends, max_age=11)
    return tagged.select(
        "category", "order_id", "period_end", "period_start", "customer_id", "order_date", "age"
    )


def year_buyers(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Customer-period rows of the rolling year's buyers (at least one fact aged 0-11)."""
    return customer_periods(facts, period_ends, horizons=(11,), rows=rows).where(F.col("orders_11") >= 1)


def customer_rollup(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Per (category, period_end, customer_id) buyer: orders, first-purchase orders, demand, units."""
    return year_buyers(facts, period_ends, rows).select(
        "category",
        "period_end",
        "customer_id",
        F.col("orders_11").cast("bigint").alias("orders"),
        F.col("first_orders_11").cast("bigint").alias("first_purchase_orders"),
        F.col("demand_11").cast(MONEY).alias("demand"),
        F.col("units_11").cast("bigint").alias("units"),
    )


def _status(prev):
    return (
        F.when(prev.isNull(), "new")
        .when(prev <= 23, "returning_13_24")
        .when(prev <= 35, "returning_25_36")
        .otherwise("returning_37_plus")
    )


def prior_activity(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Mark each rolling year's buyer as new or returning, by months since their latest earlier order."""
    prev = F.col("prev_age")
    return year_buyers(facts, period_ends, rows).select(
        "category",
        "period_end",
        "customer_id",
        _status(prev).alias("status"),
        prev.cast("int").alias("months_since_previous"),
    )


def _frequency(n, cap: int):
    cols = [F.count_if(n == k).alias(f"buyers_{k}") for k in range(1, cap)]
    return cols + [F.count_if(n >= cap).alias(f"buyers_{cap}_plus")]


def buyer_frequency(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, cap: int = 3, rows: int = 0) -> DataFrame:
    """Buyers with 1, 2, ... and ``cap`` or more orders in the rolling year, per category."""
    return year_buyers(facts, period_ends, rows).groupBy(*KEYS).agg(*_frequency(F.col("orders_11"), cap))


def _origins():
    prev = F.col("prev_age")
    return [
        F.count_if(F.col("first_orders_11") > 0).alias("acquired"),
        F.count_if(prev.between(12, 23)).alias("retained_13_24"),
        F.count_if(prev.between(24, 35)).alias("retained_25_36"),
        F.count_if(prev >= 36).alias("retained_37_plus"),
    ]


def acquisition_retention_counts(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Buyers newly acquired this rolling year, and buyers returning after 13-24, 25-36 and 37+ months."""
    return year_buyers(facts, period_ends, rows).groupBy(*KEYS).agg(*_origins())


def _totals():
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders_11").cast("bigint").alias("orders"),
        F.sum("demand_11").cast(MONEY).alias("demand"),
        F.sum("units_11").cast("bigint").alias("units"),
    ]


def segment_totals(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Customers, orders, demand and units of each rolling year's buyers, per category."""
    return year_buyers(facts, period_ends, rows).groupBy(*KEYS).agg(*_totals())


def _band_names(edges: Sequence[float]) -> list[str]:
    def fmt(e):
        return str(int(e)) if float(e).is_integer() else str(e).replace(".", "_")

    bounds = [0, *edges]
    names = [f"aov_{fmt(lo)}_{fmt(hi)}" for lo, hi in zip(bounds, edges)]
    return names + [f"aov_{fmt(edges[-1])}_plus"]


def aov_bands(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = ROLLUP_BAND_EDGES, rows: int = 0) -> DataFrame:
    """Rolling-year buyers per band of average order value (their demand / their orders)."""
    bands = band_counts(F.col("cents_11"), F.col("orders_11"), edges, _band_names(edges))
    return year_buyers(facts, period_ends, rows).groupBy(*KEYS).agg(*bands)


def active_buyer_summary(
    facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = ROLLUP_BAND_EDGES, cap: int = 3, rows: int = 0
) -> DataFrame:
    """The whole active-buyer rollup in one aggregate: frequency, origins, totals and AOV bands."""
    names = _band_names(edges)
    agg = year_buyers(facts, period_ends, rows).groupBy("category", "period_start", "period_end").agg(
        *_totals(),
        *_frequency(F.col("orders_11"), cap),
        *_origins(),
        *band_counts(F.col("cents_11"), F.col("orders_11"), edges, names),
    )
    freq = [f"buyers_{k}" for k in range(1, cap)] + [f"buyers_{cap}_plus"]
    return agg.select(
        "category",
        F.lit(ACTIVE).alias("segment"),
        "period_start",
        "period_end",
        "customers",
        *freq,
        "acquired",
        "retained_13_24",
        "retained_25_36",
        "retained_37_plus",
        "orders",
        "demand",
        "units",
        *names,
    )
