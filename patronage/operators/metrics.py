"""The sixteen standard metrics over a segment summary: nine snapshots and seven trends.

A snapshot is one row per category at one period end; its trend is the same formula for every
period end, one row per (category, period_end), in date order. Each formula is written once
and serves both. All inputs are summary rows (categories x segments x periods), so each metric
is one small aggregate; ratios are exact and rounded half away from zero (see ``numeric``).

Definitions worth knowing when reading the numbers:

- "retention" is the returning share of *this* year's buyers, not the share of last year's
  buyers who came back; a row with any retained count NULL adds nothing to the numerator;
- revenue growth adds up every segment, overlapping and lapsed ones included, so it can move
  against active-buyer demand (the active segment alone gives true growth);
- customer-file ratios mix one year of activity for active buyers with all history for lapsed
  ones;
- the revenue mix counts '37+ Month' twice, since it lies inside '13+ Month'.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, PRIOR
from patronage.functions.numeric import growth_pct, pct, ratio, round_half_away
from patronage.schema import ACTIVE, FILE_SEGMENTS, MIX_SEGMENTS, NEW


def _scope(s: DataFrame, segments, period: dt.date | None) -> tuple[DataFrame, list[str]]:
    rows = s if segments is None else s.where(F.col("segment").isin(*segments))
    if period is not None:
        return rows.where(F.col("period_end") == F.lit(period)), ["category"]
    return rows, ["category", "period_end"]


def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*keys)


def returning_buyers() -> Column:
    """Per summary row, the three retained counts added; NULL if any of them is NULL."""
    return F.col("retained_13_24") + F.col("retained_25_36") + F.col("retained_37_plus")


# --- formulas shared by snapshot and trend --------------------------------------------------


def retention(s: DataFrame, period: dt.date | None = None, segments=(ACTIVE,)) -> DataFrame:
    """Returning share of the rolling year's buyers: 100 * sum(retained) / sum(customers), 1 dp."""
    rows, keys = _scope(s, segments, period)
    out = rows.groupBy(*keys).agg(pct(F.sum(returning_buyers()), F.sum("customers")).alias("retention_rate"))
    return out if period is not None else _ordered(out, keys)


def revenue_per_customer_at(s: DataFrame, period: dt.date | None = None, segments=FILE_SEGMENTS) -> DataFrame:
    """Demand per customer-file member, 2 dp."""
    rows, keys = _scope(s, segments, period)
    out = rows.groupBy(*keys).agg(ratio(F.sum("demand"), F.sum("customers"), 2).alias("arpc"))
    return out if period is not None else _ordered(out, keys)


def frequency_at(s: DataFrame, period: dt.date | None = None, segments=FILE_SEGMENTS) -> DataFrame:
    """Orders per customer-file member, 2 dp."""
    rows, keys = _scope(s, segments, period)
    out = rows.groupBy(*keys).agg(ratio(F.sum("orders"), F.sum("customers"), 2).alias("orders_per_customer"))
    return out if period is not None else _ordered(out, keys)


def high_value_at(s: DataFrame, period: dt.date | None = None, segments=FILE_SEGMENTS) -> DataFrame:
    """Share of customer-file members in the top order-value band, 1 dp."""
    rows, keys = _scope(s, segments, period)
    out = rows.groupBy(*keys).agg(pct(F.sum("aov_band_4"), F.sum("customers")).alias("high_value_customer_pct"))
    return out if period is not None else _ordered(out, keys)


def band_shares_at(s: DataFrame, period: dt.date | None = None, segments=FILE_SEGMENTS) -> DataFrame:
    """Share of customer-file members in each order-value band, each rounded alone to 1 dp."""
    rows, keys = _scope(s, segments, period)
    out = rows.groupBy(*keys).agg(
        *[pct(F.sum(f"aov_band_{k}"), F.sum("customers")).alias(f"pct_band_{k}") for k in range(1, 5)]
    )
    return out if period is not None else _ordered(out, keys)


def loyalty_at(s: DataFrame, period: dt.date | None = None) -> DataFrame:
    """Multi-buyers among the rolling year's buyers. Every category present gets a row; the
    active segment is tested inside the sums, so a category without it gets NULLs."""
    rows, keys = _scope(s, None, period)
    active = F.col("segment") == ACTIVE
    out = rows.groupBy(*keys).agg(
        F.sum(F.when(active, F.col("multi_buyers"))).alias("multi_buyers_year1"),
        F.sum(F.when(active, F.col("customers"))).alias("total_buyers_year1"),
    )
    out = out.withColumn("multi_buyer_rate_pct", pct("multi_buyers_year1", "total_buyers_year1"))
    return out if period is not None else _ordered(out, keys)


def mix_at(s: DataFrame, period: dt.date | None = None, segments=MIX_SEGMENTS) -> DataFrame:
    """Demand of the active, lapsed and long-lapsed segments and each one's share of their total."""
    rows, keys = _scope(s, segments, period)
    per = rows.groupBy(*keys, "segment").agg(F.sum("demand").alias("_d"))
    total = F.sum("_d").over(Window.partitionBy(*keys))
    out = per.select(
        *keys,
        "segment",
        round_half_away(F.col("_d"), 0).alias("revenue"),
        pct(F.col("_d"), total).alias("revenue_pct"),
        F.col("_d"),
    )
    return out.orderBy(*keys, F.col("revenue").desc(), "segment").drop("_d")


# --- the sixteen named metrics --------------------------------------------------------------


def new_customer_growth(s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """Newly acquired customers this rolling year against last, with year-on-year growth."""
    rows = s.where(F.col("segment") == NEW)
    out = rows.groupBy("category").agg(
        F.sum(F.when(F.col("period_end") == F.lit(cur), F.col("acquired"))).alias("current_acquired"),
        F.sum(F.when(F.col("period_end") == F.lit(prior), F.col("acquired"))).alias("prior_acquired"),
    )
    return out.withColumn("yoy_growth", growth_pct("current_acquired", "prior_acquired"))


def customer_retention(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Share of each category's buyers this rolling year who were returning customers."""
    return retention(s, cur)


def revenue_per_customer(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Revenue per customer on the whole customer file (active and lapsed) per category."""
    return revenue_per_customer_at(s, cur)


def revenue_growth(s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """Year-on-year change of demand summed over every segment of each category.

    All rows are scanned so that a category with neither period still gets its NULL row.
    """
    out = s.groupBy("category").agg(
        F.sum(F.when(F.col("period_end") == F.lit(cur), F.col("demand"))).alias("_cur"),
        F.sum(F.when(F.col("period_end") == F.lit(prior), F.col("demand"))).alias("_prior"),
    )
    return out.select("category", growth_pct("_cur", "_prior").alias("revenue_growth"))


def purchase_frequency(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Orders per customer-file member per category."""
    return frequency_at(s, cur)


def high_value_customer_pct(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Share of customer-file members whose average order value is in the top band."""
    return high_value_at(s, cur)


def revenue_mix_by_tenure(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Demand and share of the active, lapsed and long-lapsed segments per category."""
    return mix_at(s, cur)


def buyer_loyalty_progression(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Multi-buyers among this rolling year's buyers, with their rate."""
    return loyalty_at(s, cur)


def order_value_distribution(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Share of customer-file members in each order-value band."""
    return band_shares_at(s, cur)


def retention_rate_trend(s: DataFrame) -> DataFrame:
    return retention(s)


def order_value_distribution_trend(s: DataFrame) -> DataFrame:
    return band_shares_at(s)


def revenue_per_customer_trend(s: DataFrame) -> DataFrame:
    return revenue_per_customer_at(s)


def purchase_frequency_trend(s: DataFrame) -> DataFrame:
    return frequency_at(s)


def buyer_loyalty_trend(s: DataFrame) -> DataFrame:
    return loyalty_at(s)


def revenue_mix_trend(s: DataFrame) -> DataFrame:
    return mix_at(s)


def high_value_customer_trend(s: DataFrame) -> DataFrame:
    return high_value_at(s)


SNAPSHOTS: dict[str, Callable[..., DataFrame]] = {
    "new_customer_growth": new_customer_growth,
    "customer_retention": customer_retention,
    "revenue_per_customer": revenue_per_customer,
    "revenue_growth": revenue_growth,
    "purchase_frequency": purchase_frequency,
    "high_value_customer_pct": high_value_customer_pct,
    "revenue_mix_by_tenure": revenue_mix_by_tenure,
    "buyer_loyalty_progression": buyer_loyalty_progression,
    "order_value_distribution": order_value_distribution,
}
TRENDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "retention_rate_trend": retention_rate_trend,
    "order_value_distribution_trend": order_value_distribution_trend,
    "revenue_per_customer_trend": revenue_per_customer_trend,
    "purchase_frequency_trend": purchase_frequency_trend,
    "buyer_loyalty_trend": buyer_loyalty_trend,
    "revenue_mix_trend": revenue_mix_trend,
    "high_value_customer_trend": high_value_customer_trend,
}
# Snapshot metrics that take both the current and the prior period end.
_TWO_PERIOD = {"new_customer_growth", "revenue_growth"}


def snapshot(name: str, s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    fn = SNAPSHOTS[name]
    return fn(s, cur, prior) if name in _TWO_PERIOD else fn(s, cur)
