"""Approximate figures for fast dashboards: distinct buyers and AOV quartiles.

Both use mergeable sketches that Spark combines map-side (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles), so no customer's rows are ever brought together: the
shuffle carries one small sketch per task and group, whatever the data size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, OCTOBER_YEAR_ENDS
from patronage.operators.rollup import rolling_periods, year_buyers

# HyperLogLog++ target relative standard deviation: 0.5%, well inside a 2% tolerance.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: relative rank error 1 / 100,000.
QUANTILE_ACCURACY = 100_000


def approx_active_buyers(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per (category, rolling year), from facts aged 0-11."""
    return rolling_periods(facts, period_ends).groupBy("category", "period_end").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_buyers")
    )


def aov_quartile_edges(facts: DataFrame, period_end: dt.date = CURRENT, accuracy: int = QUANTILE_ACCURACY, rows: int = 0) -> DataFrame:
    """Estimated quartiles of the buyers' average order value per category, for choosing band
    edges from the data. Buyers are those of the rolling year to ``period_end``."""
    buyers = year_buyers(facts, [period_end], rows).select(
        "category", (F.col("demand_11").cast("double") / F.col("orders_11")).alias("aov")
    )
    q = buyers.groupBy("category").agg(F.percentile_approx("aov", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("category", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


#: Buyer summaries keep at most 2 to this power of hashed customers, some 256 KB; estimates are then
#: off by half a percent, typically.
SUMMARY_BITS = 15


def buyer_summaries(facts: DataFrame) -> DataFrame:
    """One small summary of the buyers of each category and month, whatever their number.

    Summaries (theta sketches) can be united and intersected afterwards, so they answer for any mix
    of months and categories. Below 2 to the power ``SUMMARY_BITS`` buyers they are exact.
    """
    month = F.trunc("order_date", "month").alias("month")
    return facts.where("order_date is not null").groupBy("category", month).agg(F.theta_sketch_agg("customer_id", SUMMARY_BITS).alias("buyers"))


def buyer_reach(summaries: DataFrame) -> DataFrame:
    """How many customers two category years reach together, and how many both, for all pairs.

    Answered from ``buyer_summaries`` alone. There are as many cells as categories times years.
    """
    cells = summaries.groupBy("category", F.year("month").alias("year")).agg(F.theta_union_agg("buyers", SUMMARY_BITS).alias("buyers"))
    others = summaries.agg(F.collect_set(F.struct("category", F.year("month").alias("year")))).scalar()
    pairs = cells.withColumn("other", F.explode(others)).where((F.col("category") != F.col("other.category")) | (F.col("year") != F.col("other.year")))
    second = cells.select(F.struct("category", "year").alias("other"), F.col("buyers").alias("other_buyers"))
    either, both = F.theta_union("buyers", "other_buyers", SUMMARY_BITS), F.theta_intersection("buyers", "other_buyers")
    return pairs.join(second, "other").select(
        "category", "year", F.col("other.category").alias("other_category"), F.col("other.year").alias("other_year"),
        F.theta_sketch_estimate(either).cast("double").alias("either_buyers"), F.theta_sketch_estimate(both).cast("double").alias("both_buyers"),
    )
