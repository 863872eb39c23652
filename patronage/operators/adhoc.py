"""Answers to the recurring ad-hoc questions analysts ask of the segment summary and the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, month_index
from patronage.functions.numeric import exact_quotient, growth_pct, pct, ratio, round_half_away
from patronage.operators.metrics import loyalty_at, returning_buyers
from patronage.schema import ACTIVE, MONEY, NEW, SUMMARY_COLUMNS, WIDE_MONEY


def revenue_by_category(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Demand per category at ``cur`` summed over every segment, overlaps included, unrounded."""
    return s.where(F.col("period_end") == F.lit(cur)).groupBy("category").agg(F.sum("demand").cast(WIDE_MONEY).alias("revenue"))


def pooled_retention(s: DataFrame) -> DataFrame:
    """Returning-buyer share per category with every rolling year pooled into one ratio.

    A row with a NULL retained count adds its customers to the denominator only.
    """
    return s.where(F.col("segment") == ACTIVE).groupBy("category").agg(pct(F.sum(returning_buyers()), F.sum("customers")).alias("retention_rate"))


def list_records(s: DataFrame, where: Column | None = None, order_by: list[Column] | None = None, n: int = 10) -> DataFrame:
    """Individual summary rows, filtered, totally ordered and limited to ``n``.

    The caller's order is completed with the summary key, so the rows returned are fixed.
    Default: the ten largest segments by demand at the current period end.
    """
    rows = s.where(F.col("period_end") == F.lit(CURRENT)) if where is None else s.where(where)
    order = order_by if order_by is not None else [F.col("demand").desc()]
    return rows.orderBy(*order, "category", "segment", "period_end").limit(n).select(*SUMMARY_COLUMNS)


def average_order_value(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Average order value of the rolling year's buyers per category: demand / orders, 2 dp."""
    rows = s.where((F.col("segment") == ACTIVE) & (F.col("period_end") == F.lit(cur)))
    return rows.groupBy("category").agg(ratio(F.sum("demand"), F.sum("orders"), 2).alias("aov"))


def customers_by_segment(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Customers per segment at ``cur`` over all categories. A customer of two categories counts
    in each, and segments overlap, so the rows do not add up to a head count."""
    return s.where(F.col("period_end") == F.lit(cur)).groupBy("segment").agg(F.sum("customers").alias("customers"))


def retention_comparison(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Each category's retention rate, its rank (ties share), and its gap in points to the rate
    over all categories pooled."""
    rows = s.where((F.col("segment") == ACTIVE) & (F.col("period_end") == F.lit(cur)))
    per = rows.groupBy("category").agg(F.sum(returning_buyers()).alias("n"), F.sum("customers").alias("c"))
    # the per-category table has one row per category; windows over it are tiny
    whole = Window.partitionBy()
    u = exact_quotient(F.col("n"), F.col("c"), 100)
    o = exact_quotient(F.sum("n").over(whole), F.sum("c").over(whole), 100)
    with_rates = per.select("category", u.alias("u"), o.alias("o"))
    rank = F.rank().over(Window.orderBy(F.col("u").desc_nulls_last()))
    return with_rates.select(
        "category",
        round_half_away(F.col("u"), 1).alias("retention_rate"),
        round_half_away(F.col("o"), 1).alias("overall_rate"),
        round_half_away(F.col("u") - F.col("o"), 1).alias("gap_points"),
        F.when(F.col("u").isNotNull(), rank).cast("int").alias("retention_rank"),
    )


def top_multi_buyer_categories(s: DataFrame, cur: dt.date = CURRENT, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest multi-buyer rate among this year's buyers, ties
    broken by category name."""
    loyal = loyalty_at(s, cur).where(F.col("multi_buyer_rate_pct").isNotNull())
    rate = exact_quotient(F.col("multi_buyers_year1"), F.col("total_buyers_year1"), 100)
    ranked = loyal.select("category", "multi_buyer_rate_pct", rate.alias("_rate")).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("_rate").desc(), "category")).cast("int")
    )
    return ranked.where(F.col("position") <= k).orderBy("position").select("category", "position", "multi_buyer_rate_pct")


def monthly_revenue_growth(facts: DataFrame) -> DataFrame:
    """Demand per (category, calendar month) from order facts, with growth on the month before.

    Growth is NULL when the preceding calendar month has no facts or no demand. The window
    runs over the monthly aggregate, one row per category and month.
    """
    monthly = facts.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("demand").cast(WIDE_MONEY).alias("demand")
    )
    w = Window.partitionBy("category").orderBy("month")
    prev_demand = F.lag("demand").over(w)
    prev_month = F.lag("month").over(w)
    p = F.when(month_index(prev_month) == month_index("month") - 1, prev_demand)
    return monthly.select("category", "month", "demand", growth_pct(F.col("demand"), p).alias("growth_pct"))


def new_vs_retained_revenue(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Demand of newly acquired against returning buyers this rolling year, with their shares
    of active-buyer demand. Returning demand is active demand less new demand: new buyers are a
    subset of active ones."""
    rows = s.where(F.col("period_end") == F.lit(cur))
    agg = rows.groupBy("category").agg(
        F.count_if(F.col("segment") == ACTIVE).alias("_has_active"),
        F.sum(F.when(F.col("segment") == ACTIVE, F.col("demand"))).alias("a"),
        F.sum(F.when(F.col("segment") == NEW, F.col("demand"))).alias("n"),
    ).where(F.col("_has_active") > 0)
    a, n = F.col("a"), F.col("n")
    return agg.select(
        "category",
        n.cast(MONEY).alias("new_revenue"),
        (a - n).cast(MONEY).alias("retained_revenue"),
        pct(n, a).alias("new_share_pct"),
        pct(a - n, a).alias("retained_share_pct"),
    )


def retention_up_revenue_down(s: DataFrame) -> DataFrame:
    """(category, period end) pairs where the retention rate rose on the same month end a year
    earlier while active-buyer demand fell."""
    act = s.where(F.col("segment") == ACTIVE).select(
        "category",
        "period_end",
        "demand",
        exact_quotient(returning_buyers(), F.col("customers"), 100).alias("u"),
    )
    now, then = act.alias("now"), act.alias("then")
    same_month_a_year_before = F.last_day(F.add_months(F.col("now.period_end"), -12)) == F.col("then.period_end")
    j = now.join(then, (F.col("now.category") == F.col("then.category")) & same_month_a_year_before)
    u, v = F.col("now.u"), F.col("then.u")
    return j.where((u > v) & (F.col("now.demand") < F.col("then.demand"))).select(
        F.col("now.category").alias("category"),
        F.col("now.period_end").alias("period_end"),
        round_half_away(u, 1).alias("retention_rate"),
        round_half_away(v, 1).alias("prior_retention_rate"),
        F.col("now.demand").alias("demand"),
        F.col("then.demand").alias("prior_demand"),
    )
