"""What becomes of customers: retention by cohort, why demand moved, and cross-buying.

All three start from order facts and first reduce them to one row per category, customer and
month, so a customer with very many orders weighs no more than the months they bought in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import OCTOBER_YEAR_ENDS, check_period_ends, first_day, month_index
from patronage.functions.numeric import pct
from patronage.schema import WIDE_MONEY

#: Months after the first purchase that a retention curve covers.
CURVE_MONTHS = 36


def cohort_retention_curve(facts: DataFrame) -> DataFrame:
    """How many of the customers first seen in a month bought again 1 to 36 months later.

    One row per category, cohort month and months later, up to the last month with any order;
    months in which nobody of the cohort bought are kept.
    """
    customers = facts.groupBy("category", "customer_id").agg(F.collect_set(month_index("order_date")).alias("months"))
    later = F.explode(F.transform("months", lambda m: m - F.array_min("months"))).alias("later")
    active = customers.select("category", F.array_min("months").alias("cohort"), later).groupBy("category", "cohort", "later").agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("category", "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "n"))).alias("buyers"), F.max(F.col("cohort") + F.col("later")).alias("last")
    )
    span = F.least(F.lit(CURVE_MONTHS), cohorts.agg(F.max("last")).scalar() - F.col("cohort"))
    curve = cohorts.withColumn("span", span).where("span >= 1").select("*", F.explode(F.sequence(F.lit(1), F.col("span"))).alias("months_later"))
    customers_in, buyers = F.element_at("buyers", F.lit(0)), F.coalesce(F.try_element_at("buyers", F.col("months_later")), F.lit(0).cast("bigint"))
    return curve.select(
        "category", first_day(F.col("cohort")).alias("cohort_month"), "months_later",
        customers_in.alias("customers"), buyers.alias("buyers"), pct(buyers, customers_in).alias("retention_pct"),
    )


def _by_age(facts: DataFrame, period_ends: Sequence[dt.date]) -> DataFrame:
    """Each customer's demand per category and month, with its age at every later period end."""
    ends = F.array(*[F.lit(p) for p in check_period_ends(period_ends)])
    months = facts.groupBy("category", "customer_id", month_index("order_date").alias("month")).agg(F.sum("demand").cast(WIDE_MONEY).alias("demand"))
    aged = months.select("*", F.explode(ends).alias("period_end")).withColumn("age", month_index("period_end") - F.col("month"))
    return aged.where("age >= 0")


def demand_change_bridge(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS) -> DataFrame:
    """Each category's demand last year and this year, and the customers who make the difference.

    New, reactivated and lost customers count with all they spent; those who bought in both years
    with the change. Last year's demand and the five changes add up to this year's exactly.
    """
    age, demand = F.col("age"), F.col("demand")
    customers = _by_age(facts, period_ends).groupBy("category", "period_end", "customer_id").agg(
        F.coalesce(F.sum(F.when(age <= 11, demand)), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(age.between(12, 23), demand)), F.lit(0)).alias("p"),
        F.max(age <= 11).alias("now"),
        F.max(age.between(12, 23)).alias("before"),
        F.max(age >= 24).alias("earlier"),
    )
    now, before, earlier, c, p = (F.col(x) for x in ("now", "before", "earlier", "c", "p"))
    total = lambda value, who=F.lit(True): F.coalesce(F.sum(F.when(who, value)), F.lit(0)).cast(WIDE_MONEY)
    return customers.where(now | before).groupBy("category", "period_end").agg(
        total(p).alias("prior_demand"),
        total(c, now & ~before & ~earlier).alias("new_demand"),
        total(c, now & ~before & earlier).alias("reactivated_demand"),
        total(-p, before & ~now).alias("lost_demand"),
        total(c - p, now & before & (c > p)).alias("increased_demand"),
        total(c - p, now & before & (c < p)).alias("decreased_demand"),
        total(c).alias("current_demand"),
    )


def category_cross_buying(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS) -> DataFrame:
    """How many of a category's buyers of a rolling year also bought in each other category.

    ``shared_demand`` is what those customers spent in ``category``. Pairs without a common buyer
    are kept. A customer's row fans out to pairs of categories, of which there are a handful.
    """
    year = _by_age(facts, period_ends).where("age <= 11")
    spent = year.groupBy("period_end", "customer_id", "category").agg(F.sum("demand").alias("demand"))
    baskets = spent.groupBy("period_end", "customer_id").agg(F.collect_list(F.struct("category", "demand")).alias("bought"))
    pairs = baskets.select("period_end", "bought", F.explode("bought").alias("one")).select("period_end", "one", F.explode("bought.category").alias("other_category"))
    shared = pairs.groupBy("period_end", F.col("one.category").alias("category"), "other_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("one.demand").alias("demand")
    )
    # a category paired with itself gives its buyers
    found = F.map_from_entries(F.collect_list(F.struct("other_category", F.struct("n", "demand")))).alias("found")
    categories = shared.groupBy("period_end", "category").agg(found)
    others = shared.groupBy("period_end").agg(F.collect_set("category").alias("others"))
    rows = categories.join(others, "period_end").select("*", F.explode("others").alias("other_category")).where("category <> other_category")
    buyers = F.element_at("found", F.col("category"))["n"]
    common = F.try_element_at("found", F.col("other_category"))
    n = F.coalesce(common["n"], F.lit(0).cast("bigint"))
    return rows.select(
        "period_end", "category", "other_category", buyers.alias("buyers"), n.alias("shared_buyers"), pct(n, buyers).alias("shared_pct"),
        F.coalesce(common["demand"], F.lit(0)).cast(WIDE_MONEY).alias("shared_demand"),
    )


def acquisition_source_value(facts: DataFrame, headers: DataFrame, period_ends: Sequence[dt.date]) -> DataFrame:
    """What new customers are worth by the channel and promotion of their first order.

    A customer counts in the rolling year of their first order in any category; their first year
    runs 365 days from that day. ``headers`` holds one row per order. Blank channels and codes
    are one group, NULL. Orders without a date are left out.

    Orders are reduced to one entry per customer and day before a customer's days meet, so the
    longest list has as many entries as the calendar has days.
    """
    orders = facts.where("order_date IS NOT NULL").groupBy("order_id", "customer_id", "order_date").agg(F.sum("demand").alias("demand"))
    days = orders.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("order_id", "demand")).alias("first"), F.sum("demand").cast(WIDE_MONEY).alias("demand"), F.count(F.lit(1)).alias("orders")
    )
    customers = days.groupBy("customer_id").agg(F.min(F.struct("order_date", "first")).alias("start"), F.collect_list(F.struct("order_date", "demand", "orders")).alias("days"))
    year = F.filter("days", lambda d: d["order_date"] <= F.date_add(F.col("start.order_date"), 365))
    total = lambda name, kind: F.aggregate("year", F.lit(0).cast(kind), lambda so_far, d: (so_far + d[name]).cast(kind))
    age = lambda p: month_index(p) - month_index("start.order_date")
    ends = F.filter(F.array(*[F.lit(p) for p in check_period_ends(period_ends)]), lambda p: age(p).between(0, 11))
    valued = customers.withColumn("year", year).select(
        F.explode(ends).alias("period_end"), F.col("start.first.order_id").alias("order_id"), F.col("start.first.demand").alias("first_demand"),
        total("demand", WIDE_MONEY).alias("demand"), (total("orders", "bigint") > 1).alias("again"),
    )
    channel = F.lower(F.trim("channel"))
    sources = headers.select("order_id", F.when(channel != "", channel).alias("channel"), F.when(F.trim("promo_code") != "", F.col("promo_code")).alias("promo_code"))
    return (
        valued.join(sources, "order_id")
        .groupBy("period_end", "channel", "promo_code")
        .agg(
            F.count(F.lit(1)).alias("new_customers"), F.sum("first_demand").cast(WIDE_MONEY).alias("first_order_demand"),
            F.sum("demand").cast(WIDE_MONEY).alias("year_demand"), F.count_if("again").alias("repeat_customers"),
        )
        .withColumn("repeat_pct", pct("repeat_customers", "new_customers"))
    )
