"""Demand month by month: what is still to come, which months stand out, what to expect next; and
prices and waiting times, which also run along the calendar.

Everything here is first reduced to days or months, so later steps handle no more rows than the
calendar has, however many orders there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, PRIOR, first_day, month_index, month_index_of
from patronage.schema import WIDE_MONEY
from patronage.sources.orders import current_headers
from patronage.sources.store import materialize

#: A month is unusual if it lies so many times the series' spread from what was expected.
UNUSUAL_SPREADS = 2.5
#: Years whose seasons a forecast averages.
SEASONS = 5


def time_to_second_order(facts: DataFrame) -> DataFrame:
    """The share of new customers still without a second order after so many days, per category.

    Customers who have not ordered again count as waiting until the last day of the data and not
    beyond it (the Kaplan-Meier estimate), so recent customers do not distort the share.
    """
    days = facts.where("order_date is not null").groupBy("category", "customer_id", "order_date").agg(F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("order_date", "n")))
    customers = materialize(days.groupBy("category", "customer_id").agg(F.slice(ordered, 1, 2).alias("first"), F.max("order_date").alias("last")))
    first, second = F.col("first")[0], F.get("first", F.lit(1))
    ended = F.when(first["n"] > 1, F.lit(0)).otherwise(F.date_diff(second["order_date"], first["order_date"]))
    so_far = F.date_diff(customers.agg(F.max("last")).scalar(), first["order_date"])
    waits = customers.select("category", F.coalesce(ended, so_far).alias("days"), ended.isNotNull().alias("ended"))
    counts = waits.groupBy("category", "days").agg(F.count("*").alias("n"), F.count_if("ended").alias("second_orders"))
    by_days = Window.partitionBy("category")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_days.orderBy(F.desc("days")))).where("second_orders > 0")
    share = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(by_days.orderBy("days"))
    return at_risk.select("category", "days", "at_risk", "second_orders", share.alias("waiting_share"))


def expected_late_demand(lines: DataFrame, as_of: dt.date = CURRENT) -> DataFrame:
    """Demand of each month known by the end of ``as_of``'s month, and how much is still to arrive.

    ``lines`` has ``category``, ``order_date``, ``loaded_at`` and ``demand``. From month to month after
    an order's month, known demand grows by a factor that all earlier months show together (the
    chain-ladder method); what is missing is the product of the factors still ahead.
    """
    last = month_index_of(as_of)
    month = month_index("order_date")
    delay = F.greatest(month_index(F.to_date("loaded_at")) - month, F.lit(0))
    cells = lines.groupBy("category", (F.lit(last) - month).alias("age"), delay.alias("delay")).agg(F.sum("demand").cast(WIDE_MONEY).alias("demand"))
    cells = materialize(cells.where("delay <= age"))
    steps = cells.where("age >= 1").select("*", F.explode(F.expr("sequence(greatest(delay - 1, 0), age - 1)")).alias("k"))
    before, after = F.sum(F.when(F.col("delay") <= F.col("k"), F.col("demand")).otherwise(F.lit(0))), F.sum("demand")
    growth = steps.groupBy("category", "k").agg(F.coalesce(after.cast("double") / F.nullif(before.cast("double"), F.lit(0.0)), F.lit(1.0)).alias("growth"))
    ahead = Window.partitionBy("category").orderBy(F.desc("k"))
    growth = growth.select("category", F.col("k").alias("age"), F.product("growth").over(ahead).alias("factor"))
    known = cells.groupBy("category", "age").agg(F.sum("demand").cast(WIDE_MONEY).alias("known_demand"))
    late = F.col("known_demand").cast("double") * (F.coalesce("factor", F.lit(1.0)) - 1)
    return known.join(growth, ["category", "age"], "left").select("category", first_day(F.lit(last) - F.col("age")).alias("month"), "known_demand", F.round(late, 2).alias("late_demand"))


def product_price_periods(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The periods in which each product sold at one price.

    A day's price is the one on most of its lines, the highest of several. Days without a sale do
    not end a period, free lines do not count.
    """
    dated = current_headers(headers.select("order_id", "order_ts", "updated_at")).select("order_id", F.to_date("order_ts").alias("day"))
    sold = lines.where("unit_price <> 0").select("line_id", "order_id", "sku", "unit_price").join(dated, "order_id").distinct()
    prices = sold.groupBy("sku", "day", "unit_price").agg(F.count("*").alias("n"))
    days = prices.groupBy("sku", "day").agg(F.max(F.struct("n", "unit_price"))["unit_price"].alias("unit_price"))
    in_order = Window.partitionBy("sku").orderBy("day")
    changed = F.lag("unit_price").over(in_order).eqNullSafe(F.col("unit_price"))
    runs = days.withColumn("changed", (~changed).cast("int")).withColumn("run", F.sum("changed").over(in_order))
    return runs.groupBy("sku", "run", "unit_price").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("sale_days")).select(
        "sku", "first_day", "last_day", "unit_price", "sale_days"
    )


def _monthly(facts: DataFrame) -> DataFrame:
    return facts.where("order_date is not null").groupBy("category", month_index("order_date").alias("m")).agg(F.sum("demand").cast(WIDE_MONEY).alias("demand"))


def _seasonal_fit(series: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one level per year and one per month of the year."""
    year, month = (pd.get_dummies(x).to_numpy(float) for x in np.divmod(series["m"].to_numpy() - 1, 12))
    levels = np.hstack([year, month])
    demand = series["demand"].astype(float).to_numpy()
    series["expected_demand"] = levels @ np.linalg.lstsq(levels, demand, rcond=None)[0]
    return series


def unusual_months(facts: DataFrame) -> DataFrame:
    """Each category's demand by month, what its year and season let expect, and which months stand out.

    A series runs from the category's first to its last month with an order; months between without
    one count as 0.
    """
    found = _monthly(facts)
    spans = found.groupBy("category").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    months = spans.select("category", F.explode(F.sequence("first", "last")).alias("m"))
    series = months.join(found, ["category", "m"], "left").select("category", "m", F.coalesce("demand", F.lit(0)).cast(WIDE_MONEY).alias("demand"))
    # one small series per category: as many rows as the calendar has months
    fitted = series.groupBy("category").applyInPandas(_seasonal_fit, "category string, m int, demand decimal(28,2), expected_demand double")
    off = F.abs(F.col("demand").cast("double") - F.col("expected_demand"))
    spread = F.sqrt(F.avg(off * off).over(Window.partitionBy("category")))
    return fitted.select("category", first_day(F.col("m")).alias("month"), "demand", "expected_demand", ((off > UNUSUAL_SPREADS * spread) & (off >= 0.01)).alias("unusual"))


def forecast_monthly_demand(facts: DataFrame, period_ends: Sequence[dt.date] = (PRIOR, CURRENT)) -> DataFrame:
    """Each category's expected demand in the twelve months after each period end.

    The last twelve months' demand is taken to repeat, spread over the year as in up to five years
    before. Nothing later than a period end enters its forecast. Beside it stands what was ordered,
    but for the latest period end, whose next year is still open.
    """
    found = materialize(_monthly(facts))
    ends = F.explode(F.array(*[F.struct(F.lit(p).alias("period_end"), F.lit(month_index_of(p)).alias("end")) for p in period_ends])).alias("p")
    past = found.select("*", ends).select("category", "m", "demand", "p.*").where("m <= end")
    year, place = F.floor((F.col("end") - F.col("m")) / 12), 11 - (F.col("end") - F.col("m")) % 12  # years back; place in the year, from 0
    past = past.withColumn("year", year).withColumn("place", place)
    total: Column = F.sum(F.when(F.col("year") == 0, F.col("demand")).otherwise(F.lit(0))).cast("double")
    seasons = F.sum(F.when(F.col("year") < SEASONS, F.col("demand")).otherwise(F.lit(0))).cast("double")
    level = past.groupBy("period_end", "end", "category").agg(total.alias("level"), seasons.alias("all_seasons"))
    season = past.groupBy("period_end", "category", "place").agg(seasons.alias("season"))
    months = level.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("place")).join(season, ["period_end", "category", "place"], "left")
    expected = F.coalesce(F.col("level") * F.col("season") / F.nullif(F.col("all_seasons"), F.lit(0.0)), F.lit(0.0))
    rows = months.select("period_end", "category", (F.col("end") + 1 + F.col("place")).cast("int").alias("m"), F.greatest(expected, F.lit(0.0)).alias("expected_demand"))
    actual = F.when(F.col("period_end") < F.lit(max(period_ends)), F.coalesce("demand", F.lit(0))).cast(WIDE_MONEY)
    return rows.join(found, ["category", "m"], "left").select("period_end", "category", first_day(F.col("m")).alias("month"), "expected_demand", actual.alias("actual_demand"))
