"""Products to offer to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, PRIOR, month_end
from patronage.sources.store import broadcast_if_small, materialize

#: Products chosen for each customer.
CHOICES = 10
#: A category the customer never bought in weighs as much as this share of one purchase.
UNTRIED = 0.3


def _products(purchases: DataFrame, catalog: DataFrame, period_end: dt.date) -> DataFrame:
    """What is on sale at ``period_end``, numbered within its category from the most popular on.

    Popularity counts the customers of the last twelve months.
    """
    end, day = F.lit(period_end), F.col("order_date")
    recent = purchases.where((day <= end) & (day > F.lit(month_end(period_end.year - 1, period_end.month))))
    popular = recent.select("sku", "customer_id").distinct().groupBy("sku").agg(F.count("*").alias("buyers"))
    on_sale = catalog.where(F.col("category").isNotNull() & (F.col("introduced_on") <= end) & (F.col("discontinued_on").isNull() | (F.col("discontinued_on") >= end)))
    best_first = Window.partitionBy("category").orderBy(F.desc("buyers"), "sku")
    return on_sale.select("sku", "category").join(popular, "sku", "left").na.fill(0, ["buyers"]).withColumn("place", F.row_number().over(best_first))


def _choices(purchases: DataFrame, catalog: DataFrame, period_end: dt.date) -> DataFrame:
    products = materialize(_products(purchases, catalog, period_end))
    had = purchases.where(F.col("order_date") <= F.lit(period_end))
    tastes = had.groupBy("customer_id", "category").agg(F.count("*").alias("bought"), F.count_distinct("sku").alias("skus"))
    by_category = F.map_from_entries(F.collect_list(F.struct("category", F.struct("bought", "skus")))).alias("tastes")
    customers = tastes.groupBy("customer_id").agg(by_category, F.sum("skus").alias("had"))
    categories = F.coalesce(products.agg(F.collect_set("category")).scalar(), F.array().cast("array<string>"))
    each = customers.select("customer_id", "tastes", "had", F.explode(categories).alias("category"))
    taste = F.try_element_at("tastes", F.col("category"))
    # of each category, the best ten that are left must be among so many
    needed = F.coalesce(taste["skus"], F.lit(0)) + CHOICES
    wanted = each.select("customer_id", "had", "category", (F.coalesce(taste["bought"], F.lit(0)) + UNTRIED).alias("taste"), F.explode(F.sequence(F.lit(1).cast("long"), needed)).alias("place"))
    likely_first = Window.partitionBy("customer_id").orderBy(F.desc(F.col("taste") * F.col("buyers")), "sku")
    # over all categories too, the best ten that are left are among so many: only these are compared with the purchases
    likely = wanted.join(broadcast_if_small(products), ["category", "place"]).withColumn("rank", F.row_number().over(likely_first)).where(F.col("rank") <= F.col("had") + CHOICES).drop("rank")
    offered = likely.join(had.select("customer_id", "sku").distinct(), ["customer_id", "sku"], "left_anti")
    return offered.withColumn("rank", F.row_number().over(likely_first)).where(F.col("rank") <= CHOICES).select(F.lit(period_end).alias("period_end"), "customer_id", "rank", "sku")


def recommend_products(lines: DataFrame, catalog: DataFrame, past: dt.date = PRIOR, current: dt.date = CURRENT) -> DataFrame:
    """Ten products for every customer that they have not bought yet and are likely to buy.

    ``lines`` has ``customer_id``, ``order_date``, ``sku`` and ``category``. A product is likelier the
    more customers it had in the last year, and the more the customer bought in its category.
    Only what happened up to the period end counts. For ``past``, ``bought_next_year`` tells which
    choices came true; for ``current`` it is NULL.
    """
    purchases = materialize(lines.where("order_date is not null").select("customer_id", "order_date", "sku", "category").distinct())
    day = F.col("order_date")
    after = purchases.where((day > F.lit(past)) & (day <= F.lit(month_end(past.year + 1, past.month)))).select("customer_id", "sku", F.lit(True).alias("bought")).distinct()
    told = _choices(purchases, catalog, past).join(after, ["customer_id", "sku"], "left").withColumn("bought_next_year", F.coalesce("bought", F.lit(False)))
    still_open = _choices(purchases, catalog, current).withColumn("bought_next_year", F.lit(None).cast("boolean"))
    columns = ["period_end", "customer_id", "rank", "sku", "bought_next_year"]
    return told.select(columns).unionByName(still_open.select(columns))
