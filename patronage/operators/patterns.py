"""What is bought together, and in which order: frequent sets and sequences."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import pct
from patronage.sources.store import hashed, materialize

#: A group of products counts if it is in at least so many orders, and in one of so many.
LEAST_ORDERS, ORDERS_PER_GROUP = 5, 20_000
#: A path counts if at least so many customers follow it, and one of so many.
LEAST_CUSTOMERS, CUSTOMERS_PER_PATH = 5, 20


def _least_share(total: int, least: int, one_of: int) -> float | None:
    """The support that admits just the counts of at least ``least`` and ``total / one_of``.

    Half a row less than the least count, so that rounding can't shift it. None if no count can
    reach it.
    """
    needed = max(least, -(-total // one_of))
    return (needed - 0.5) / total if needed <= total else None


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Products that are in one order more often than chance, as rules from a set to one more product.

    An order's products are its distinct SKUs. Groups of any size count if enough orders hold them;
    each group of k products gives k rows. FP-growth divides the orders by their rarer products, so
    a product in a tenth of all orders adds to many small trees instead of gathering them in one.
    There are as many parts as the orders have partitions, so more orders mean more trees, not larger ones.
    """
    baskets = materialize(hashed(lines, "order_id", rows=lines.count()).groupBy("order_id").agg(F.collect_set("sku").alias("items")))
    total = baskets.count()
    share = _least_share(total, LEAST_ORDERS, ORDERS_PER_GROUP)
    found = FPGrowth(itemsCol="items", minSupport=share or 1.0).fit(baskets if share else baskets.limit(0)).freqItemsets
    groups = materialize(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders")))
    rules = groups.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("also_bought"))
    rules = rules.select(F.array_remove("items", F.col("also_bought")).alias("products"), "also_bought", "orders")
    holding = groups.select(F.col("items").alias("products"), F.col("orders").alias("holding"))
    single = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"), F.col("orders").alias("having"))
    bought = 100.0 * F.col("orders") / F.col("holding")
    return rules.join(holding, "products").join(single, "also_bought").select(
        "products", "also_bought", "orders", bought.alias("bought_pct"), (bought / (100.0 * F.col("having") / F.lit(total))).alias("lift")
    )


def category_purchase_paths(facts: DataFrame) -> DataFrame:
    """The orders in which many customers move through the categories, with the share taking each last step.

    A customer follows a path if they bought in its categories on ever later days, whatever they
    bought in between. Each counts once per path. A customer weighs no more than the days they
    bought on, so a house account is an ordinary sequence.
    """
    days = facts.where("order_date is not null").groupBy("customer_id", "order_date").agg(F.collect_set("category").alias("bought"))
    sequences = materialize(
        days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "bought"))).alias("days")).select(F.transform("days", lambda d: d["bought"]).alias("sequence"))
    )
    share = _least_share(sequences.count(), LEAST_CUSTOMERS, CUSTOMERS_PER_PATH)
    spans = PrefixSpan(minSupport=share or 1.0, maxPatternLength=2**31 - 1, maxLocalProjDBSize=32_000_000)
    found = spans.findFrequentSequentialPatterns(sequences if share else sequences.limit(0))
    one_a_day: Column = F.forall("sequence", lambda s: F.size(s) == 1)
    paths = materialize(found.where(one_a_day).select(F.flatten("sequence").alias("path"), F.col("freq").alias("customers")))
    shorter = paths.select(F.col("path").alias("begun"), F.col("customers").alias("followers"))
    longer = paths.where(F.size("path") > 1).withColumn("begun", F.slice("path", F.lit(1), F.size("path") - 1))
    return longer.join(shorter, "begun").select("path", "customers", pct("customers", "followers").alias("next_pct"))
