"""Order facts as they were known at any past moment.

Facts change when lines arrive late and when order headers are revised, and a fact's ``is_first`` can
change because of another order of the same customer. Each row of the history is one state of one
fact with the time it held, so the facts of any moment are a simple filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.schema import MONEY, ORDER_FACT_COLUMNS
from patronage.sources.orders import customer_key
from patronage.sources.store import broadcast_if_small, materialize

#: A customer's orders are first compared in so many parts, so that no account gathers in one task.
PARTS = 64

_FACT = ("category", "order_id")


def _states(lines: DataFrame, headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """What was known of each fact from each arrival on: ``at`` and ``state``, NULL while it did not exist."""
    categories = catalog.select("sku", "category").where(F.col("category").isNotNull())
    own = lines.select("line_id", "order_id", "sku", "units", "demand", "loaded_at").repartition("order_id").distinct().join(broadcast_if_small(categories), "sku")
    arrived = own.groupBy(*_FACT, F.col("loaded_at").alias("at")).agg(F.sum("demand").alias("demand"), F.sum("units").alias("units"), F.count("*").alias("lines"))
    header = F.struct(customer_key(F.col("cust_no")).alias("customer_id"), F.to_date("order_ts").alias("order_date")).alias("header")
    versions = headers.select("order_id", F.col("updated_at").alias("at"), header).distinct().join(arrived.select(*_FACT).distinct(), "order_id")
    events = arrived.withColumn("header", F.lit(None).cast(versions.schema["header"].dataType)).unionByName(versions, allowMissingColumns=True)
    moments = events.groupBy(*_FACT, "at").agg(*[F.sum(c).alias(c) for c in ("demand", "units", "lines")], F.max("header").alias("header"))
    so_far = Window.partitionBy(*_FACT).orderBy("at")
    header = F.last("header", ignorenulls=True).over(so_far)
    total = lambda name, kind: F.sum(name).over(so_far).cast(kind).alias(name)
    known = moments.select(*_FACT, "at", header.alias("header"), total("demand", MONEY), total("units", "bigint"), total("lines", "bigint"))
    state = F.struct("header.customer_id", "header.order_date", "demand", "units", "lines")
    return known.select(*_FACT, "at", F.when(F.col("header.customer_id").isNotNull() & (F.col("lines") > 0), state).alias("state"))


def _changes(rows: DataFrame, value: str) -> DataFrame:
    """Of the rows of each fact in time, those where ``value`` differs from the one before, with ``until``."""
    in_time = Window.partitionBy(*_FACT).orderBy("at")
    marked = rows.withColumn("_same", (F.lag("at").over(in_time).isNotNull()) & F.lag(value).over(in_time).eqNullSafe(F.col(value)))
    return marked.where(~F.col("_same")).drop("_same").withColumn("until", F.lead("at").over(in_time))


def _first_spans(states: DataFrame) -> DataFrame:
    """When each fact was its customer's first in the category: ``at`` and ``until`` (NULL: still)."""
    owner = F.when(F.col("state").isNotNull(), F.struct("state.customer_id", "state.order_date")).alias("owner")
    spans = _changes(states.select(*_FACT, "at", owner), "owner").where("owner is not null").select("category", "owner.customer_id", "owner.order_date", "order_id", "at", "until")
    # an order that came after an earlier one which stayed was never first: few are left to compare
    earlier = Window.partitionBy("category", "customer_id", F.pmod(F.xxhash64("order_id"), F.lit(PARTS))).orderBy("order_date", "order_id", "at").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.min(F.when(F.col("until").isNull(), F.col("at"))).over(earlier)
    able = spans.withColumn("_stayed", stayed).where("_stayed is null or at < _stayed")
    customers = able.groupBy("category", "customer_id").agg(F.collect_list(F.struct("order_date", "order_id", "at", "until")).alias("spans"))
    moments = F.array_sort(F.array_distinct(F.concat(F.transform("spans", lambda s: s["at"]), F.filter(F.transform("spans", lambda s: s["until"]), lambda t: t.isNotNull()))))

    def first_at(moment: Column, i: Column) -> Column:
        there = F.filter("spans", lambda s: (s["at"] <= moment) & (s["until"].isNull() | (s["until"] > moment)))
        return F.struct(moment.alias("at"), F.get("moments", i + 1).alias("until"), F.array_min(there)["order_id"].alias("order_id"))

    firsts = customers.withColumn("moments", moments).select("category", F.explode(F.transform("moments", first_at)).alias("first"))
    return firsts.select("category", "first.*").where("order_id is not null")


def order_fact_history(lines: DataFrame, headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every state that an order fact was ever in, from ``valid_from`` to before ``valid_to``.

    The facts known at a moment are those built from the lines loaded and the header versions
    written by then. ``valid_to`` is NULL for the current facts. A state that returns gets a new row;
    an arrival that changes nothing gets none.
    """
    states = materialize(_states(lines, headers, catalog))
    spans = materialize(_first_spans(states))
    begins = spans.select(*_FACT, "at", F.lit(True).alias("is_first"))
    ends = spans.where("until is not null").select(*_FACT, F.col("until").alias("at"), F.lit(False).alias("is_first"))
    # where one span ends and the next begins, the fact stays first
    told = states.withColumn("known", F.lit(True)).unionByName(begins.union(ends), allowMissingColumns=True)
    moments = told.groupBy(*_FACT, "at").agg(F.max("is_first").alias("is_first"), F.max(F.struct("known", "state")).alias("news"))
    so_far = Window.partitionBy(*_FACT).orderBy("at")
    news = F.last(F.when(F.col("news.known"), F.col("news")), ignorenulls=True).over(so_far)
    first = F.coalesce(F.last("is_first", ignorenulls=True).over(so_far), F.lit(False))
    facts = moments.select(*_FACT, "at", news["state"].alias("state"), first.alias("is_first"))
    facts = facts.withColumn("fact", F.when(F.col("state").isNotNull(), F.struct("state.*", "is_first")))
    kept = _changes(facts.select(*_FACT, "at", "fact"), "fact").where("fact is not null")
    return kept.select(*_FACT, "fact.*", F.col("at").alias("valid_from"), F.col("until").alias("valid_to")).select(*ORDER_FACT_COLUMNS, "valid_from", "valid_to")
