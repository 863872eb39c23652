"""Order facts: one row per (category, order), the input of every rollup.

Raw order tables arrive dirty: order lines are re-sent by later loads, order headers come in
versions, guest checkouts carry no customer, and customer numbers are sometimes right-padded
with spaces. ``build_order_facts`` repairs or drops each of these and flags, per (category,
customer), the customer's first order in that category.

Plan shape: lines and headers meet in one shuffle on ``order_id``. Deduplicating lines and
summing them per (category, order) reuse that partitioning, and the catalog is broadcast once a
count bounds its size. The first-order flag comes from a per-customer minimum, which Spark
pre-aggregates map-side, joined back on the order key, so a house account holding a large
share of all orders never lands in a single task. The rollups do not need the flag (a
customer's first fact is the one with the greatest age), so they start from the unflagged
facts and scan the raw tables once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.schema import MONEY, ORDER_FACT_COLUMNS
from patronage.sources.store import broadcast_if_small, hashed, materialize


def current_headers(headers: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest updated_at, plus ``versions``.

    Versions sharing an order_id and updated_at are identical copies, so the pick is unique.
    Columns are kept exactly as stored.
    """
    others = [c for c in headers.columns if c != "order_id"]
    return headers.groupBy("order_id").agg(
        F.max_by(F.struct(*others), "updated_at").alias("h"),
        F.count(F.lit(1)).alias("versions"),
    ).select("order_id", *[F.col(f"h.{c}").alias(c) for c in others], "versions")


def customer_key(cust_no) -> F.Column:
    """Customer number without trailing spaces; NULL when nothing is left (a guest checkout)."""
    key = F.rtrim(cust_no)
    return F.when(key != "", key)


def flag_first_orders(facts: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Add ``is_first``: true on the row with the smallest (order_date, order_id) per (category, customer).

    The per-customer minimum is an aggregate (partial per map task, so no customer's orders
    gather in one place); joining it back on the order key touches no hot key either.
    """
    # an order without a date sorts after every dated one: an unknown date is not the earliest
    earliest = F.struct(F.col("order_date").isNull().alias("undated"), "order_date", "order_id")
    firsts = facts.groupBy("category", customer).agg(F.min(earliest).alias("first")).select(
        F.col("category").alias("_category"), F.col("first.order_id").alias("_order_id"), F.lit(True).alias("is_first")
    )
    # a NULL category is a group of its own, so it must match null-safely
    on = F.col("category").eqNullSafe(F.col("_category")) & (F.col("order_id") == F.col("_order_id"))
    return facts.join(firsts, on, "left").select(*facts.columns, F.coalesce(F.col("is_first"), F.lit(False)).alias("is_first"))


def kept_lines(lines: DataFrame, headers: DataFrame, catalog: DataFrame, *more: str, rows: int | None = None) -> DataFrame:
    """The order lines that count in the order facts, one copy each, with customer, date and category.

    Lines meet their current header in one shuffle on ``order_id``. Re-sent copies of a line
    are identical rows, so a ``distinct`` after the join removes them inside that same
    partitioning. ``more`` names further columns of ``lines`` to keep. The number of partitions
    follows ``rows``, about the number of lines; without it they are counted, which reads only the
    file footers of a stored table.
    """
    rows = lines.count() if rows is None else rows
    # the header versions are hashed as the lines are, so that they are grouped and joined in one place
    hdr = current_headers(hashed(headers.select("order_id", "cust_no", "order_ts", "updated_at"), "order_id", rows=rows)).select(
        "order_id",
        customer_key(F.col("cust_no")).alias("customer_id"),
        F.to_date("order_ts").alias("order_date"),
    ).where(F.col("customer_id").isNotNull())
    cat = catalog.select("sku", "category").where(F.col("category").isNotNull())
    return (
        # hashing the lines on order_id up front serves the header join, the dedup and later sums,
        # whichever join the planner picks (a small header table may be broadcast instead)
        hashed(lines.select("line_id", "order_id", "sku", "units", "demand", *more), "order_id", rows=rows)
        .join(hdr, "order_id")
        .join(broadcast_if_small(cat), "sku")
        .distinct()
    )


def order_facts_unflagged(lines: DataFrame, headers: DataFrame, catalog: DataFrame, rows: int | None = None) -> DataFrame:
    """The order facts without ``is_first``; see ``build_order_facts``.

    The sum per (category, order) runs inside the partitioning of ``kept_lines``: one shuffle of
    the lines in all.
    """
    joined = kept_lines(lines, headers, catalog, rows=rows)
    # customer_id and order_date depend on order_id alone; grouping by them keeps the aggregate hash-based
    return joined.groupBy("category", "order_id", "customer_id", "order_date").agg(
        F.sum("demand").cast(MONEY).alias("demand"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def build_order_facts(lines: DataFrame, headers: DataFrame, catalog: DataFrame, staged: bool = False) -> DataFrame:
    """One fact per (category, order_id) from raw order lines, header versions and the catalog.

    - re-sent copies of a line (same line_id) count once;
    - each order takes its latest header version; lines of orders without a header drop;
    - lines whose SKU is unknown or not yet categorised drop;
    - orders without a customer (NULL or blank after trimming trailing spaces) drop;
    - demand and units sum the order's kept lines in the category, ``lines`` counts them;
    - ``is_first`` marks the customer's earliest order in the category by (order_date, order_id).
      The source's own first-purchase flag is not trusted.

    Flagging reads the facts twice. With ``staged`` the unflagged facts are checkpointed
    first (to the cluster's checkpoint folder), so the raw tables are scanned once.
    """
    facts = order_facts_unflagged(lines, headers, catalog)
    if staged:
        facts = materialize(facts)
    return flag_first_orders(facts).select(*ORDER_FACT_COLUMNS)


def shared_facts_unflagged(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Star-schema order facts without ``is_first``; see ``shared_order_facts``."""
    li = lineitem.select(
        "l_orderkey",
        "l_partkey",
        F.round(F.col("l_extendedprice").cast("decimal(20,6)"), 2).cast(MONEY).alias("price"),
        "l_quantity",
    )
    o = orders.select(
        F.col("o_orderkey").alias("l_orderkey"),
        F.col("o_custkey").alias("customer_id"),
        F.to_date("o_orderdate").alias("order_date"),
    )
    p = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("category"))
    joined = hashed(li, "l_orderkey").join(o, "l_orderkey").join(broadcast_if_small(p), "l_partkey")
    return joined.groupBy("category", F.col("l_orderkey").alias("order_id"), "customer_id", "order_date").agg(
        F.sum("price").cast(MONEY).alias("demand"),
        F.sum("l_quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def shared_order_facts(lineitem: DataFrame, orders: DataFrame, part: DataFrame, staged: bool = False) -> DataFrame:
    """Order facts from a TPC-H style star schema: one row per (part type, order).

    Every line row counts, repeated ones included; the product type stands in for the
    category and the order's customer key for the customer. Prices are rounded to cents
    half away from zero before summing, and no discount applies.
    """
    facts = shared_facts_unflagged(lineitem, orders, part)
    if staged:
        facts = materialize(facts)
    return flag_first_orders(facts).select(*ORDER_FACT_COLUMNS)
