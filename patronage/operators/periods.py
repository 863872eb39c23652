"""Customer history per rolling year: the shared base of every order rollup.

Plan:

1. Hash the facts on (category, customer, month) and reduce them to one row each, so even a
   customer holding a third of all orders is spread over as many tasks as they have months.
2. Hash the monthly rows on (category, customer). This second shuffle moves only the reduced
   rows (a customer has at most one per month of history), and both later steps reuse it.
   The partitions of both steps grow in number with the order lines, so that a task's memory
   does not.
3. Fan each monthly row out to the period ends at or after its month, as a generator over a
   literal array (no join), and compute the age in months.
4. Aggregate per (category, customer, period end) inside the same partitions: least and
   greatest age, the least age of 12 or more, and orders, demand and units up to each age
   horizon. Because a segment's members have no order newer than its band, "orders up to
   horizon h" is exactly the orders a segment measures.

Step 3 multiplies rows by the number of period ends at or after each month; a long calendar
therefore costs in proportion to its length, with no extra shuffle per period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import check_period_ends, month_index, month_index_of, period_start
from patronage.sources.store import hashed

# Age horizons (in months) that some segment measures its orders up to; None is all history.
HORIZONS: tuple[int | None, ...] = (0, 2, 5, 8, 11, 23, 35, None)


def horizon_name(h: int | None) -> str:
    return "all" if h is None else str(h)


def cents(amount: str) -> Column:
    """An amount of money as whole cents. Spark sums and compares these many times faster than
    long decimals, which matters where a row is repeated for dozens of periods."""
    return (F.col(amount) * 100).cast("bigint")


def money(cents: str) -> Column:
    """The decimal amount of a column of cents."""
    return F.col(cents).cast("decimal(20,0)") * F.lit(Decimal("0.01"))


def customer_months(facts: DataFrame, rows: int = 0) -> DataFrame:
    """Per (category, customer_id, month): orders, demand in cents, and units.

    The result is hash-partitioned on (category, customer_id) for the per-customer steps, into
    the session's number of shuffle partitions or more. The count is fixed on purpose: the next stage
    multiplies the rows by the number of period ends, which adaptive execution cannot foresee
    when it sizes partitions from the (small) shuffle it has just seen. ``rows``, at least the
    number of facts, raises it where that is too few for them.
    """
    dated = facts.select("category", "customer_id", month_index("order_date").alias("month"), cents("demand").alias("cents"), "units")
    months = hashed(dated, "category", "customer_id", "month", rows=rows).groupBy("category", "customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cents").alias("cents"),
        F.sum("units").alias("units"),
    )
    return hashed(months, "category", "customer_id", rows=rows)


def _calendar(period_ends: Sequence[dt.date]):
    return F.array(
        *[
            F.struct(
                F.lit(month_index_of(p)).alias("pm"),
                F.lit(p).alias("period_end"),
                F.lit(period_start(p)).alias("period_start"),
            )
            for p in check_period_ends(period_ends)
        ]
    )


def tag_periods(df: DataFrame, month_col: str, period_ends: Sequence[dt.date], max_age: int | None = None) -> DataFrame:
    """Repeat each row once per period end it is not after, adding period bounds and ``age``.

    ``max_age`` keeps only ages up to that many months (11 keeps the rolling year itself).
    """
    m = F.col(month_col)
    ends = F.col("_p.pm")
    # a plain filter after the generator is compiled, a filter within the array is not
    return (
        df.withColumn("_p", F.explode(_calendar(period_ends)))
        .where((ends >= m) if max_age is None else (ends >= m) & (ends - m <= max_age))
        .withColumn("period_end", F.col("_p.period_end"))
        .withColumn("period_start", F.col("_p.period_start"))
        .withColumn("age", (F.col("_p.pm") - m).cast("int"))
        .drop("_p")
    )


def customer_periods(facts: DataFrame, period_ends: Sequence[dt.date], horizons: Iterable[int | None] = HORIZONS, rows: int = 0) -> DataFrame:
    """One row per (category, customer_id, period_end) with any fact at or before the period.

    Columns: ``last_age`` and ``first_age`` (least and greatest age), ``prev_age`` (least age
    of 12 or more, NULL if none), ``first_orders_11`` (1 if the customer's first fact is aged
    0-11, else 0), and for
    each horizon h ``orders_h``, ``cents_h`` and ``demand_h`` (the same amount), ``units_h`` over
    facts aged 0 to h. ``rows`` is at least the number of facts, as in ``customer_months``.
    """
    tagged = tag_periods(customer_months(facts, rows), "month", period_ends)
    age = F.col("age")
    aggs = [
        F.min(age).alias("last_age"),
        F.max(age).alias("first_age"),
        F.min(F.when(age >= 12, age)).alias("prev_age"),
    ]
    for h in horizons:
        inside = F.lit(True) if h is None else (age <= h)
        name = horizon_name(h)
        aggs += [
            F.sum(F.when(inside, F.col("orders")).otherwise(0)).alias(f"orders_{name}"),
            F.sum(F.when(inside, F.col("cents"))).alias(f"cents_{name}"),
            F.sum(F.when(inside, F.col("units")).otherwise(0)).alias(f"units_{name}"),
        ]
    # the first-purchase fact is the customer's earliest, so it lies in the year exactly when first_age <= 11
    history = tagged.groupBy("category", "customer_id", "period_end", "period_start").agg(*aggs)
    amounts = [money(f"cents_{n}").alias(f"demand_{n}") for n in map(horizon_name, horizons)]
    return history.select("*", (F.col("first_age") <= 11).cast("bigint").alias("first_orders_11"), *amounts)
