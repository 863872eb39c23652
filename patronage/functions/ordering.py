"""Running totals over a whole table, without bringing the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.sources.store import materialize


def with_total_before(rows: DataFrame, amount: str, order: Sequence[str], within: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add the total of ``amount`` over the rows of the same group that sort before each row.

    ``order`` should tell the rows of a group apart: of equal rows, any may come first. Null sorts
    first. The rows are dealt out by range, so each task totals one stretch of the order, and only
    one figure per group and stretch is added up across tasks.
    """
    ranged = materialize(rows.repartitionByRange(*within, *order).withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(*within, "_part").agg(F.sum(amount).alias("_amount"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*[F.col(c).alias(f"_{c}") for c in within], F.col("_part").alias("_stretch"), F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*within, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = F.col("_part") == F.col("_stretch")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return totals.join(starts, same).select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name))
