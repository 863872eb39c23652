"""Current order headers, kept up to date from a stream of header versions.

Each order's latest version (greatest ``updated_at``) and the set of versions seen live in
Structured Streaming's state store, keyed by order; the checkpoint makes the state and the
source offsets survive a restart, so no version is lost or applied twice. Every micro-batch
emits the orders it changed (update mode) and writes them into the stored table. That is
partitioned by order month, so a batch rewrites only the months of its orders: the current one and
the few that late revisions fall in. Because the state keeps the *set* of versions, applying a version
twice, or in any order, yields the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.sources.store import PartitionedTable, Warehouse

TABLE = "current_order_headers"


def _order_month() -> Column:
    """The month an order is stored under; orders without a time go to January 1970."""
    return F.coalesce(F.trunc(F.to_date("order_ts"), "month"), F.lit("1970-01-01").cast("date"))


def header_updates(versions: DataFrame) -> DataFrame:
    """Per order: the latest version, column for column as stored, ``versions`` (distinct update
    times seen) and ``order_months`` (months its versions name; more than one where a version
    corrected the order's time). Works on a batch or a streaming DataFrame."""
    others = [c for c in versions.columns if c != "order_id"]
    agg = versions.groupBy("order_id").agg(
        F.max_by(F.struct(*others), "updated_at").alias("h"), F.collect_set("updated_at").alias("_seen"), F.collect_set(_order_month()).alias("order_months")
    )
    return agg.select("order_id", *[F.col(f"h.{c}").alias(c) for c in others], F.size("_seen").cast("bigint").alias("versions"), "order_months")


def current_table(warehouse: Warehouse) -> PartitionedTable:
    return PartitionedTable(warehouse, TABLE, ["order_id"], "order_month")


def write_updates(batch: DataFrame, table: PartitionedTable) -> None:
    """Replace the stored rows of the orders in ``batch`` (see ``header_updates``)."""
    rows = batch.withColumn("order_month", _order_month()).persist()
    stored_under = rows.select("order_id", F.explode("order_months").alias("order_month"))
    months = [r[0] for r in stored_under.select("order_month").distinct().collect()]
    table.replace(rows.drop("order_months"), stored_under, months)
    rows.unpersist()


def run_current_headers(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    warehouse: Warehouse,
    checkpoint: str,
    max_files: int = 1,
    trigger: dict | None = None,
) -> None:
    """Run the merge over the header-version files arriving under ``source``.

    The default trigger processes what has arrived and stops (``availableNow``); pass e.g.
    ``{"processingTime": "1 minute"}`` to keep it running.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    table = current_table(warehouse)

    def apply(batch: DataFrame, _: int) -> None:
        write_updates(batch, table)
        warehouse.drop_superseded(TABLE)

    query = (
        header_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if not trigger:
        query.awaitTermination()


def read_current_headers(warehouse: Warehouse) -> DataFrame:
    """The stored current headers, without the month they are stored under."""
    df = current_table(warehouse).read()
    return df.drop("order_month") if df is not None else None
