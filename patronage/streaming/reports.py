"""Delivered report files loaded as they arrive, keeping the stored summary current.

Each micro-batch parses its files with the batch parser, writes its invalid rows to the
quarantine (one partition per micro-batch, so a retried batch rewrites rather than repeats
them), and upserts the valid rows into the stored ``segment_summary`` table: for every key it
touches, the row with the latest (delivery time, file name, line) among the stored and the new
rows wins, so a file that arrives after a newer delivery of the same key does not replace it.
Only the period partitions the batch touches are rewritten. The stream's checkpoint records
which files were loaded, so a restart neither skips nor reloads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.schema import SUMMARY_COLUMNS, SUMMARY_KEY
from patronage.sources.reports import PROVENANCE, latest_per_key, parse_report_rows
from patronage.sources.store import AppendLog, PartitionedTable, Warehouse

SUMMARY_TABLE = "segment_summary"
QUARANTINE_TABLE = "arriving_report_quarantine"


def summary_table(warehouse: Warehouse) -> PartitionedTable:
    return PartitionedTable(warehouse, SUMMARY_TABLE, list(SUMMARY_KEY), "period_end")


def load_batch(files: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Parse, quarantine and upsert one batch of delivered files."""
    parsed = parse_report_rows(files).persist()
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "raw", "reason")
    AppendLog(warehouse, QUARANTINE_TABLE).append(bad, batch_id)
    valid = parsed.where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS, *PROVENANCE)
    periods = [r[0] for r in valid.select("period_end").distinct().collect()]
    table = summary_table(warehouse)
    stored = table.read()
    candidates = valid
    if stored is not None:
        touched = valid.select(*SUMMARY_KEY).distinct()
        candidates = valid.unionByName(stored.where(F.col("period_end").isin(*periods)).join(touched, list(SUMMARY_KEY), "left_semi"))
    latest = latest_per_key(candidates)
    table.replace(latest, latest.select(*SUMMARY_KEY), periods)
    parsed.unpersist()


def run_report_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    warehouse: Warehouse,
    checkpoint: str,
    max_files: int = 1,
    trigger: dict | None = None,
) -> None:
    """Load the report files arriving under ``source``; by default until none are left."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, warehouse)
        warehouse.drop_superseded(SUMMARY_TABLE)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if not trigger:
        query.awaitTermination()


def read_summary(warehouse: Warehouse) -> DataFrame | None:
    df = summary_table(warehouse).read()
    return None if df is None else df.select(*SUMMARY_COLUMNS)
