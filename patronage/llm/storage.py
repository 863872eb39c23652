"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.store import shared_root


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a table that does not exist yet, in the shared folder."""
    return f"{shared_root(spark)}/patronage/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table of its own and return the table.

    This cuts the lineage: later steps neither recompute ``df`` nor lose it with an executor.
    The table lies under ``spark.checkpoint.dir`` in a new folder, so nothing is overwritten.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of a few numbers a row is broadcast up to this many rows, some 64 MB.
BROADCAST_ROWS = 2_000_000


def broadcast_numbers(table: DataFrame) -> DataFrame:
    """Mark a stored table of fixed-width columns for broadcast if its row count bounds its size.

    A larger one is joined by a shuffle. Counting a stored table reads only its file footers.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
