"""Incremental restatement of the order-based summary over the raw order tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.store import Warehouse, shared_root
from patronage.sources.tables import Tables
from patronage.streaming.restate import restate

# First the state as of the 2024 report, then the late arrivals half-year by half-year.
RESTATE_CUTS = (
    dt.datetime(2024, 11, 1),
    dt.datetime(2025, 5, 1),
    dt.datetime(2025, 11, 1),
    dt.datetime(9999, 1, 1),
)


def restate_late_orders(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the summary as of 1 November 2024, then merge the later arrivals run by run.

    Without a warehouse the runs go to a fresh folder under the shared root, so each call
    replays the whole sequence; with one, finished runs are skipped on a restart.
    """
    wh = warehouse or Warehouse(spark, f"{shared_root(spark)}/patronage/restate/{uuid.uuid4().hex}")
    t = Tables(spark, data_dir)
    out = None
    for cut in RESTATE_CUTS:
        out = restate(t.order_lines, t.order_headers, t.product_catalog, wh, cut)
    return out
