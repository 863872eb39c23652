"""Jobs that read both the delivered reports and the raw order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import audit, sql
from patronage.plans import from_orders, from_reports
from patronage.schema import ORDER_FACT_MEANINGS, SUMMARY_MEANINGS
from patronage.sources.store import Warehouse
from patronage.sources.tables import Tables


def reconcile_reports_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered figures against the monthly summary rebuilt from orders, key by key."""
    return audit.reconcile(from_reports.summary(spark, data_dir), from_orders.monthly_segment_summary(spark, data_dir))


def answer_sql_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge and run every submitted SQL text against the ``segment_summary`` and
    ``order_facts`` views (both read from their stored tables), keeping each outcome with its
    error message in the stored ``sql_request_outcomes`` table."""
    wh = Warehouse.for_input(spark, data_dir, "adhoc")
    views = {
        "segment_summary": from_reports.stored_summary(spark, data_dir, wh),
        "order_facts": from_orders.build_order_facts(spark, data_dir, wh),
    }
    outcomes = sql.answer_requests(spark, Tables(spark, data_dir).sql_requests, views)
    stored = wh.replace(outcomes, "sql_request_outcomes")
    return stored.select("request_id", "status", "row_count")


def describe_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the columns of the ``segment_summary`` and ``order_facts`` views mean, with their
    types and numbers of NULLs, for people who write SQL against them."""
    summary = sql.describe_columns(from_reports.summary(spark, data_dir), "segment_summary", SUMMARY_MEANINGS)
    return summary.union(sql.describe_columns(from_orders.flagged_facts(spark, data_dir), "order_facts", ORDER_FACT_MEANINGS))
