"""Jobs over the delivered segment reports.

Each job takes a Spark session and the folder holding the input tables, loads the summary from
``report_files`` (latest valid figures per key) and answers one question. The summary is
categories x segments x periods rows however many orders stand behind it, so every job after
the parse is a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import adhoc, audit, metrics, report, sql
from patronage.sources import reports
from patronage.sources.store import Warehouse, materialize
from patronage.sources.tables import Tables


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment summary from the delivered reports, computed lazily."""
    return reports.load_segment_reports(Tables(spark, data_dir).report_files)


def stored_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the reports and upsert them into the stored ``segment_summary`` table.

    Rows keep their provenance (delivery time, file name, line) so that an upsert keeps the
    latest delivery per key whatever order files are loaded in; a rerun changes nothing.
    Invalid rows are written to ``report_quarantine``.
    """
    wh = warehouse or Warehouse.for_input(spark, data_dir, "reports")
    parsed = reports.parse_report_rows(Tables(spark, data_dir).report_files).persist()
    wh.replace(reports.rejected(parsed), "report_quarantine")
    fresh = reports.accepted(parsed)
    stored = wh.try_read("segment_summary")
    if stored is not None:
        fresh = fresh.unionByName(stored)
    summary = wh.replace(reports.latest_per_key(fresh), "segment_summary").select(*reports.SUMMARY_COLUMNS)
    parsed.unpersist()
    return summary


def summary_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as ``summary`` gives it, computed now, for jobs that use it several times."""
    return materialize(summary(spark, data_dir))


def load_segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_summary(spark, data_dir)


def summary_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the delivered figures, stored as ``segment_summary_versions``."""
    wh = Warehouse.for_input(spark, data_dir, "reports")
    return wh.replace(reports.summary_versions(Tables(spark, data_dir).report_files), "segment_summary_versions")


def quarantined_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarantined_report_rows(Tables(spark, data_dir).report_files)


def report_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_load_log(Tables(spark, data_dir).report_files)


def new_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.new_customer_growth(summary(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_retention(summary(spark, data_dir))


def revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_per_customer(summary(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_growth(summary(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.purchase_frequency(summary(spark, data_dir))


def high_value_customer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.high_value_customer_pct(summary(spark, data_dir))


def revenue_mix_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_mix_by_tenure(summary(spark, data_dir))


def buyer_loyalty_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.buyer_loyalty_progression(summary(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_value_distribution(summary(spark, data_dir))


def retention_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.retention_rate_trend(summary(spark, data_dir))


def order_value_distribution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_value_distribution_trend(summary(spark, data_dir))


def revenue_per_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_per_customer_trend(summary(spark, data_dir))


def purchase_frequency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.purchase_frequency_trend(summary(spark, data_dir))


def buyer_loyalty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.buyer_loyalty_trend(summary(spark, data_dir))


def revenue_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_mix_trend(summary(spark, data_dir))


def high_value_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.high_value_customer_trend(summary(spark, data_dir))


def publish_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary once, compute all sixteen metrics from it, and replace the stored
    ``metrics`` table with the long result."""
    wh = Warehouse.for_input(spark, data_dir, "reports")
    # the summary has at most categories x 18 segments x periods rows whatever the order volume,
    # so one cached partition serves the sixteen small aggregates with the least overhead
    s = stored_summary(spark, data_dir, wh).coalesce(1).cache()
    published = wh.replace(report.run_metrics(s), "metrics")
    s.unpersist()
    return published


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.headline_kpis(summary_once(spark, data_dir))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.format_metrics(report.run_metrics(summary_once(spark, data_dir)))


def metrics_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.metrics_digest(report.run_metrics(summary_once(spark, data_dir)))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.category_scorecard(summary_once(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.segment_performance(summary(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.customer_lifetime_value(summary(spark, data_dir))


def initial_purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.initial_purchase_behavior(summary(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.revenue_by_category(summary(spark, data_dir))


def pooled_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.pooled_retention(summary(spark, data_dir))


def list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.list_records(summary(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.average_order_value(summary(spark, data_dir))


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.customers_by_segment(summary(spark, data_dir))


def retention_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.retention_comparison(summary(spark, data_dir))


def top_multi_buyer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.top_multi_buyer_categories(summary(spark, data_dir))


def new_vs_retained_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.new_vs_retained_revenue(summary(spark, data_dir))


def retention_up_revenue_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.retention_up_revenue_down(summary(spark, data_dir))


def summary_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.summary_identity_audit(summary(spark, data_dir))


def profile_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the stored summary with the values of its four dimensions."""
    return sql.profile_table(summary_once(spark, data_dir), ("category", "segment", "period_start", "period_end"))
