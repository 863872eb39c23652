"""Jobs over the raw order tables: order facts, the order rollup and the rebuilt segment summary.

Every job starts from ``order_lines``, ``order_headers`` and ``product_catalog`` and builds order
facts on the way (one shuffle on the order key, see ``sources.orders``). Jobs that store a table
write it under the shared warehouse of their input folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, OCTOBER_YEAR_ENDS, month_ends
from patronage.functions.numeric import pct
from patronage.operators import adhoc, approx, audit, customer_scores, demand_over_time, fact_history, lifecycle, loyalty, patterns, recommendations, report, rollup, segments
from patronage.operators.metrics import returning_buyers
from patronage.schema import SUMMARY_COLUMNS
from patronage.sources import orders
from patronage.sources.store import Warehouse
from patronage.sources.tables import Tables

# Month ends of the long report calendar: every month from October 2019 to October 2024.
REPORT_RANGE = (dt.date(2019, 10, 31), dt.date(2024, 10, 31))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts from the raw tables, computed lazily, without the first-order flag that the
    rollups do not need (so the raw tables are scanned once)."""
    t = Tables(spark, data_dir)
    return orders.order_facts_unflagged(t.order_lines, t.order_headers, t.product_catalog)


def per_customer(spark: SparkSession, data_dir: str, build: Callable[..., DataFrame], *args) -> DataFrame:
    """``build`` applied to the order facts, with as many tasks as the order lines need."""
    return build(facts(spark, data_dir), *args, rows=Tables(spark, data_dir).order_lines.count())


def flagged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts with ``is_first``, computed lazily."""
    t = Tables(spark, data_dir)
    return orders.build_order_facts(t.order_lines, t.order_headers, t.product_catalog)


def build_order_facts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build order facts and replace the stored ``order_facts`` table with them."""
    wh = warehouse or Warehouse.for_input(spark, data_dir, "orders")
    t = Tables(spark, data_dir)
    built = orders.build_order_facts(t.order_lines, t.order_headers, t.product_catalog, staged=True)
    return wh.replace(built, "order_facts")


def refresh_segment_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Roll stored order facts up into the 18-segment summary for the four October year ends and
    store it as ``segment_summary``, replacing earlier rows of those periods only."""
    wh = warehouse or Warehouse.for_input(spark, data_dir, "orders")
    f = build_order_facts(spark, data_dir, wh)
    built = segments.build_summary(f, OCTOBER_YEAR_ENDS, rows=f.count())
    stored = wh.replace_partitions(built.select(*SUMMARY_COLUMNS), "segment_summary", "period_end", list(OCTOBER_YEAR_ENDS))
    return stored.where(F.col("period_end").isin(*OCTOBER_YEAR_ENDS))


def monthly_segment_summary(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The 18-segment summary for every month end of the report range (61 overlapping rolling
    years), stored partitioned by period end."""
    wh = warehouse or Warehouse.for_input(spark, data_dir, "orders")
    built = per_customer(spark, data_dir, segments.build_summary, month_ends(*REPORT_RANGE))
    return wh.replace(built, "monthly_segment_summary", partition_by="period_end").select(*SUMMARY_COLUMNS)


def publish_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen metrics over the summary rebuilt from orders, stored as ``metrics``."""
    wh = Warehouse.for_input(spark, data_dir, "orders")
    # at most categories x 18 segments x periods rows: one cached partition is enough
    s = refresh_segment_summary(spark, data_dir, wh).coalesce(1).cache()
    published = wh.replace(report.run_metrics(s), "metrics")
    s.unpersist()
    return published


def returning_buyer_share(spark: SparkSession, data_dir: str, period_end: dt.date = CURRENT) -> DataFrame:
    """Share of each category's buyers in the rolling year to ``period_end`` who had bought before.

    Only the one period is rolled up, from raw orders through the active-buyer rollup.
    """
    s = per_customer(spark, data_dir, rollup.active_buyer_summary, [period_end])
    return s.select("category", pct(returning_buyers(), F.col("customers")).alias("retention_rate"))


def recency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.recency_segments)


def lapsed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.lapsed_segments)


def inactive_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.inactive_segment)


def acquisition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.acquisition_segments)


def prior_year_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.prior_year_segments)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, segments.customer_segments)


def rolling_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.rolling_periods(facts(spark, data_dir))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts with the first-order flag, without storing them."""
    return flagged_facts(spark, data_dir)


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.customer_rollup)


def prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.prior_activity)


def buyer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.buyer_frequency)


def acquisition_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.acquisition_retention_counts)


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.segment_totals)


def aov_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.aov_bands)


def active_buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, rollup.active_buyer_summary)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return adhoc.monthly_revenue_growth(facts(spark, data_dir))


def order_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.order_data_audit(t.order_lines, t.order_headers, t.product_catalog)


def init_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.init_flag_audit(Tables(spark, data_dir).order_headers)


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_buyers(facts(spark, data_dir))


def aov_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_customer(spark, data_dir, approx.aov_quartile_edges)


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again 1 to 36 months later."""
    return loyalty.cohort_retention_curve(facts(spark, data_dir))


def demand_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers made each category's demand change from one year to the next."""
    return loyalty.demand_change_bridge(facts(spark, data_dir))


def category_cross_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a category's buyers also buy in each other category."""
    return loyalty.category_cross_buying(facts(spark, data_dir))


def acquisition_source_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels and promotions bring in customers who keep buying, for the rolling years
    whose new customers have a full year of orders since."""
    headers = Tables(spark, data_dir).order_headers.select("order_id", "channel", "promo_code", "updated_at")
    return loyalty.acquisition_source_value(facts(spark, data_dir), orders.current_headers(headers), OCTOBER_YEAR_ENDS[:-1])


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between lifecycle states from one October year end to the next."""
    return per_customer(spark, data_dir, lifecycle.segment_transitions)


def score_customer_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers ranked by recency, frequency and value of purchase."""
    return customer_scores.score_customer_file(facts(spark, data_dir))


def predict_next_year_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each category's buyers are to buy again next year, now and a year ago."""
    return customer_scores.predict_next_year_buyers(facts(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products found in the same order more often than chance."""
    return patterns.products_bought_together(Tables(spark, data_dir).order_lines.select("order_id", "sku"))


def category_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order customers usually move through the categories."""
    return patterns.category_purchase_paths(facts(spark, data_dir))


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long new customers take to order again."""
    return demand_over_time.time_to_second_order(facts(spark, data_dir))


def expected_late_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of past months that is still to come from lines that arrive late."""
    t = Tables(spark, data_dir)
    return demand_over_time.expected_late_demand(orders.kept_lines(t.order_lines, t.order_headers, t.product_catalog, "loaded_at"))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each product sold at one price."""
    t = Tables(spark, data_dir)
    return demand_over_time.product_price_periods(t.order_lines, t.order_headers)


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a category's demand was far from what its year and the season let expect."""
    return demand_over_time.unusual_months(facts(spark, data_dir))


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's expected demand in the next twelve months, beside last year's forecast."""
    return demand_over_time.forecast_monthly_demand(facts(spark, data_dir))


def buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers reached by any two category years, from stored monthly summaries of buyers."""
    wh = Warehouse.for_input(spark, data_dir, "orders")
    return approx.buyer_reach(wh.replace(approx.buyer_summaries(facts(spark, data_dir)), "buyer_summaries"))


def order_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order facts as they were known at any past moment, stored as ``order_fact_history``."""
    t = Tables(spark, data_dir)
    built = fact_history.order_fact_history(t.order_lines, t.order_headers, t.product_catalog)
    return Warehouse.for_input(spark, data_dir, "orders").replace(built, "order_fact_history")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet and are likely to buy."""
    t = Tables(spark, data_dir)
    return recommendations.recommend_products(orders.kept_lines(t.order_lines, t.order_headers, t.product_catalog), t.product_catalog)
