"""One made-up category worked out by hand, for the metrics, reports and questions asked of it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import adhoc, metrics, report
from patronage.schema import SUMMARY_SCHEMA

from helpers import facts_df

NOW, BEFORE = dt.date(2024, 10, 31), dt.date(2023, 10, 31)
NONE = (None, None, None)
# segment, period end, customers, single buyers, multi-buyers, acquired, retained, orders, demand, units, order-value bands
ROWS = [
    ("0 - 12 Month", NOW, 40, 30, 10, 16, (12, 8, 4), 60, 3000, 120, (20, 10, 6, 4)),
    ("13+ Month", NOW, 60, 50, 10, 60, NONE, 90, 6000, 100, (30, 18, 6, 6)),
    ("37+ Month", NOW, 20, 15, 5, 20, NONE, 30, 1000, 40, (20, 0, 0, 0)),
    ("Current Year Acquisition", NOW, 16, 12, 4, 16, NONE, 24, 1200, 48, (8, 8, 0, 0)),
    ("0 - 12 Month", BEFORE, 30, 24, 6, 20, (3, 3, 3), 45, 2000, 50, (12, 9, 6, 3)),
    ("Current Year Acquisition", BEFORE, 20, 20, 0, 20, NONE, 20, 500, 20, (20, 0, 0, 0)),
]


@pytest.fixture(scope="module")
def summary(spark):
    start = lambda end: dt.date(end.year - 1, 11, 1)
    rows = [("Feed", segment, start(end), end, n, one, more, new, *kept, orders, Decimal(demand), units, *bands) for segment, end, n, one, more, new, kept, orders, demand, units, bands in ROWS]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def values(df):
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_current_metrics(summary):
    assert values(metrics.high_value_customer_pct(summary)) == [("Feed", 10.0)], "10 of 100 customers"
    assert values(metrics.order_value_distribution(summary)) == [("Feed", 50.0, 28.0, 12.0, 10.0)]
    assert values(metrics.revenue_growth(summary)) == [("Feed", 348.0)], "11,200 after 2,500"


def test_trends(summary):
    assert values(metrics.order_value_distribution_trend(summary)) == [("Feed", BEFORE, 40.0, 30.0, 20.0, 10.0), ("Feed", NOW, 50.0, 28.0, 12.0, 10.0)]
    assert values(metrics.purchase_frequency_trend(summary)) == [("Feed", BEFORE, 1.5), ("Feed", NOW, 1.5)]
    assert values(metrics.buyer_loyalty_trend(summary)) == [("Feed", BEFORE, 6, 30, 20.0), ("Feed", NOW, 10, 40, 25.0)]
    assert values(metrics.high_value_customer_trend(summary)) == [("Feed", BEFORE, 10.0), ("Feed", NOW, 10.0)]
    assert values(metrics.revenue_mix_trend(summary)) == [
        ("Feed", BEFORE, "0 - 12 Month", 2000.0, 100.0), ("Feed", NOW, "13+ Month", 6000.0, 60.0), ("Feed", NOW, "0 - 12 Month", 3000.0, 30.0), ("Feed", NOW, "37+ Month", 1000.0, 10.0)
    ]


def test_questions(summary):
    assert values(adhoc.revenue_by_category(summary)) == [("Feed", 11200)]
    assert values(adhoc.pooled_retention(summary)) == [("Feed", 47.1)], "33 of 70 buyers"
    assert values(adhoc.average_order_value(summary)) == [("Feed", 50.0)]
    assert sorted(values(adhoc.customers_by_segment(summary))) == [("0 - 12 Month", 40), ("13+ Month", 60), ("37+ Month", 20), ("Current Year Acquisition", 16)]
    assert values(adhoc.new_vs_retained_revenue(summary)) == [("Feed", 1200, 1800, 40.0, 60.0)]
    assert [(r["segment"], r["customers"]) for r in adhoc.list_records(summary, n=3).collect()] == [("13+ Month", 60), ("0 - 12 Month", 40), ("Current Year Acquisition", 16)]


def test_reports(summary):
    assert values(report.category_scorecard(summary)) == [("Feed", 3000, 2000, 16, 20, -20.0, 60.0, 90.0, 348.0, 1.5, 10.0, 25.0)]
    assert ("0 - 12 Month", 40, 60, 3000, 50.0, 75.0, 25.0) in values(report.segment_performance(summary))
    assert values(report.initial_purchase_behavior(summary)) == [("Feed", "Current Year Acquisition", 50.0, 2.0, 25.0)]


def test_digest_lists_raw_current_values_and_formatted_trends(summary):
    wanted = ["purchase_frequency", "revenue_mix_by_tenure", "purchase_frequency_trend", "revenue_mix_trend"]
    (row,) = report.metrics_digest(report.run_metrics(summary, wanted)).collect()
    assert row["category"] == "Feed"
    assert row["current_metrics"].split("\n") == [
        "purchase_frequency.orders_per_customer: 1.5",
        "revenue_mix_by_tenure.revenue [0 - 12 Month]: 3000.0", "revenue_mix_by_tenure.revenue [13+ Month]: 6000.0", "revenue_mix_by_tenure.revenue [37+ Month]: 1000.0",
        "revenue_mix_by_tenure.revenue_pct [0 - 12 Month]: 30.0", "revenue_mix_by_tenure.revenue_pct [13+ Month]: 60.0", "revenue_mix_by_tenure.revenue_pct [37+ Month]: 10.0",
    ]
    assert row["trend_data"].split("\n") == [
        "purchase_frequency_trend 2023-10-31 orders_per_customer: 1.50", "purchase_frequency_trend 2024-10-31 orders_per_customer: 1.50",
        "revenue_mix_trend 2023-10-31 [0 - 12 Month] revenue: $2,000.00", "revenue_mix_trend 2023-10-31 [0 - 12 Month] revenue_pct: 100.0%",
        "revenue_mix_trend 2024-10-31 [0 - 12 Month] revenue: $3,000.00", "revenue_mix_trend 2024-10-31 [0 - 12 Month] revenue_pct: 30.0%",
        "revenue_mix_trend 2024-10-31 [13+ Month] revenue: $6,000.00", "revenue_mix_trend 2024-10-31 [13+ Month] revenue_pct: 60.0%",
        "revenue_mix_trend 2024-10-31 [37+ Month] revenue: $1,000.00", "revenue_mix_trend 2024-10-31 [37+ Month] revenue_pct: 10.0%",
    ]


def test_monthly_growth_needs_the_month_before(spark):
    days = [("2024-01-05", 100), ("2024-01-31", 100), ("2024-02-01", 250), ("2024-04-01", 10)]
    facts = facts_df(spark, [("Feed", i, "a", dt.date.fromisoformat(d), n, 1) for i, (d, n) in enumerate(days)])
    assert [(r["month"].month, int(r["demand"]), r["growth_pct"]) for r in adhoc.monthly_revenue_growth(facts).orderBy("month").collect()] == [(1, 200, None), (2, 250, 25.0), (4, 10, None)]
