from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import adhoc, metrics, report
from patronage.schema import SUMMARY_SCHEMA

CUR, PRIOR = dt.date(2024, 10, 31), dt.date(2023, 10, 31)


# Summary rows made up for these tests.
def row(cat, seg, end=CUR, customers=10, single=5, multi=5, acquired=1, r=(1, 1, 1), orders=10, demand="100.00", units=10, bands=(1, 2, 3, 4)):
    start = dt.date(end.year - 1, end.month % 12 + 1, 1) if end.month != 12 else dt.date(end.year, 1, 1)
    return (cat, seg, start, end, customers, single, multi, acquired, *r, orders, Decimal(demand), units, *bands)


def summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def one(df, col, key="category"):
    return {r[key]: r[col] for r in df.collect()}


def test_growth_without_prior_or_zero_prior_is_null(spark):
    s = summary(
        spark,
        [
            row("A", "Current Year Acquisition", acquired=80, r=(None, None, None)),
            row("A", "Current Year Acquisition", PRIOR, acquired=100, r=(None, None, None)),
            row("B", "Current Year Acquisition", acquired=5, r=(None, None, None)),
            row("C", "Current Year Acquisition", acquired=5, r=(None, None, None)),
            row("C", "Current Year Acquisition", PRIOR, acquired=0, r=(None, None, None)),
        ],
    )
    got = {r["category"]: (r["current_acquired"], r["prior_acquired"], r["yoy_growth"]) for r in metrics.new_customer_growth(s).collect()}
    assert got == {"A": (80, 100, -20.0), "B": (5, None, None), "C": (5, 0, None)}


def test_retention_rounds_half_away_and_null_retained_voids_row(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=16, r=(1, 0, 0)), row("B", "0 - 12 Month", r=(None, 1, 1))])
    assert one(metrics.customer_retention(s), "retention_rate") == {"A": 6.3, "B": None}


def test_frequency_uses_exact_rounding(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=200, orders=201), row("B", "0 - 12 Month", customers=0, orders=0)])
    assert one(metrics.purchase_frequency(s), "orders_per_customer") == {"A": 1.01, "B": None}


def test_loyalty_row_of_nulls_without_active_segment(spark):
    s = summary(spark, [row("A", "13+ Month", r=(None, None, None)), row("B", "0 - 12 Month", customers=8, multi=3)])
    got = {r["category"]: (r["multi_buyers_year1"], r["total_buyers_year1"], r["multi_buyer_rate_pct"]) for r in metrics.buyer_loyalty_progression(s).collect()}
    assert got == {"A": (None, None, None), "B": (3, 8, 37.5)}
    assert one(metrics.customer_retention(s), "retention_rate").keys() == {"B"}


def test_revenue_mix_shares_count_long_lapsed_twice(spark):
    s = summary(
        spark,
        [row("A", "0 - 12 Month", demand="100"), row("A", "13+ Month", demand="60"), row("A", "37+ Month", demand="40"), row("A", "0 - 3 Month", demand="999")],
    )
    got = [(r["segment"], r["revenue"], r["revenue_pct"]) for r in metrics.revenue_mix_by_tenure(s).collect()]
    assert got == [("0 - 12 Month", 100.0, 50.0), ("13+ Month", 60.0, 30.0), ("37+ Month", 40.0, 20.0)]


def test_trends_are_in_date_order(spark):
    s = summary(spark, [row("A", "0 - 12 Month", dt.date(2024, 10, 31)), row("A", "0 - 12 Month", dt.date(2023, 12, 31)), row("A", "13+ Month", dt.date(2023, 12, 31))])
    ends = [r["period_end"] for r in metrics.revenue_per_customer_trend(s).collect()]
    assert ends == [dt.date(2023, 12, 31), dt.date(2024, 10, 31)]


def test_snapshot_agrees_with_trend_at_current_period(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=7, r=(1, 2, 0)), row("A", "0 - 12 Month", PRIOR, customers=9, r=(4, 0, 0))])
    trend = {r["period_end"]: r["retention_rate"] for r in metrics.retention_rate_trend(s).collect()}
    assert trend[CUR] == one(metrics.customer_retention(s), "retention_rate")["A"]


def test_headline_means_of_rounded_values_are_unweighted(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=10, r=(1, 0, 0)), row("B", "0 - 12 Month", customers=1000, r=(500, 0, 0))])
    got = report.headline_kpis(s).collect()[0]
    assert got["avg_retention_rate"] == 30.0


def test_long_table_and_formatting(spark):
    s = summary(
        spark,
        [row("A", "0 - 12 Month", demand="1234.00"), row("A", "13+ Month", demand="1234.00", customers=0), row("A", "Current Year Acquisition", r=(None, None, None))],
    )
    long = report.run_metrics(s)
    kinds = {r["metric"]: r["kind"] for r in long.collect()}
    assert len(kinds) == 16 and sum(k == "trend" for k in kinds.values()) == 7
    text = {(r["metric"], r["measure"]): r["text"] for r in report.format_metrics(long).collect()}
    assert text[("revenue_mix_by_tenure", "revenue_pct")] == "50.0%"
    assert text[("revenue_mix_by_tenure", "revenue")] == "$1,234.00"
    assert text[("revenue_per_customer", "arpc")] == "246.80"
    assert text[("buyer_loyalty_progression", "multi_buyers_year1")] == "5"


@pytest.mark.parametrize(
    "measure,value,text",
    [("revenue_pct", 12.5, "12.5%"), ("yoy_growth", -20.0, "-20.0%"), ("revenue", 1234.0, "$1,234.00"), ("revenue", -1234.0, "$-1,234.00"),
     ("arpc", 1234.5, "1,234.50"), ("current_acquired", 3502.0, "3502"), ("arpc", None, None), ("orders_per_customer", 0.125, "0.13")],
)
def test_format_rules(spark, measure, value, text):
    df = spark.createDataFrame([("m", "A", CUR, None, measure, value)], "metric string, category string, period_end date, segment string, measure string, value double")
    assert report.format_metrics(df).collect()[0]["text"] == text


def test_retention_comparison_ranks_and_gaps(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=10, r=(5, 0, 0)), row("B", "0 - 12 Month", customers=10, r=(5, 0, 0)), row("C", "0 - 12 Month", customers=20, r=(2, 0, 0)), row("D", "0 - 12 Month", r=(None, 1, 1))])
    got = {r["category"]: (r["retention_rate"], r["overall_rate"], r["gap_points"], r["retention_rank"]) for r in adhoc.retention_comparison(s).collect()}
    # pooled: 12 returning of 50 customers (D's NULL row adds customers only)
    assert got == {"A": (50.0, 24.0, 26.0, 1), "B": (50.0, 24.0, 26.0, 1), "C": (10.0, 24.0, -14.0, 3), "D": (None, 24.0, None, None)}


def test_top_multi_buyer_categories_ties_by_name(spark):
    s = summary(spark, [row(c, "0 - 12 Month", customers=10, multi=m) for c, m in [("B", 5), ("A", 5), ("C", 9), ("D", 1)]] + [row("E", "13+ Month")])
    got = [(r["category"], r["position"]) for r in adhoc.top_multi_buyer_categories(s).collect()]
    assert got == [("C", 1), ("A", 2), ("B", 3)]


def test_retention_up_revenue_down_needs_same_month_a_year_before(spark):
    s = summary(
        spark,
        [
            row("A", "0 - 12 Month", CUR, customers=10, r=(5, 0, 0), demand="50"),
            row("A", "0 - 12 Month", PRIOR, customers=10, r=(1, 0, 0), demand="80"),
            row("A", "0 - 12 Month", dt.date(2024, 2, 29), customers=10, r=(9, 0, 0), demand="10"),
            row("A", "0 - 12 Month", dt.date(2023, 2, 28), customers=10, r=(1, 0, 0), demand="20"),
        ],
    )
    got = {r["period_end"]: (r["retention_rate"], r["prior_retention_rate"]) for r in adhoc.retention_up_revenue_down(s).collect()}
    assert got == {CUR: (50.0, 10.0), dt.date(2024, 2, 29): (90.0, 10.0)}


def test_lifetime_value(spark):
    s = summary(spark, [row("A", "0 - 12 Month", customers=10, r=(4, 0, 0), demand="1000"), row("A", "0 - 12 Month", PRIOR, customers=20), row("B", "0 - 12 Month")])
    got = {r["category"]: (r["arpc_active"], r["repeat_rate_pct"], r["clv"]) for r in report.customer_lifetime_value(s).collect()}
    assert got == {"A": (100.0, 20.0, 125.0), "B": (10.0, None, None)}
