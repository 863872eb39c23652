"""The 18 rolling-year customer segments, built from order facts in one pass.

Each segment is a rule on a customer's history at a period end: ``last`` and ``first`` are the
least and greatest age (in months) of the customer's facts in the category, ``n`` the number
of facts aged 0-11. A member's "measured" facts are those up to the segment's horizon; they
give the member's orders, demand, units, buyer frequency and average order value (AOV).

Segments overlap: a customer is in up to seven at once. All of them come out of one scan of
the facts: per customer and period the history is aggregated once (``customer_periods``), each
customer is held against every rule, and the segment rows are a second,
map-side-combined aggregate whose shuffle carries a handful of rows per task. ``rows`` is at least
the number of facts: with it, more facts are spread over more tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import OCTOBER_YEAR_ENDS
from patronage.operators.periods import customer_periods, horizon_name, money
from patronage.schema import ACTIVE, MONEY, REPORT_BAND_EDGES, SUMMARY_COLUMNS


@dataclass(frozen=True)
class SegmentRule:
    label: str
    member: Callable[[Column, Column, Column], Column]  # (last, first, n) -> bool
    horizon: int | None  # measured facts are those aged 0..horizon; None is all history
    acquired: Callable[[Column], Column]  # (first) -> bool: does a member count as acquired


def _between(c: Column, lo: int, hi: int) -> Column:
    return (c >= lo) & (c <= hi)


def _acquired_this_year(first: Column) -> Column:
    return first <= 11


def _always(first: Column) -> Column:
    return F.lit(True)


def _never(first: Column) -> Column:
    return F.lit(False)


# The segment rules, in report order: label, membership, measured horizon, acquired rule.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule(ACTIVE, lambda last, first, n: last <= 11, 11, _acquired_this_year),
    SegmentRule("13+ Month", lambda last, first, n: last >= 12, None, _always),
    SegmentRule("0 - 1 Month", lambda last, first, n: last == 0, 0, _acquired_this_year),
    SegmentRule("0 - 3 Month", lambda last, first, n: last <= 2, 2, _acquired_this_year),
    SegmentRule("4 - 6 Month", lambda last, first, n: _between(last, 3, 5), 5, _acquired_this_year),
    SegmentRule("7 - 9 Month", lambda last, first, n: _between(last, 6, 8), 8, _acquired_this_year),
    SegmentRule("10 - 12 Month", lambda last, first, n: _between(last, 9, 11), 11, _acquired_this_year),
    SegmentRule("37+ Month", lambda last, first, n: last >= 36, None, _always),
    SegmentRule("1 - 2 Year Inactive", lambda last, first, n: _between(last, 12, 23), 23, _never),
    SegmentRule("Current Year Acquisition", lambda last, first, n: first <= 11, 11, _always),
    SegmentRule("0-1 Month Acquisition", lambda last, first, n: first == 0, 0, _always),
    SegmentRule("0-3 Month Acquisition", lambda last, first, n: first <= 2, 2, _always),
    SegmentRule("0-6 Month Acquisition", lambda last, first, n: first <= 5, 5, _always),
    SegmentRule("13 - 36 Month", lambda last, first, n: _between(last, 12, 35), 35, _always),
    SegmentRule("Prior Year New, 1x", lambda last, first, n: _between(first, 12, 23) & (n == 1), 11, _never),
    SegmentRule("Prior Year New, 2x+", lambda last, first, n: _between(first, 12, 23) & (n >= 2), 11, _never),
    SegmentRule("Prior Year Non New, 1x", lambda last, first, n: (first >= 24) & (n == 1), 11, _never),
    SegmentRule("Prior Year Non New, 2x+", lambda last, first, n: (first >= 24) & (n >= 2), 11, _never),
)
RULES_BY_LABEL = {r.label: r for r in SEGMENT_RULES}
ALL_SEGMENTS = tuple(r.label for r in SEGMENT_RULES)

RECENCY_SEGMENTS = ("0 - 1 Month", "0 - 3 Month", "4 - 6 Month", "7 - 9 Month", "10 - 12 Month")
LAPSED_SEGMENTS = ("13+ Month", "13 - 36 Month", "37+ Month")
INACTIVE_SEGMENTS = ("1 - 2 Year Inactive",)
ACQUISITION_COHORTS = ("Current Year Acquisition", "0-6 Month Acquisition", "0-3 Month Acquisition", "0-1 Month Acquisition")
PRIOR_YEAR_SEGMENTS = ("Prior Year New, 1x", "Prior Year New, 2x+", "Prior Year Non New, 1x", "Prior Year Non New, 2x+")


def _rules(segments: Sequence[str] | None) -> list[SegmentRule]:
    if segments is None:
        return list(SEGMENT_RULES)
    unknown = set(segments) - set(RULES_BY_LABEL)
    if unknown:
        raise ValueError(f"unknown segments: {sorted(unknown)}")
    return [r for r in SEGMENT_RULES if r.label in set(segments)]


def segment_members(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, segments: Sequence[str] | None = None, rows: int = 0) -> DataFrame:
    """One row per (category, customer_id, period_end, segment) membership.

    Columns: the keys, ``period_start``, ``last_age``, ``first_age``, ``prev_age``, and the
    member's measured ``orders``, ``demand`` (also as ``cents``), ``units`` and ``acquired`` flag.
    """
    rules = _rules(segments)
    horizons = sorted({r.horizon for r in rules} | {11}, key=lambda h: 10**6 if h is None else h)
    base = customer_periods(facts, period_ends, horizons, rows)
    last, first, n = F.col("last_age"), F.col("first_age"), F.col("orders_11")
    # every customer meets every rule, by its number, and stays where it holds
    each = base.withColumn("_rule", F.explode(F.array(*[F.lit(i) for i in range(len(rules))])))

    def by_rule(trait: str, value: Callable[[SegmentRule], Column]) -> Column:
        """The value for a row's rule; rules that share the ``trait`` share the value."""
        shared: dict = {}
        for i, r in enumerate(rules):
            shared.setdefault(getattr(r, trait), []).append(i)
        return F.coalesce(*[F.when(F.col("_rule").isin(*i), value(rules[i[0]])) for i in shared.values()])

    def measured(name: str) -> Column:
        return by_rule("horizon", lambda r: F.col(f"{name}_{horizon_name(r.horizon)}")).alias(name)

    return each.where(by_rule("label", lambda r: r.member(last, first, n))).select(
        "category",
        "customer_id",
        "period_end",
        "period_start",
        "last_age",
        "first_age",
        "prev_age",
        F.get(F.array(*[F.lit(r.label) for r in rules]), F.col("_rule")).alias("segment"),
        *[measured(name) for name in ("orders", "demand", "cents", "units")],
        by_rule("acquired", lambda r: r.acquired(first)).alias("acquired"),
    )


def _edge(e: float) -> Column:
    return F.lit(int(Decimal(str(e)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)).cast("bigint")


def band_counts(cents: Column, orders: Column, edges: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Count members per average-order-value band, comparing demand (in cents) with edge * orders exactly.

    Bands are half-open, [0, e1), [e1, e2), ..., [ek, up), so they leave no gap and the counts
    add up to the members; an AOV of 99.995 lands in [70, 100), not between bands.
    """
    if len(names) != len(edges) + 1:
        raise ValueError("need one band name more than edges")
    bounds = [cents < _edge(edges[0]) * orders]
    for lo, hi in zip(edges, edges[1:]):
        bounds.append((cents >= _edge(lo) * orders) & (cents < _edge(hi) * orders))
    bounds.append(cents >= _edge(edges[-1]) * orders)
    return [F.count_if(b).alias(nm) for b, nm in zip(bounds, names)]


def build_summary(
    facts: DataFrame,
    period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS,
    edges: Sequence[float] = REPORT_BAND_EDGES,
    segments: Sequence[str] | None = None,
    rows: int = 0,
) -> DataFrame:
    """The segment summary: one row per (category, segment, period_end) with a member.

    Retained counts are filled only for the active segment ('0 - 12 Month'): each returning
    member counts by the least age of their earlier facts (12-23, 24-35, 36 or more months).
    ``segments`` restricts the output to some segments; the rules do not change.
    """
    return summarize_members(segment_members(facts, period_ends, segments, rows), edges)


def summarize_members(members: DataFrame, edges: Sequence[float] = REPORT_BAND_EDGES) -> DataFrame:
    """Aggregate segment memberships (see ``segment_members``) into summary rows."""
    orders, cents = F.col("orders"), F.col("cents")
    prev = F.col("prev_age")
    bands = band_counts(cents, orders, edges, [f"aov_band_{i}" for i in range(1, len(edges) + 2)])
    agg = members.groupBy("category", "segment", "period_end", "period_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(orders == 1).alias("single_buyers"),
        F.count_if(orders >= 2).alias("multi_buyers"),
        F.count_if(F.col("acquired")).alias("acquired"),
        F.count_if(prev.between(12, 23)).alias("retained_13_24"),
        F.count_if(prev.between(24, 35)).alias("retained_25_36"),
        F.count_if(prev >= 36).alias("retained_37_plus"),
        F.sum(orders).alias("orders"),
        F.sum(cents).alias("cents"),
        F.sum("units").cast("bigint").alias("units"),
        *bands,
    )
    agg = agg.withColumn("demand", money("cents").cast(MONEY))
    active = F.col("segment") == ACTIVE
    for c in ("retained_13_24", "retained_25_36", "retained_37_plus"):
        agg = agg.withColumn(c, F.when(active, F.col(c)))
    return agg.select(*SUMMARY_COLUMNS)


def recency_segments(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = REPORT_BAND_EDGES, rows: int = 0) -> DataFrame:
    """Recent buyers by months since their last order: 0-1, 0-3, 4-6, 7-9 and 10-12."""
    return build_summary(facts, period_ends, edges, RECENCY_SEGMENTS, rows)


def lapsed_segments(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = REPORT_BAND_EDGES, rows: int = 0) -> DataFrame:
    """Lapsed customers: 13+, 13-36 and 37+ months since their last order."""
    return build_summary(facts, period_ends, edges, LAPSED_SEGMENTS, rows)


def inactive_segment(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = REPORT_BAND_EDGES, rows: int = 0) -> DataFrame:
    """Customers who bought 12-23 months ago and not since."""
    return build_summary(facts, period_ends, edges, INACTIVE_SEGMENTS, rows)


def acquisition_segments(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = REPORT_BAND_EDGES, rows: int = 0) -> DataFrame:
    """Nested cohorts first seen in the last 12, 6, 3 and 1 months."""
    return build_summary(facts, period_ends, edges, ACQUISITION_COHORTS, rows)


def prior_year_segments(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, edges: Sequence[float] = REPORT_BAND_EDGES, rows: int = 0) -> DataFrame:
    """This year's returning buyers split by first seen last year or earlier, and by one order or more."""
    return build_summary(facts, period_ends, edges, PRIOR_YEAR_SEGMENTS, rows)


def customer_segments(facts: DataFrame, period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS, rows: int = 0) -> DataFrame:
    """Which customers are in which segments: one row per membership, for targeting and audits."""
    return segment_members(facts, period_ends, rows=rows).select(
        "category",
        "period_end",
        "customer_id",
        "segment",
        F.col("last_age").cast("int").alias("last_age"),
        F.col("first_age").cast("int").alias("first_age"),
        F.col("orders").cast("bigint").alias("measured_orders"),
        F.col("demand").cast(MONEY).alias("measured_demand"),
    )
