"""Report tables built on the metrics: the long metrics table, headline figures, display text
and the per-category scorecards that feed a narrated executive report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.calendar import CURRENT, PRIOR
from patronage.functions.formatting import format_measure
from patronage.functions.numeric import exact_quotient, pct, ratio, round_half_away
from patronage.operators import metrics as M
from patronage.schema import ACQUISITION_SEGMENTS, ACTIVE, WIDE_MONEY

METRIC_COLUMNS = ("metric", "kind", "category", "period_end", "segment", "measure", "value")
_KEYS = {"category", "period_end", "segment"}


def _long(df: DataFrame, metric: str, kind: str, cur: dt.date) -> DataFrame:
    """Unpivot one metric's numeric columns into (measure, value) rows."""
    measures = [f.name for f in df.schema.fields if f.name not in _KEYS and isinstance(f.dataType, T.NumericType)]
    period = F.col("period_end") if "period_end" in df.columns else F.lit(cur)
    segment = F.col("segment") if "segment" in df.columns else F.lit(None).cast("string")
    base = df.select(
        "category",
        period.cast("date").alias("period_end"),
        segment.alias("segment"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    return base.unpivot(["category", "period_end", "segment"], measures, "measure", "value").select(
        F.lit(metric).alias("metric"), F.lit(kind).alias("kind"), "category", "period_end", "segment", "measure", "value"
    )


def run_metrics(s: DataFrame, names: Iterable[str] | None = None, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """Evaluate the named metrics (default: all sixteen) as one long table.

    Columns: metric, kind ('snapshot' or 'trend'), category, period_end (``cur`` for
    snapshots), segment (only for the two mix metrics), measure, value (double, NULL kept).
    """
    wanted = list(names) if names is not None else [*M.SNAPSHOTS, *M.TRENDS]
    parts = []
    for name in wanted:
        if name in M.SNAPSHOTS:
            parts.append(_long(M.snapshot(name, s, cur, prior), name, "snapshot", cur))
        elif name in M.TRENDS:
            parts.append(_long(M.TRENDS[name](s), name, "trend", cur))
        else:
            raise ValueError(f"unknown metric {name!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_kpis(s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """One row: unweighted means over categories of the already rounded retention rate,
    revenue growth and revenue per customer, skipping NULLs."""

    def mean(df: DataFrame, col: str, digits: int, name: str) -> DataFrame:
        v = F.col(col).cast("decimal(24,2)")
        return df.agg(ratio(F.sum(v), F.count(v), digits).alias("value")).select(F.lit(name).alias("kpi"), "value")

    names = ("avg_retention_rate", "avg_revenue_growth", "avg_arpc")
    means = (
        mean(M.customer_retention(s, cur), "retention_rate", 1, names[0])
        .unionByName(mean(M.revenue_growth(s, cur, prior), "revenue_growth", 1, names[1]))
        .unionByName(mean(M.revenue_per_customer(s, cur), "arpc", 2, names[2]))
    )
    # three rows, one per figure, folded into the single report row
    return means.agg(*[F.max(F.when(F.col("kpi") == n, F.col("value"))).alias(n) for n in names])


def format_metrics(metrics: DataFrame) -> DataFrame:
    """Display text for each metric value, chosen by the measure's name (see ``format_measure``)."""
    return metrics.select(
        "metric", "category", "period_end", "segment", "measure", format_measure(F.col("measure"), F.col("value")).alias("text")
    )


def metrics_digest(metrics: DataFrame) -> DataFrame:
    """Per category, two text blocks for a narrated report: ``current_metrics`` lists the raw
    snapshot values, ``trend_data`` the formatted trends, one line each in a stable order.

    Each block gathers one category's lines, a number bounded by metrics x periods x measures.
    """
    seg = F.coalesce(F.concat(F.lit(" ["), F.col("segment"), F.lit("]")), F.lit(""))
    raw = F.coalesce(F.col("value").cast("string"), F.lit("NULL"))
    snap_line = F.concat(F.col("metric"), F.lit("."), F.col("measure"), seg, F.lit(": "), raw)
    text = format_measure(F.col("measure"), F.col("value"))
    trend_line = F.concat(
        F.col("metric"), F.lit(" "), F.col("period_end").cast("string"), seg, F.lit(" "), F.col("measure"), F.lit(": "),
        F.coalesce(text, F.lit("NULL")),
    )
    lines = metrics.select(
        "category",
        F.when(F.col("kind") == "snapshot", snap_line).alias("snap"),
        F.when(F.col("kind") == "trend", trend_line).alias("trend"),
    )
    return lines.groupBy("category").agg(
        F.array_join(F.array_sort(F.collect_list("snap")), "\n").alias("current_metrics"),
        F.array_join(F.array_sort(F.collect_list("trend")), "\n").alias("trend_data"),
    )


def category_scorecard(s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """One wide row per category: current and prior active-buyer demand beside the snapshot metrics."""
    active = F.col("segment") == ACTIVE
    base = (
        s.where(F.col("period_end").isin(F.lit(cur), F.lit(prior)))
        .groupBy("category")
        .agg(
            F.sum(F.when(active & (F.col("period_end") == F.lit(cur)), F.col("demand"))).cast(WIDE_MONEY).alias("active_demand_cur"),
            F.sum(F.when(active & (F.col("period_end") == F.lit(prior)), F.col("demand"))).cast(WIDE_MONEY).alias("active_demand_prior"),
        )
    )
    parts = [
        M.new_customer_growth(s, cur, prior),
        M.customer_retention(s, cur),
        M.revenue_per_customer(s, cur),
        M.revenue_growth(s, cur, prior),
        M.purchase_frequency(s, cur),
        M.high_value_customer_pct(s, cur),
        M.buyer_loyalty_progression(s, cur).select("category", "multi_buyer_rate_pct"),
    ]
    out = base
    for p in parts:
        out = out.join(p, "category", "left")
    return out.select(
        "category",
        "active_demand_cur",
        "active_demand_prior",
        "current_acquired",
        "prior_acquired",
        "yoy_growth",
        "retention_rate",
        "arpc",
        "revenue_growth",
        "orders_per_customer",
        "high_value_customer_pct",
        "multi_buyer_rate_pct",
    )


def segment_performance(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """Per segment over all categories: customers, orders, demand, order value, revenue per
    customer and multi-buyer rate."""
    agg = s.where(F.col("period_end") == F.lit(cur)).groupBy("segment").agg(
        F.sum("customers").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("demand").cast(WIDE_MONEY).alias("demand"),
        F.sum("multi_buyers").alias("_multi"),
    )
    return agg.select(
        "segment",
        "customers",
        "orders",
        "demand",
        ratio("demand", "orders", 2).alias("aov"),
        ratio("demand", "customers", 2).alias("arpc"),
        pct("_multi", "customers").alias("multi_buyer_rate_pct"),
    )


def customer_lifetime_value(s: DataFrame, cur: dt.date = CURRENT, prior: dt.date = PRIOR) -> DataFrame:
    """Undiscounted lifetime revenue of an active buyer: yearly revenue per buyer / (1 - r),
    r being this year's buyers returning after 13-24 months over last year's buyers."""
    active = s.where(F.col("segment") == ACTIVE)
    now = active.where(F.col("period_end") == F.lit(cur)).groupBy("category").agg(
        F.sum("demand").alias("d"), F.sum("customers").alias("c"), F.sum("retained_13_24").alias("r13")
    )
    before = active.where(F.col("period_end") == F.lit(prior)).groupBy("category").agg(F.sum("customers").alias("p"))
    j = now.join(before, "category", "left")
    d, c, r13, p = F.col("d"), F.col("c"), F.col("r13"), F.col("p")
    clv = F.when(r13 < p, round_half_away(exact_quotient(d * p, c * (p - r13)), 2))
    return j.select(
        "category",
        ratio(d, c, 2).alias("arpc_active"),
        pct(r13, p).alias("repeat_rate_pct"),
        clv.alias("clv"),
    )


def initial_purchase_behavior(s: DataFrame, cur: dt.date = CURRENT) -> DataFrame:
    """How newly acquired cohorts buy: order value, units per order and share who bought again."""
    rows = s.where((F.col("period_end") == F.lit(cur)) & F.col("segment").isin(*ACQUISITION_SEGMENTS))
    agg = rows.groupBy("category", "segment").agg(
        F.sum("demand").alias("d"), F.sum("orders").alias("o"), F.sum("units").alias("u"),
        F.sum("multi_buyers").alias("m"), F.sum("customers").alias("c"),
    )
    return agg.select(
        "category",
        "segment",
        ratio("d", "o", 2).alias("aov"),
        ratio("u", "o", 2).alias("units_per_order"),
        pct("m", "c").alias("repeat_buyer_pct"),
    )

