"""Data-quality audits: what the raw order tables get wrong, how far the source's first-purchase
flag can be trusted, which summary figures break the identities they should keep, and where
the delivered reports disagree with the summary rebuilt from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.metrics import returning_buyers
from patronage.schema import ACTIVE, NEW, SUMMARY_KEY
from patronage.sources.orders import current_headers, customer_key
from patronage.operators.segments import PRIOR_YEAR_SEGMENTS

ORDER_ISSUES = (
    "repeated_line_copy",
    "orphan_line",
    "unknown_sku",
    "uncategorised_sku",
    "guest_order",
    "revised_order",
    "order_without_lines",
)


def order_data_audit(lines: DataFrame, headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Seven counts, one per kind of problem the order facts drop or repair (0 when none).

    Lines are reduced to one row per line_id and headers to one per order_id first, both
    map-side combined; the checks are then two joins and two one-row aggregates.
    """
    per_line = lines.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("order_id").alias("order_id"), F.first("sku").alias("sku")
    )
    per_order = current_headers(headers.select("order_id", "cust_no", "updated_at")).select(
        "order_id", "versions", customer_key(F.col("cust_no")).isNull().alias("guest")
    )
    cat = catalog.select("sku", F.col("category").isNull().alias("uncategorised"), F.lit(True).alias("known"))
    line_checks = (
        per_line.join(per_order.select("order_id", F.lit(True).alias("has_header")), "order_id", "left")
        .join(cat, "sku", "left")
        .agg(
            F.sum(F.col("copies") - 1).alias("repeated_line_copy"),
            F.count_if(F.col("has_header").isNull()).alias("orphan_line"),
            F.count_if(F.col("known").isNull()).alias("unknown_sku"),
            F.count_if(F.col("uncategorised") == F.lit(True)).alias("uncategorised_sku"),
        )
    )
    with_lines = lines.select("order_id").distinct().select("order_id", F.lit(True).alias("has_lines"))
    order_checks = per_order.join(with_lines, "order_id", "left").agg(
        F.count_if(F.col("guest")).alias("guest_order"),
        F.count_if(F.col("versions") > 1).alias("revised_order"),
        F.count_if(F.col("has_lines").isNull()).alias("order_without_lines"),
    )
    line_issues = [c for c in ORDER_ISSUES if c in line_checks.columns]
    order_issues = [c for c in ORDER_ISSUES if c in order_checks.columns]
    counts = line_checks.unpivot([], line_issues, "issue", "affected").unionByName(
        order_checks.unpivot([], order_issues, "issue", "affected")
    )
    return counts.select("issue", F.coalesce(F.col("affected"), F.lit(0)).cast("bigint").alias("affected"))


def init_flag_audit(headers: DataFrame) -> DataFrame:
    """Confusion table of the source's first-purchase flag against each customer's true first
    order (earliest by order time, then order id, over all categories)."""
    cur = current_headers(headers.select("order_id", "cust_no", "order_ts", "init_purch", "updated_at")).select(
        "order_id", "order_ts", "init_purch", customer_key(F.col("cust_no")).alias("customer_id")
    ).where(F.col("customer_id").isNotNull())
    firsts = cur.groupBy("customer_id").agg(F.min(F.struct("order_ts", "order_id")).alias("f")).select(
        F.col("f.order_id").alias("order_id"), F.lit(True).alias("derived_first")
    )
    flag = F.upper(F.trim(F.col("init_purch")))
    flagged = cur.join(firsts, "order_id", "left").select(
        F.when(flag == "Y", "Y").when(flag == "N", "N").otherwise("other").alias("flag_class"),
        F.coalesce(F.col("derived_first"), F.lit(False)).alias("derived_first"),
    )
    return flagged.groupBy("flag_class", "derived_first").agg(F.count(F.lit(1)).alias("orders"))


def _check(identity: str, actual, expected):
    return F.struct(F.lit(identity).alias("identity"), actual.alias("actual"), expected.alias("expected"))


def summary_identity_audit(s: DataFrame) -> DataFrame:
    """Every row or period of a summary that breaks an identity its figures should keep.

    Row checks: ``buyers`` (single + multi = customers), ``bands`` (the four AOV bands add up to
    customers) and, on active rows without a NULL retained count, ``origins`` (acquired plus
    the three retained counts = customers). Period checks, reported on the active row:
    ``new_in_active`` (active acquired = new customers) and ``partition`` (new plus the four
    prior-year segments = active customers). A check lacking any of its rows is skipped.
    """
    active = F.col("segment") == ACTIVE
    rows = s.select(
        "category",
        "period_end",
        "segment",
        F.array(
            _check("buyers", F.col("single_buyers") + F.col("multi_buyers"), F.col("customers")),
            _check("bands", F.col("aov_band_1") + F.col("aov_band_2") + F.col("aov_band_3") + F.col("aov_band_4"), F.col("customers")),
            F.when(active & returning_buyers().isNotNull(), _check("origins", F.col("acquired") + returning_buyers(), F.col("customers"))),
        ).alias("checks"),
    )
    row_fails = rows.select("category", "period_end", "segment", F.explode(F.array_compact("checks")).alias("c")).select(
        "category", "period_end", "segment", "c.*"
    )
    seg = F.col("segment")
    prior = [F.sum(F.when(seg == p, F.col("customers"))).alias(f"_p{i}") for i, p in enumerate(PRIOR_YEAR_SEGMENTS)]
    per = s.groupBy("category", "period_end").agg(
        F.count_if(active).alias("_has_active"),
        F.count_if(seg == NEW).alias("_has_new"),
        F.count_if(seg.isin(*PRIOR_YEAR_SEGMENTS)).alias("_n_prior"),
        F.sum(F.when(active, F.col("acquired"))).alias("_acq"),
        F.sum(F.when(active, F.col("customers"))).alias("_cust"),
        F.sum(F.when(seg == NEW, F.col("customers"))).alias("_new"),
        *prior,
    )
    prior_sum = F.col("_p0") + F.col("_p1") + F.col("_p2") + F.col("_p3")
    both = (F.col("_has_active") > 0) & (F.col("_has_new") > 0)
    period_fails = per.select(
        "category",
        "period_end",
        F.lit(ACTIVE).alias("segment"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(both, _check("new_in_active", F.col("_acq"), F.col("_new"))),
                    F.when(both & (F.col("_n_prior") == 4), _check("partition", F.col("_new") + prior_sum, F.col("_cust"))),
                )
            )
        ).alias("c"),
    ).select("category", "period_end", "segment", "c.*")
    return row_fails.unionByName(period_fails).where(~F.col("actual").eqNullSafe(F.col("expected"))).select(
        "category", "period_end", "segment", "identity", F.col("actual").cast("bigint").alias("actual"), F.col("expected").cast("bigint").alias("expected")
    )


def reconcile(reported: DataFrame, built: DataFrame) -> DataFrame:
    """Key-by-key comparison of a delivered summary with one rebuilt from orders."""
    r = reported.select(*SUMMARY_KEY, F.col("customers").alias("reported_customers"), F.col("demand").alias("reported_demand"), F.lit(True).alias("_r"))
    b = built.select(*SUMMARY_KEY, F.col("customers").alias("built_customers"), F.col("demand").alias("built_demand"), F.lit(True).alias("_b"))
    j = r.join(b, list(SUMMARY_KEY), "full_outer")
    return j.select(
        *SUMMARY_KEY,
        "reported_customers",
        "built_customers",
        "reported_demand",
        "built_demand",
        (F.col("built_customers") - F.col("reported_customers")).alias("customers_diff"),
        (F.col("built_demand") - F.col("reported_demand")).cast("decimal(19,2)").alias("demand_diff"),
        F.when(F.col("_r") & F.col("_b"), "both").when(F.col("_r"), "report_only").otherwise("orders_only").alias("presence"),
    )
