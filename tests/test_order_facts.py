from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.operators import audit
from patronage.sources import store
from patronage.sources.orders import build_order_facts, current_headers, kept_lines, order_facts_unflagged, shared_facts_unflagged, shared_order_facts
from patronage.sources.tables import Tables

TS = dt.datetime

LINES = "line_id bigint, order_id bigint, line_no int, sku string, units int, unit_price decimal(12,2), demand decimal(18,2), loaded_at timestamp"
HEADERS = "order_id bigint, cust_no string, order_ts timestamp, channel string, init_purch string, promo_code string, gift_message string, updated_at timestamp"
CATALOG = "sku string, product_name string, category string, description string, list_price decimal(10,2), introduced_on date, discontinued_on date"


def _tables(spark):
    """Order lines, header versions and catalog rows made up for these tests."""
    d = Decimal
    t0 = TS(2024, 1, 5, 10, 0)
    lines = [
        (1, 10, 1, "A-1", 2, d("5.00"), d("10.00"), t0),
        (1, 10, 1, "A-1", 2, d("5.00"), d("10.00"), TS(2024, 3, 1)),  # re-sent copy
        (2, 10, 2, "B-1", 1, d("7.50"), d("7.50"), t0),
        (3, 11, 1, "A-1", 1, d("5.00"), d("5.00"), t0),
        (4, 12, 1, "A-1", 1, d("5.00"), d("5.00"), t0),  # guest order
        (5, 13, 1, "Z-9", 1, d("1.00"), d("1.00"), t0),  # unknown sku
        (6, 13, 2, "N-1", 1, d("1.00"), d("1.00"), t0),  # sku without a category
        (7, 99, 1, "A-1", 1, d("1.00"), d("1.00"), t0),  # header never arrived
        (8, 14, 1, "A-1", 0, d("0.00"), d("0.00"), t0),  # free item, revised header
    ]
    headers = [
        (10, "0000000001  ", TS(2024, 1, 5, 9), "web", "Y", None, None, TS(2024, 1, 5, 9, 30)),
        (11, "0000000001", TS(2024, 2, 1, 9), "web", "N", None, None, TS(2024, 2, 1, 9, 30)),
        (12, None, TS(2024, 2, 2, 9), "web", "", None, None, TS(2024, 2, 2, 9, 30)),
        (13, "0000000002", TS(2024, 2, 3, 9), "WEB", "y", None, None, TS(2024, 2, 3, 9, 30)),
        (14, None, TS(2023, 12, 24, 9), "phone", "Y", None, None, TS(2023, 12, 24, 9, 30)),
        (14, "0000000002", TS(2023, 12, 24, 9), "phone", "Y", None, None, TS(2024, 1, 2, 9, 30)),  # revision fills the guest
        (15, "0000000003", TS(2024, 2, 3, 9), "mail", None, None, None, TS(2024, 2, 3, 9, 30)),  # order without lines
    ]
    catalog = [
        ("A-1", "a", "Feed, Grain & Hay", None, d("5.00"), dt.date(2010, 1, 1), None),
        ("B-1", "b", "Workwear", None, d("7.50"), dt.date(2010, 1, 1), None),
        ("N-1", "n", None, None, d("1.00"), dt.date(2010, 1, 1), None),
    ]
    return (spark.createDataFrame(lines, LINES), spark.createDataFrame(headers, HEADERS), spark.createDataFrame(catalog, CATALOG))


def test_order_facts_repair_and_drop(spark):
    lines, headers, catalog = _tables(spark)
    got = {(r["category"], r["order_id"]): r for r in build_order_facts(lines, headers, catalog).collect()}
    assert set(got) == {("Feed, Grain & Hay", 10), ("Workwear", 10), ("Feed, Grain & Hay", 11), ("Feed, Grain & Hay", 14)}
    a10 = got[("Feed, Grain & Hay", 10)]
    assert (a10["customer_id"], a10["demand"], a10["units"], a10["lines"]) == ("0000000001", Decimal("10.00"), 2, 1)
    assert a10["order_date"] == dt.date(2024, 1, 5)
    # is_first per (category, customer): order 14 (Dec 2023) is customer 2's first feed order
    assert got[("Feed, Grain & Hay", 14)]["is_first"] and got[("Feed, Grain & Hay", 14)]["customer_id"] == "0000000002"
    assert a10["is_first"] and not got[("Feed, Grain & Hay", 11)]["is_first"]
    assert got[("Workwear", 10)]["is_first"]


def test_current_headers_keep_latest_version_as_stored(spark):
    _, headers, _ = _tables(spark)
    cur = {r["order_id"]: r for r in current_headers(headers).collect()}
    assert cur[14]["cust_no"] == "0000000002" and cur[14]["versions"] == 2
    assert cur[10]["cust_no"] == "0000000001  " and cur[10]["versions"] == 1


def test_order_data_audit_counts_each_issue(spark):
    lines, headers, catalog = _tables(spark)
    got = {r["issue"]: r["affected"] for r in audit.order_data_audit(lines, headers, catalog).collect()}
    assert got == {
        "repeated_line_copy": 1,
        "orphan_line": 1,
        "unknown_sku": 1,
        "uncategorised_sku": 1,
        "guest_order": 1,
        "revised_order": 1,
        "order_without_lines": 1,
    }


def test_init_flag_audit(spark):
    _, headers, _ = _tables(spark)
    got = {(r["flag_class"], r["derived_first"]): r["orders"] for r in audit.init_flag_audit(headers).collect()}
    # customers 1 (orders 10, 11), 2 (14 first, 13), 3 (15); order 12 is a guest
    assert got == {("Y", True): 2, ("N", False): 1, ("Y", False): 1, ("other", True): 1}


def _pandas_facts(data_dir):
    """Order facts computed with pandas over the raw tables, as an independent check."""
    lines = pd.read_parquet(f"{data_dir}/order_lines.parquet").drop_duplicates("line_id")
    heads = pd.read_parquet(f"{data_dir}/order_headers.parquet").sort_values("updated_at").groupby("order_id").tail(1)
    cat = pd.read_parquet(f"{data_dir}/product_catalog.parquet")[["sku", "category"]].dropna()
    heads = heads.assign(customer_id=heads.cust_no.str.rstrip(" "))
    heads = heads[heads.customer_id.notna() & (heads.customer_id != "")]
    j = lines.merge(heads[["order_id", "customer_id", "order_ts"]], on="order_id").merge(cat, on="sku")
    g = j.groupby(["category", "order_id"]).agg(
        customer_id=("customer_id", "first"), order_ts=("order_ts", "first"), demand=("demand", "sum"), units=("units", "sum"), lines=("line_id", "size")
    ).reset_index()
    g["order_date"] = g.order_ts.dt.date
    g = g.sort_values(["category", "customer_id", "order_date", "order_id"])
    g["is_first"] = ~g.duplicated(["category", "customer_id"])
    return g


def test_order_facts_match_pandas_on_small_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    got = build_order_facts(t.order_lines, t.order_headers, t.product_catalog).toPandas()
    want = _pandas_facts(small_dir)
    key = ["category", "order_id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.customer_id == want.customer_id).all()
    assert (got.order_date == want.order_date).all()
    assert (got.demand == want.demand).all()
    assert (got.units == want.units).all() and (got.lines == want.lines).all()
    assert (got.is_first == want.is_first).all()


def test_shared_facts_keep_repeated_lines(spark):
    li = spark.createDataFrame(
        [(1, 7, 1, 2.0, 100.005), (1, 7, 1, 2.0, 100.005), (2, 8, 1, 1.0, 50.0), (3, 7, 1, 1.0, 1.0)],
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_extendedprice double",
    )
    o = spark.createDataFrame([(1, 5, TS(1995, 1, 1)), (2, 5, TS(1994, 1, 1))], "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp")
    p = spark.createDataFrame([(7, "SMALL"), (8, "SMALL")], "p_partkey bigint, p_type string")
    got = {r["order_id"]: r for r in shared_order_facts(li, o, p).collect()}
    assert set(got) == {1, 2}
    assert got[1]["lines"] == 2 and got[1]["units"] == 4 and got[1]["demand"] == Decimal("200.02")
    assert got[2]["is_first"] and not got[1]["is_first"]
    assert got[1]["customer_id"] == 5 and got[1]["order_date"] == dt.date(1995, 1, 1)


def test_no_python_udf_and_one_scan_per_table(spark, small_dir):
    from patronage.operators.segments import build_summary

    t = Tables(spark, small_dir)
    s = build_summary(order_facts_unflagged(t.order_lines, t.order_headers, t.product_catalog))
    s.collect()
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    final = plan.split("Initial Plan")[0]
    assert final.count("order_lines.parquet") == 1 and final.count("order_headers.parquet") == 1


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables, which are too big to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_order_lines_stay_spread_over_the_sessions_partitions(spark, small_dir, shuffled_joins):
    t = Tables(spark, small_dir)
    facts = order_facts_unflagged(t.order_lines, t.order_headers, t.product_catalog)
    assert facts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_shared_lines_are_hashed_into_the_sessions_partitions(spark, small_dir, shuffled_joins):
    t = Tables(spark, small_dir)
    joined = shared_facts_unflagged(t.lineitem, t.orders, t.part)
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "REPARTITION_BY_NUM" in plan


def test_more_lines_mean_more_partitions_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 100, raising=False)
    _, headers, catalog = _tables(spark)
    lines = spark.range(4000).selectExpr("id AS line_id", "id AS order_id", "'A-1' AS sku", "1 AS units", "CAST(1 AS decimal(18,2)) AS demand")
    headers = headers.where("order_id = 10").select("cust_no", "order_ts", "updated_at").crossJoin(spark.range(4000).toDF("order_id"))
    sizes = [r["count"] for r in kept_lines(lines, headers, catalog).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 200
