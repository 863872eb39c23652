"""Recommended products on made-up purchases, and how many come true on the test tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

from patronage.operators.recommendations import _choices, recommend_products
from patronage.plans import from_orders
from patronage.sources import orders
from patronage.sources.tables import Tables

PAST = dt.date(2023, 10, 31)


def test_choices_are_new_on_sale_and_suit_the_customer(spark):
    old = dt.date(2015, 1, 1)
    catalog = [(f"{c}{i:02}", c, old, None) for c in "FT" for i in range(14)] + [("gone", "F", old, dt.date(2023, 10, 30)), ("soon", "F", dt.date(2023, 11, 1), None), ("plain", None, old, None)]
    bought = [(f"x{i}", "2023-05-01", "gone", "F") for i in range(9)] + [(f"x{i}", "2023-05-01", "T05", "T") for i in range(3)] + [(f"x{i}", "2023-05-01", "F07", "F") for i in range(2)]
    bought += [("f", "2020-01-01", f"F{i:02}", "F") for i in range(6)] + [("f", "2023-12-01", "F07", "F"), ("late", "2023-12-01", "F01", "F")]
    lines = spark.createDataFrame([(c, dt.date.fromisoformat(d), s, k) for c, d, s, k in bought], "customer_id string, order_date date, sku string, category string")
    frame = spark.createDataFrame(catalog, "sku string, category string, introduced_on date, discontinued_on date")
    got = collections.defaultdict(dict)
    for r in recommend_products(lines, frame).collect():
        got[r["period_end"], r["customer_id"]][r["rank"]] = (r["sku"], r["bought_next_year"])
    assert all(sorted(choices) == list(range(1, 11)) for choices in got.values())
    mine = got[PAST, "f"]
    assert mine[1] == ("F07", True) and mine[2] == ("T05", False)
    assert not {s for s, _ in mine.values()} & {"gone", "soon", "plain", *[f"F{i:02}" for i in range(6)]}
    assert (PAST, "late") not in got and got[dt.date(2024, 10, 31), "late"][1][1] is None
    assert recommend_products(lines, frame.limit(0)).count() == recommend_products(lines.limit(0), frame).count() == 0


def test_more_choices_come_true_than_popular_products(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    found = from_orders.recommend_products(spark, t.data_dir).where(f"period_end = date'{PAST}'")
    hits = found.where("bought_next_year").count()
    rows = orders.kept_lines(t.order_lines, t.order_headers, t.product_catalog).select("customer_id", "order_date", "sku").distinct().collect()
    had, after, recent = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for customer, day, sku in rows:
        if day <= PAST:
            had[customer].add(sku)
            if day > dt.date(2022, 10, 31):
                recent[sku].add(customer)
        elif day <= dt.date(2024, 10, 31):
            after[customer].add(sku)
    on_sale = {r["sku"] for r in t.product_catalog.collect() if r["category"] and r["introduced_on"] <= PAST and not (r["discontinued_on"] and r["discontinued_on"] < PAST)}
    popular = sorted(on_sale, key=lambda s: (-len(recent[s]), s))
    same_for_all = 0
    for customer, own in had.items():
        left = (s for s in popular if s not in own)
        same_for_all += sum(s in after[customer] for s, _ in zip(left, range(10)))
    assert same_for_all >= 100 and hits >= 1.1 * same_for_all


def test_only_the_likeliest_products_are_compared_with_the_purchases(spark):
    """Otherwise a customer brings the best products of every category to that join."""
    day = dt.date(2024, 1, 1)
    purchases = spark.createDataFrame([("a", day, "s1", "Feed")], "customer_id string, order_date date, sku string, category string")
    catalog = spark.createDataFrame([("s1", "Feed", day, None), ("s2", "Tack", day, None)], "sku string, category string, introduced_on date, discontinued_on date")
    chosen = _choices(purchases, catalog, dt.date(2024, 10, 31))
    assert [r["sku"] for r in chosen.collect()] == ["s2"]
    compared = chosen._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[1]
    assert "Window" in compared
