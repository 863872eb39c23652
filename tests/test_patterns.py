"""Frequent sets and sequences against plain enumeration, on made-up orders."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from patronage.operators import patterns
from patronage.sources import store

from helpers import facts_df


def test_rules_equal_enumeration(spark):
    rng = random.Random(6)
    skus = ["hot", "b", "ü", "Z", "a1", "a10"]
    orders = {i: {s for s in skus if rng.random() < (0.9 if s == "hot" else 0.35)} | {rng.choice(skus)} for i in range(40)}
    lines = [(i, s) for i, basket in orders.items() for s in basket] * 2
    got = {(tuple(r["products"]), r["also_bought"]): (r["orders"], round(r["bought_pct"], 9), round(r["lift"], 9)) for r in patterns.products_bought_together(spark.createDataFrame(lines, "order_id long, sku string")).collect()}
    holding = lambda items: sum(set(items) <= basket for basket in orders.values())
    want = {}
    for k in range(2, len(skus) + 1):
        for group in itertools.combinations(sorted(skus), k):
            if (n := holding(group)) >= 5:
                for also in group:
                    rest = tuple(s for s in group if s != also)
                    pct = 100 * n / holding(rest)
                    want[rest, also] = (n, round(pct, 9), round(pct / (100 * holding([also]) / len(orders)), 9))
    assert got == want and max(len(k[0]) for k in want) >= 3


def test_more_orders_mean_more_trees_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 20)
    parts = []

    class Watched(patterns.FPGrowth):
        def fit(self, baskets):
            parts.append(baskets.rdd.getNumPartitions())
            return super().fit(baskets)

    monkeypatch.setattr(patterns, "FPGrowth", Watched)
    lines = spark.createDataFrame([(i, s) for i in range(200) for s in "ab"], "order_id long, sku string")
    assert patterns.products_bought_together(lines).count() == 2
    assert parts == [20]


def test_paths_equal_enumeration(spark):
    rng = random.Random(9)
    day = lambda: dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(12))
    rows = [(rng.choice("AABC"), i, f"c{rng.randrange(30)}", day(), 1, 1) for i in range(150)]
    rows += [(c, 1000 + i, "house", dt.date(2021, 1, 1) + dt.timedelta(i // 3), 1, 1) for i, c in enumerate("ABC" * 40)]
    bought = {}
    for category, _, customer, when, *_ in rows:
        bought.setdefault(customer, {}).setdefault(when, set()).add(category)

    def follows(days, path):
        left = list(path)
        for when in sorted(days):
            if left and left[0] in days[when]:
                left.pop(0)
        return not left

    count = lambda path: sum(follows(days, path) for days in bought.values())
    want, longer = {}, [("A",), ("B",), ("C",)]
    while longer:
        paths = [(*p, c) for p in longer for c in "ABC"]
        longer = [p for p in paths if count(p) >= 5]
        want |= {p: (count(p), count(p[:-1])) for p in longer}
    got = {tuple(r["path"]): (r["customers"], r["next_pct"]) for r in patterns.category_purchase_paths(facts_df(spark, rows)).collect()}
    assert {p: n for p, (n, _) in got.items()} == {p: n for p, (n, _) in want.items()}
    assert all(abs(got[p][1] - 100 * n / before) <= 0.0500001 for p, (n, before) in want.items())
    assert max(map(len, want)) >= 4


@pytest.mark.parametrize("n", [0, 4])
def test_too_few_orders_have_no_patterns(spark, n):
    lines = spark.createDataFrame([(i, s) for i in range(n) for s in "ab"], "order_id long, sku string")
    assert patterns.products_bought_together(lines).count() == 0
    facts = facts_df(spark, [("A", i, f"c{i // 2}", dt.date(2022, 1, 1 + i), 1, 1) for i in range(max(n, 1))]).limit(n)
    assert patterns.category_purchase_paths(facts).count() == 0
