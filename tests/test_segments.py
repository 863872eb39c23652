from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import brute_force_summary, collected, facts_df
from patronage.operators import periods, rollup, segments
from patronage.schema import SUMMARY_COLUMNS
from patronage.sources import store

D = dt.date
P = D(2024, 10, 31)

# Eighteen orders, made up for the test, of one category that reach all eighteen segments at 2024-10-31.
GOLDEN_ORDERS = [
    ("X", 1, "c1", D(2024, 10, 31), 50.00, 1),
    ("X", 2, "c2", D(2023, 11, 1), 51.00, 1),
    ("X", 3, "c2", D(2024, 6, 15), 251.00, 2),
    ("X", 4, "c3", D(2023, 10, 31), 80.00, 1),
    ("X", 5, "c3", D(2024, 3, 10), 251.00, 3),
    ("X", 6, "c4", D(2022, 5, 5), 20.00, 1),
    ("X", 7, "c4", D(2023, 12, 1), 99.99, 1),
    ("X", 8, "c4", D(2023, 12, 1), 100.00, 1),
    ("X", 9, "c5", D(2020, 1, 20), 30.00, 1),
    ("X", 10, "c5", D(2024, 9, 9), 145.00, 1),
    ("X", 11, "c6", D(2021, 3, 3), 10.00, 1),
    ("X", 12, "c6", D(2023, 2, 2), 60.00, 2),
    ("X", 13, "c7", D(2021, 10, 31), 300.00, 4),
    ("X", 14, "c8", D(2024, 11, 1), 70.00, 1),
    ("X", 15, "c9", D(2023, 1, 15), 40.00, 1),
    ("X", 16, "c9", D(2024, 1, 10), 70.00, 1),
    ("X", 17, "c9", D(2024, 2, 10), 70.00, 1),
    ("X", 18, "c9", D(2024, 8, 10), 70.00, 1),
]

# segment: customers, single, multi, acquired, r13-24, r25-36, r37+, orders, demand, units, bands 1-4
GOLDEN_SUMMARY = {
    "0 - 12 Month": (6, 3, 3, 2, 2, 1, 1, 10, "1157.99", 13, 1, 3, 1, 1),
    "0 - 1 Month": (1, 1, 0, 1, None, None, None, 1, "50.00", 1, 1, 0, 0, 0),
    "0 - 3 Month": (3, 3, 0, 1, None, None, None, 3, "265.00", 3, 1, 2, 0, 0),
    "4 - 6 Month": (1, 1, 0, 1, None, None, None, 1, "251.00", 2, 0, 0, 0, 1),
    "7 - 9 Month": (1, 1, 0, 0, None, None, None, 1, "251.00", 3, 0, 0, 0, 1),
    "10 - 12 Month": (1, 0, 1, 0, None, None, None, 2, "199.99", 2, 0, 1, 0, 0),
    "13+ Month": (2, 1, 1, 2, None, None, None, 3, "370.00", 7, 1, 0, 0, 1),
    "13 - 36 Month": (1, 1, 0, 1, None, None, None, 1, "60.00", 2, 0, 1, 0, 0),
    "37+ Month": (1, 1, 0, 1, None, None, None, 1, "300.00", 4, 0, 0, 0, 1),
    "1 - 2 Year Inactive": (1, 1, 0, 0, None, None, None, 1, "60.00", 2, 0, 1, 0, 0),
    "Current Year Acquisition": (2, 1, 1, 2, None, None, None, 3, "352.00", 4, 1, 0, 1, 0),
    "0-1 Month Acquisition": (1, 1, 0, 1, None, None, None, 1, "50.00", 1, 1, 0, 0, 0),
    "0-3 Month Acquisition": (1, 1, 0, 1, None, None, None, 1, "50.00", 1, 1, 0, 0, 0),
    "0-6 Month Acquisition": (1, 1, 0, 1, None, None, None, 1, "50.00", 1, 1, 0, 0, 0),
    "Prior Year New, 1x": (1, 1, 0, 0, None, None, None, 1, "251.00", 3, 0, 0, 0, 1),
    "Prior Year New, 2x+": (1, 0, 1, 0, None, None, None, 3, "210.00", 3, 0, 1, 0, 0),
    "Prior Year Non New, 1x": (1, 1, 0, 0, None, None, None, 1, "145.00", 1, 0, 1, 0, 0),
    "Prior Year Non New, 2x+": (1, 0, 1, 0, None, None, None, 2, "199.99", 2, 0, 1, 0, 0),
}


def _as_expected(rows):
    out = {}
    for r in rows:
        vals = tuple(r[c] for c in SUMMARY_COLUMNS[4:])
        out[r["segment"]] = tuple(str(v) if isinstance(v, Decimal) else v for v in vals)
    return out


def test_golden_orders_reach_every_segment(spark):
    s = segments.build_summary(facts_df(spark, GOLDEN_ORDERS), [P])
    rows = s.collect()
    assert {r["period_start"] for r in rows} == {D(2023, 11, 1)}
    assert _as_expected(rows) == GOLDEN_SUMMARY


def test_trailing_spaces_in_customer_key_change_nothing(spark):
    padded = [(c, o, cust + "  " if o % 2 else cust, d, dem, u) for c, o, cust, d, dem, u in GOLDEN_ORDERS]
    from patronage.sources.orders import flag_first_orders

    f = facts_df(spark, padded).withColumn("customer_id", F.rtrim("customer_id")).drop("is_first")
    s = segments.build_summary(flag_first_orders(f), [P])
    assert _as_expected(s.collect()) == GOLDEN_SUMMARY


def _random_history(seed: int, customers: int = 60):
    rng = random.Random(seed)
    rows, oid = [], 0
    for c in range(customers):
        cat = rng.choice(["A", "B"])
        for _ in range(rng.randint(1, 6)):
            oid += 1
            day = D(2019, 1, 1) + dt.timedelta(days=rng.randint(0, 6 * 365 + 30))
            rows.append((cat, oid, f"k{c:03d}", day, round(rng.uniform(0, 400), 2), rng.randint(0, 5)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_summary_matches_brute_force(spark, seed):
    rows = _random_history(seed)
    ends = [D(2022, 10, 31), D(2023, 10, 31), D(2024, 10, 31), D(2024, 2, 29)]
    got = collected(segments.build_summary(facts_df(spark, rows), ends))
    want = sorted(brute_force_summary(rows, ends), key=lambda t: tuple("" if v is None else str(v) for v in t))
    assert got == want


def test_identities_hold_on_random_histories(spark):
    rows = _random_history(7, customers=120)
    s = segments.build_summary(facts_df(spark, rows), [D(2023, 10, 31), D(2024, 10, 31)]).collect()
    by = {(r["category"], r["segment"], r["period_end"]): r for r in s}
    for r in s:
        assert r["single_buyers"] + r["multi_buyers"] == r["customers"]
        assert sum(r[f"aov_band_{k}"] for k in range(1, 5)) == r["customers"]
    for (cat, seg, p), r in by.items():
        if seg != "0 - 12 Month":
            continue
        assert r["acquired"] + r["retained_13_24"] + r["retained_25_36"] + r["retained_37_plus"] == r["customers"]
        new = by.get((cat, "Current Year Acquisition", p))
        assert (new["customers"] if new else 0) == r["acquired"]
        parts = [by.get((cat, x, p)) for x in segments.PRIOR_YEAR_SEGMENTS + ("Current Year Acquisition",)]
        assert sum(x["customers"] for x in parts if x) == r["customers"]
        assert sum(x["orders"] for x in parts if x) == r["orders"]


def test_segment_builders_are_slices_of_the_summary(spark):
    f = facts_df(spark, GOLDEN_ORDERS)
    whole = collected(segments.build_summary(f, [P]))
    for subset in (segments.RECENCY_SEGMENTS, segments.LAPSED_SEGMENTS, segments.PRIOR_YEAR_SEGMENTS):
        part = collected(segments.build_summary(f, [P], segments=subset))
        assert part == [r for r in whole if r[1] in subset]


def test_customer_segments_count_to_summary(spark):
    f = facts_df(spark, _random_history(3))
    ends = [D(2023, 10, 31), D(2024, 10, 31)]
    members = segments.customer_segments(f, ends).groupBy("category", "segment", "period_end").count()
    s = segments.build_summary(f, ends).select("category", "segment", "period_end", F.col("customers").alias("count"))
    assert collected(members, ["category", "segment", "period_end", "count"]) == collected(s, ["category", "segment", "period_end", "count"])


def test_rollup_statement_on_golden_orders(spark):
    f = facts_df(spark, GOLDEN_ORDERS)
    row = rollup.active_buyer_summary(f, [P]).collect()[0]
    assert (row["customers"], row["buyers_1"], row["buyers_2"], row["buyers_3_plus"]) == (6, 3, 2, 1)
    assert (row["acquired"], row["retained_13_24"], row["retained_25_36"], row["retained_37_plus"]) == (2, 2, 1, 1)
    # c1 50 is below 70; c4's 99.995 and c9's 70 fall in [70, 100); c2 151, c3 251 and c5's 145,
    # on the top edge, in [145, up)
    assert (row["aov_0_70"], row["aov_70_100"], row["aov_100_145"], row["aov_145_plus"]) == (1, 2, 0, 3)
    status = {r["customer_id"]: (r["status"], r["months_since_previous"]) for r in rollup.prior_activity(f, [P]).collect()}
    assert status["c1"] == ("new", None)
    assert status["c3"] == ("returning_13_24", 12)
    assert status["c4"] == ("returning_25_36", 29)
    assert status["c5"] == ("returning_37_plus", 57)


def test_rolling_periods_keeps_ages_0_to_11(spark):
    f = facts_df(spark, GOLDEN_ORDERS)
    tagged = rollup.rolling_periods(f, [P, D(2023, 10, 31)]).collect()
    for r in tagged:
        assert 0 <= r["age"] <= 11 and r["period_start"] <= r["order_date"] <= r["period_end"]
    assert len([r for r in tagged if r["period_end"] == P]) == 10


def _brute_states(rows, p):
    from helpers import month_age

    hist = {}
    for cat, _, cust, day, _, _ in rows:
        a = month_age(p, day)
        if a >= 0:
            hist.setdefault((cat, cust), []).append(a)
    out = {}
    for key, ages in hist.items():
        last, first = min(ages), max(ages)
        if last <= 11:
            out[key] = "new" if first <= 11 else "returning"
        else:
            out[key] = "lapsed_13_24" if last <= 23 else "lapsed_25_36" if last <= 35 else "lapsed_37_plus"
    return out


def test_segment_transitions_match_brute_force(spark):
    from collections import Counter

    from patronage.operators.lifecycle import segment_transitions

    rows = _random_history(11, customers=150)
    ends = [D(2023, 10, 31), D(2024, 10, 31)]
    got = {(r["category"], r["period_end"], r["from_state"], r["to_state"]): r["customers"] for r in segment_transitions(facts_df(spark, rows), ends).collect()}
    want = Counter()
    for p in ends:
        now, before = _brute_states(rows, p), _brute_states(rows, D(p.year - 1, p.month, 31))
        for key in now:
            want[(key[0], p, before.get(key, "prospect"), now[key])] += 1
    assert got == dict(want)


def test_more_facts_mean_more_customer_partitions(spark, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 20)
    f = facts_df(spark, [("A", i, f"c{i}", dt.date(2024, 1, 1), 1, 1) for i in range(400)])
    sizes = [r["count"] for r in periods.customer_months(f, rows=400).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 15 and sum(sizes) == 400
    ends = [dt.date(2024, 10, 31)]
    assert collected(segments.build_summary(f, ends, rows=400)) == collected(segments.build_summary(f, ends))


def test_more_facts_mean_more_tasks_for_the_monthly_sums(spark, monkeypatch):
    monkeypatch.setattr(store, "TASK_ROWS", 20)
    f = facts_df(spark, [("A", i, f"c{i}", dt.date(2024, 1, 1), 1, 1) for i in range(400)])
    plan = periods.customer_months(f, rows=400)._jdf.queryExecution().executedPlan().toString()
    # the facts are spread for the sums per month, and these again for the steps per customer
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and all(", 20)" in line for line in exchanges)


def test_many_periods_are_expanded_and_summed_by_compiled_code(spark):
    f = facts_df(spark, [("A", 1, "c", dt.date(2024, 1, 1), 1, 1)])
    plan = segments.build_summary(f, [dt.date(2023, 10, 31), dt.date(2024, 10, 31)])._jdf.queryExecution().optimizedPlan().toString()
    # functions over array elements are interpreted, row by row and period by period
    assert "lambda" not in plan


def test_summary_does_not_depend_on_input_partitioning(spark):
    f = facts_df(spark, _random_history(5, customers=80))
    ends = [D(2023, 10, 31), D(2024, 10, 31)]
    one = collected(segments.build_summary(f.coalesce(1), ends))
    many = collected(segments.build_summary(f.repartition(7, "order_id"), ends))
    by_customer = collected(segments.build_summary(f.repartition(3, "customer_id"), ends))
    assert one == many == by_customer


def test_segment_transitions_between_half_yearly_ends(spark):
    from patronage.operators.lifecycle import segment_transitions

    # bought once in 2018, so lapsed for years at every period end below
    rows = [("Feed", 1, "c1", D(2018, 5, 1), 10, 1)]
    ends = [D(2023, 4, 30), D(2023, 10, 31), D(2024, 4, 30), D(2024, 10, 31)]
    got = segment_transitions(facts_df(spark, rows), ends).collect()
    assert len(got) == 4 and all(r["from_state"] == r["to_state"] for r in got)


def test_refreshed_summary_drops_periods_that_became_empty(spark, warehouse, monkeypatch):
    from patronage.plans import from_orders

    rows = [("Feed", 1, "c1", D(2021, 5, 1), 10, 1), ("Feed", 2, "c2", D(2024, 5, 1), 10, 1)]
    for left in (rows, rows[1:], []):
        monkeypatch.setattr(from_orders, "build_order_facts", lambda *_: facts_df(spark, left))
        ends = {r["period_end"] for r in from_orders.refresh_segment_summary(spark, "unused", warehouse).collect()}
        assert len(ends) == {2: 4, 1: 1, 0: 0}[len(left)]
