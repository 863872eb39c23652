"""The history of order facts against facts rebuilt for single moments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from patronage.operators.fact_history import order_fact_history
from patronage.plans import from_orders
from patronage.sources.tables import Tables

SKUS = {"f1": "Feed", "f2": "Feed", "t1": "Tack", "none": None}


def _moment(i):
    return dt.datetime(2023, 1, 1) + dt.timedelta(hours=i)


def _facts_at(moment, lines, headers):
    """The order facts of one moment, by plain loops."""
    latest = {}
    for order, customer, ordered, updated in headers:
        if updated <= moment and updated >= latest.get(order, (dt.datetime.min,))[0]:
            latest[order] = (updated, (customer or "").rstrip(" "), ordered.date())
    facts = {}
    for line, order, sku, units, demand, loaded in set(lines):
        if loaded <= moment and SKUS.get(sku) and order in latest and latest[order][1]:
            fact = facts.setdefault((SKUS[sku], order), [*latest[order][1:], Decimal(0), 0, 0])
            fact[2:] = [fact[2] + demand, fact[3] + units, fact[4] + 1]
    first = {}
    for (category, order), (customer, day, *_) in facts.items():
        first[category, customer] = min(first.get((category, customer), (day, order)), (day, order))
    return {(*key, *fact, first[key[0], fact[0]] == (fact[1], key[1])) for key, fact in facts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_moment_can_be_reproduced(spark, seed):
    # made-up orders whose headers change customer, date and back, with late and re-sent lines
    rng = random.Random(seed)
    orders = {i: _moment(-24 * rng.randrange(9)) for i in range(40)}
    headers = [(i, rng.choice(["a", "a  ", "b", "c", None, " "]), day + dt.timedelta(rng.choice([0, 0, 0, 2])), _moment(rng.randrange(20))) for i, day in orders.items() for _ in range(rng.randrange(4))]
    headers = list({(h[0], h[3]): h for h in headers}.values())
    lines = [(n, rng.choice([*orders, 99]), rng.choice([*SKUS, "gone"]), rng.randrange(3), Decimal(rng.randrange(4)), _moment(rng.randrange(25))) for n in range(120)]
    lines += lines[:10]
    frames = [
        spark.createDataFrame(lines, "line_id long, order_id long, sku string, units int, demand decimal(18,2), loaded_at timestamp"),
        spark.createDataFrame(headers, "order_id long, cust_no string, order_ts timestamp, updated_at timestamp"),
        spark.createDataFrame(list(SKUS.items()), "sku string, category string"),
    ]
    rows = [tuple(r) for r in order_fact_history(*frames).collect()]
    for i in range(-1, 26):
        now = [r[:8] for r in rows if r[8] <= _moment(i) and (r[9] is None or r[9] > _moment(i))]
        assert len(now) == len(set(now)) and set(now) == _facts_at(_moment(i), lines, headers), i
    ordered = sorted(rows, key=lambda r: (r[:2], r[8]))
    assert not [1 for a, b in zip(ordered, ordered[1:]) if a[:8] == b[:8] and a[9] == b[8]], "a row for every change only"


def test_open_rows_are_the_current_facts(spark, small_dir):
    rows = from_orders.order_fact_history(spark, small_dir)
    current = sorted(map(tuple, rows.where("valid_to is null").drop("valid_from", "valid_to").collect()))
    assert current == sorted(map(tuple, from_orders.order_facts(spark, small_dir).collect()))
    assert order_fact_history(Tables(spark, small_dir).order_lines.limit(0), Tables(spark, small_dir).order_headers, Tables(spark, small_dir).product_catalog).count() == 0
