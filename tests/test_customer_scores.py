"""Customer scores on made-up orders, and how good predictions are on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from patronage.operators import customer_scores
from patronage.plans import from_orders

from helpers import facts_df


def test_scores_follow_the_share_of_lower_values(spark):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    rows = [("Feed", i, f"c{i}", day(min(i, 6)), 10 * i, 1) for i in range(10)]
    rows += [("Tack", 9, "c9", day(6), 5, 1), ("Feed", 11, "c9", day(3), 5, 1), ("Feed", 12, "c0", dt.date(2024, 11, 1), 999, 1), ("Feed", 13, "late", dt.date(2024, 11, 1), 1, 1)]
    got = {r["customer_id"]: tuple(r)[1:] for r in customer_scores.score_customer_file(facts_df(spark, rows)).collect()}
    assert len(got) == 10 and "late" not in got, "only orders up to the day count"
    assert got["c0"] == (day(0), 1, Decimal("0.00"), 1, 1, 1)
    assert got["c9"] == (day(6), 2, Decimal("100.00"), 4, 5, 5), "an order in two categories counts once; six have earlier last orders"
    assert [got[f"c{i}"][3] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 4, 4]
    assert [got[f"c{i}"][4] for i in range(9)] == [1] * 9
    assert [got[f"c{i}"][5] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert customer_scores.score_customer_file(facts_df(spark, rows[:1]).limit(0)).count() == 0


def _chance_of_right_order(rows):
    """How often a row that bought scores above one that did not, ties counting half."""
    ranked, below, won = {}, 0, 0.0
    for r in rows:
        ranked.setdefault(r["score"], [0, 0])[r["bought_next_year"]] += 1
    for score in sorted(ranked):
        no, yes = ranked[score]
        won += yes * (below + no / 2)
        below += no
    yes = sum(r["bought_next_year"] for r in rows)
    return won / (yes * (len(rows) - yes))


def test_predictions_tell_next_years_buyers(spark, data_root):
    rows = from_orders.predict_next_year_buyers(spark, os.path.join(data_root, "sf0.1")).collect()
    past = [r for r in rows if r["period_end"] == dt.date(2023, 10, 31)]
    assert len({tuple(r)[:3] for r in rows}) == len(rows) and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["bought_next_year"] is None) == (r["period_end"].year == 2024) for r in rows)
    assert _chance_of_right_order(past) > 0.65
    assert abs(sum(r["score"] for r in past) - sum(r["bought_next_year"] for r in past)) < 0.05 * len(past)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(8)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(1700))
    return [(rng.choice(["Feed", "Tack"]), i, f"c{rng.randrange(60)}", day(), rng.randrange(100), 1) for i in range(800)]


def test_predictions_ignore_what_happened_later(spark, history):
    end = dt.date(2023, 10, 31)
    scores = lambda rows: {tuple(r)[:3]: round(r["score"], 9) for r in customer_scores.predict_next_year_buyers(facts_df(spark, rows)).collect() if r["period_end"] == end}
    assert scores(history) == scores([r for r in history if r[3] <= end]) != {}


def test_predictions_without_a_past(spark):
    rows = [("Feed", 1, "a", dt.date(2023, 5, 1), 1, 1), ("Feed", 2, "a", dt.date(2023, 11, 1), 1, 1)]
    got = sorted(tuple(r)[1:] for r in customer_scores.predict_next_year_buyers(facts_df(spark, rows)).collect())
    assert [g[:2] + g[3:] for g in got] == [(dt.date(2023, 10, 31), "a", True), (dt.date(2024, 10, 31), "a", None)]
    assert all(g[2] is not None for g in got)
