from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.operators import loyalty

END = dt.date(2024, 10, 31)
# category, customer, date, demand: made up, one customer per case
ORDERS = [
    ("Feed", "new", "2024-01-05", 10),
    ("Feed", "new", "2024-01-20", 5),
    ("Feed", "back", "2021-05-01", 7),
    ("Feed", "back", "2024-02-01", 20),
    ("Feed", "lost", "2023-03-01", 30),
    ("Feed", "more", "2023-01-01", 1),
    ("Feed", "more", "2024-03-01", 4),
    ("Feed", "less", "2023-01-31", 9),
    ("Feed", "less", "2024-03-01", 2),
    ("Tack", "new", "2024-10-31", 100),
    ("Toys", "other", "2024-10-01", 0),
    ("Gone", "old", "2020-01-01", 1),
]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(c, i, who, dt.date.fromisoformat(day), Decimal(d)) for i, (c, who, day, d) in enumerate(ORDERS)]
    return spark.createDataFrame(rows, "category string, order_id bigint, customer_id string, order_date date, demand decimal(18,2)")


def test_changes_add_up_to_this_years_demand(facts):
    got = {r["category"]: tuple(map(int, tuple(r)[2:])) for r in loyalty.demand_change_bridge(facts, [END]).collect()}
    assert got == {"Feed": (40, 15, 20, -30, 3, -7, 41), "Tack": (0, 100, 0, 0, 0, 0, 100), "Toys": (0,) * 7}


def test_cross_buying_keeps_pairs_without_common_buyers(facts):
    got = {tuple(r)[1:3]: (*tuple(r)[3:6], int(r["shared_demand"])) for r in loyalty.category_cross_buying(facts, [END]).collect()}
    assert got == {
        ("Feed", "Tack"): (4, 1, 25.0, 15), ("Tack", "Feed"): (1, 1, 100.0, 100), ("Feed", "Toys"): (4, 0, 0.0, 0),
        ("Toys", "Feed"): (1, 0, 0.0, 0), ("Tack", "Toys"): (1, 0, 0.0, 0), ("Toys", "Tack"): (1, 0, 0.0, 0),
    }


def test_retention_curve_ends_with_the_data(facts):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in loyalty.cohort_retention_curve(facts).collect()}
    january = dt.date(2023, 1, 1)
    assert rows["Feed", january, 14] == (2, 2, 100.0) and rows["Feed", january, 1] == (2, 0, 0.0)
    assert max(later for c, month, later in rows if month == january) == 21
    assert max(later for c, month, later in rows if c == "Gone") == 36
    assert not any(c in ("Tack", "Toys") for c, _, _ in rows), "first seen in the last month"


def test_first_year_value_by_source_of_the_first_order(spark):
    # made-up orders: category, order, customer, date, demand
    orders = [
        ("Feed", 1, "a", "2021-01-01", 10), ("Tack", 1, "a", "2021-01-01", 5), ("Feed", 2, "a", "2022-01-01", 7), ("Feed", 3, "a", "2022-01-02", 99),
        ("Feed", 5, "b", "2020-11-01", 3), ("Feed", 4, "b", "2020-11-01", 4),
        ("Feed", 6, "c", "2021-10-31", 8), ("Feed", 7, "late", "2021-11-01", 1), ("Feed", 8, "c", None, 50),
    ]
    facts = spark.createDataFrame(
        [(c, i, who, day and dt.date.fromisoformat(day), Decimal(d)) for c, i, who, day, d in orders],
        "category string, order_id bigint, customer_id string, order_date date, demand decimal(18,2)",
    )
    headers = spark.createDataFrame([(1, " Web", "X1"), (4, "web ", "X1"), (5, "mail", None), (6, "  ", " "), (7, "web", "X1")], "order_id bigint, channel string, promo_code string")
    got = {tuple(r)[1:3]: (r[3], *map(int, r[4:7]), r[7]) for r in loyalty.acquisition_source_value(facts, headers, [dt.date(2021, 10, 31)]).collect()}
    assert got == {("web", "X1"): (2, 19, 29, 2, 100.0), (None, None): (1, 8, 8, 0, 0.0)}
