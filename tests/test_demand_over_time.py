"""Waiting times, late demand, prices, unusual months and forecasts on made-up orders."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

from patronage.operators import demand_over_time as over_time
from patronage.plans import from_orders

from helpers import facts_df

DAY = dt.date(2022, 1, 1)


def test_customers_still_waiting_count_until_the_data_end(spark):
    after = lambda n: DAY + dt.timedelta(n)
    rows = [
        ("Feed", 1, "a", after(0), 1, 1), ("Feed", 2, "a", after(10), 1, 1), ("Feed", 3, "a", after(11), 1, 1),
        ("Feed", 4, "b", after(5), 1, 1), ("Feed", 5, "b", after(5), 1, 1), ("Feed", 6, "c", after(3), 1, 1),
        ("Feed", 7, "d", after(15), 1, 1), ("Feed", 8, "e", after(0), 1, 1), ("Feed", 9, "e", after(20), 1, 1), ("Tack", 10, "a", after(1), 1, 1),
    ]
    # waits in Feed: a 10, b 0, c at least 17, d at least 5, e 20
    got = [(r["category"], r["days"], r["at_risk"], r["second_orders"], round(r["waiting_share"], 9)) for r in over_time.time_to_second_order(facts_df(spark, rows)).orderBy("days").collect()]
    assert got == [("Feed", 0, 5, 1, 0.8), ("Feed", 10, 3, 1, round(0.8 * 2 / 3, 9)), ("Feed", 20, 1, 1, 0.0)]


def test_late_demand_grows_as_earlier_months_did(spark):
    lines = [
        ("Feed", "2024-08-05", "2024-08-06", 100), ("Feed", "2024-08-05", "2024-09-01", 20), ("Feed", "2024-08-05", "2024-10-31", 30),
        ("Feed", "2024-09-05", "2024-09-06", 200), ("Feed", "2024-09-05", "2024-10-06", 10), ("Feed", "2024-09-05", "2024-11-01", 999),
        ("Feed", "2024-10-05", "2024-10-05", 60), ("Feed", "2024-11-05", "2024-11-05", 7), ("Tack", "2024-10-31", "2024-10-31", 5),
    ]
    frame = spark.createDataFrame([(c, dt.date.fromisoformat(a), dt.datetime.fromisoformat(b), Decimal(d)) for c, a, b, d in lines], "category string, order_date date, loaded_at timestamp, demand decimal(18,2)")
    got = {(r["category"], r["month"].month): (int(r["known_demand"]), r["late_demand"]) for r in over_time.expected_late_demand(frame).collect()}
    one, two = 330 / 300, 150 / 120  # growth in the first month after the order's, and in the second
    assert got == {("Feed", 8): (150, 0.0), ("Feed", 9): (210, round(210 * (two - 1), 2)), ("Feed", 10): (60, round(60 * (one * two - 1), 2)), ("Tack", 10): (5, 0.0)}


def test_price_periods(spark):
    # line, order, sku, price; the order's number is its day
    lines = [(1, 1, "x", 5), (2, 1, "x", 5), (3, 1, "x", 6), (4, 2, "x", 6), (5, 2, "x", 5), (6, 4, "x", 6), (7, 5, "x", 5), (8, 3, "x", 0), (9, 9, "x", 7), (10, 1, "X", 1), (7, 5, "x", 5), (11, 6, "x", 5), (12, 6, "x", 9)]
    frame = spark.createDataFrame([(a, b, c, Decimal(d)) for a, b, c, d in lines], "line_id long, order_id long, sku string, unit_price decimal(12,2)")
    headers = spark.createDataFrame([(i, dt.datetime(2022, 1, i, 23), dt.datetime(2023, 1, 1)) for i in range(1, 7)], "order_id long, order_ts timestamp, updated_at timestamp")
    got = sorted((r["sku"], r["first_day"].day, r["last_day"].day, int(r["unit_price"]), r["sale_days"]) for r in over_time.product_price_periods(frame, headers).collect())
    assert got == [("X", 1, 1, 1, 1), ("x", 1, 1, 5, 1), ("x", 2, 4, 6, 2), ("x", 5, 5, 5, 1), ("x", 6, 6, 9, 1)]


def test_unusual_months_stand_out_from_year_and_season(spark):
    demand = {(y, m): 100 * (y - 2015) + 10 * m for y in range(2016, 2022) for m in range(1, 13)}
    demand[2018, 5] += 500
    del demand[2019, 7]  # counts as 0
    rows = [("Feed", i, "a", dt.date(y, m, 9), d, 1) for i, ((y, m), d) in enumerate(demand.items())]
    rows += [("Tack", 900, "a", dt.date(2020, 2, 1), 3, 1)]
    got = {(r["category"], r["month"].year, r["month"].month): r for r in over_time.unusual_months(facts_df(spark, rows)).collect()}
    assert len(got) == 73 and got["Feed", 2019, 7]["demand"] == 0
    assert [k[1:] for k, r in got.items() if r["unusual"]] in ([(2018, 5), (2019, 7)], [(2019, 7), (2018, 5)])
    # with every month present, a level per year and month is the row mean plus the column mean less the overall mean
    feed = {k[1:]: float(r["demand"]) for k, r in got.items() if k[0] == "Feed"}
    mean = lambda values: sum(values) / len(values)
    for (y, m), _ in feed.items():
        want = mean([d for (a, _), d in feed.items() if a == y]) + mean([d for (_, b), d in feed.items() if b == m]) - mean(list(feed.values()))
        assert math.isclose(got["Feed", y, m]["expected_demand"], want, abs_tol=1e-6)
    assert abs(got["Tack", 2020, 2]["expected_demand"] - 3) < 1e-9 and not got["Tack", 2020, 2]["unusual"]


def test_forecast_beats_repeating_last_year(spark, data_root):
    facts = from_orders.facts(spark, os.path.join(data_root, "sf0.1"))
    rows = over_time.forecast_monthly_demand(facts).collect()
    assert all((r["actual_demand"] is None) == (r["period_end"].year == 2024) and r["expected_demand"] >= 0 for r in rows)
    last = {(r["category"], r["m"] + 12): float(r["demand"]) for r in over_time._monthly(facts).collect()}
    past = [(r["category"], 12 * r["month"].year + r["month"].month, r["expected_demand"], float(r["actual_demand"])) for r in rows if r["actual_demand"] is not None]
    assert sum(abs(e - a) for _, _, e, a in past) <= sum(abs(last[c, m] - a) for c, m, _, a in past)


def test_forecast_of_short_histories(spark):
    rows = [("Feed", 1, "a", dt.date(2023, 10, 3), 120, 1), ("Old", 2, "a", dt.date(2020, 3, 3), 50, 1), ("New", 3, "a", dt.date(2024, 2, 1), 9, 1)]
    got = {(r["period_end"].year, r["category"], r["month"]): (r["expected_demand"], r["actual_demand"]) for r in over_time.forecast_monthly_demand(facts_df(spark, rows)).collect()}
    assert len(got) == 5 * 12
    assert got[2023, "Feed", dt.date(2024, 10, 1)] == (120.0, 0) and got[2023, "Old", dt.date(2024, 3, 1)] == (0.0, 0)
    assert got[2024, "New", dt.date(2025, 2, 1)] == (9.0, None)
    rng = random.Random(1)
    later = [*rows, *[("Feed", 10 + i, "b", dt.date(2024, 1 + rng.randrange(9), 1), 77, 1) for i in range(9)]]
    again = {(r["period_end"].year, r["category"], r["month"]): r["expected_demand"] for r in over_time.forecast_monthly_demand(facts_df(spark, later)).collect()}
    assert all(again[k] == e for k, (e, _) in got.items() if k[0] == 2023)
