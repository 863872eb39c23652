"""Estimated reach against exact counts on made-up orders."""

from __future__ import annotations

import datetime as dt
import random

from patronage.operators import approx

from helpers import facts_df


def test_reach_is_exact_for_few_buyers(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["Feed", "Tack"]), i, f"c{rng.randrange(80)}", dt.date(rng.choice([2020, 2021]), rng.randrange(1, 13), 5), 1, 1) for i in range(300)]
    rows += [("Alone", 900, "other", dt.date(2019, 5, 5), 1, 1)]
    cells = {}
    for category, _, customer, day, *_ in rows:
        cells.setdefault((category, day.year), set()).add(customer)
    want = {(*a, *b): (len(cells[a] | cells[b]), len(cells[a] & cells[b])) for a in cells for b in cells if a != b}
    got = approx.buyer_reach(approx.buyer_summaries(facts_df(spark, rows))).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want and len(got) == len(want)


def test_reach_of_many_buyers_is_close(spark):
    frame = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'Feed', 'Tack') as category", "cast(id * 7 % 150000 as string) as customer_id", "date'2020-01-01' + cast(id % 300 as int) as order_date"
    )
    exact = {r["category"]: r["who"] for r in frame.groupBy("category").agg(approx.F.collect_set("customer_id").alias("who")).collect()}
    either, both = len({*exact["Feed"], *exact["Tack"]}), len({*exact["Feed"]} & {*exact["Tack"]})
    for r in approx.buyer_reach(approx.buyer_summaries(frame)).collect():
        assert abs(r["either_buyers"] - either) < 0.03 * either and abs(r["both_buyers"] - both) < 0.03 * either
