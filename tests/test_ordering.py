from __future__ import annotations

import random

from patronage.functions.ordering import with_total_before


def test_totals_run_through_each_group_in_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), i if i else None, rng.randrange(5)) for i in rng.sample(range(500), 500)]
    frame = spark.createDataFrame(rows, "kind string, place long, n long")
    want, so_far = {}, {}
    for kind, place, n in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        want[kind, place] = so_far.get(kind, 0)
        so_far[kind] = so_far.get(kind, 0) + n
    got = with_total_before(frame, "n", ["place"], ["kind"])
    assert {(r["kind"], r["place"]): r["before"] for r in got.collect()} == want
    assert with_total_before(frame.limit(0), "n", ["place"]).count() == 0
