from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

import pytest

from patronage.sources.store import AppendLog, PartitionedTable, Warehouse

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def rows(df):
    return sorted(map(tuple, df.collect()))


def table(spark, *values):
    return spark.createDataFrame(list(values), "id bigint, day date, n int")


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark, warehouse):
    assert warehouse.try_read("t") is None
    first = warehouse.replace(table(spark, (1, DAYS[0], 1), (2, DAYS[1], 2)), "t", partition_by="day")
    warehouse.replace(warehouse.read("t").where("id = 2"), "t")
    assert rows(first) == [(1, DAYS[0], 1), (2, DAYS[1], 2)], "an earlier result stays readable"
    assert rows(warehouse.read("t")) == [(2, DAYS[1], 2)]
    assert warehouse.replace(table(spark), "t", partition_by="day").columns == ["id", "day", "n"]
    assert rows(warehouse.read("t")) == []


def test_a_write_that_stops_half_way_changes_nothing(spark, warehouse, monkeypatch):
    from patronage.sources import store

    warehouse.replace(table(spark, (1, DAYS[0], 1)), "t", partition_by="day")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store._Files, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            warehouse.replace_partitions(table(spark, (1, DAYS[0], 9)), "t", "day", DAYS)
    assert rows(Warehouse(spark, warehouse.root).read("t")) == [(1, DAYS[0], 1)]


def test_upserts_touch_only_the_named_partitions(spark, warehouse):
    t = PartitionedTable(warehouse, "t", ["id"], "day")
    t.replace(table(spark, (1, DAYS[0], 1), (2, DAYS[0], 2), (3, DAYS[1], 3)), None, DAYS)
    before = set(t.read().where("id = 3").inputFiles())
    change = table(spark, (1, DAYS[0], 10))
    for _ in range(2):  # a replayed change gives the same table
        t.replace(change, change, DAYS[:1])
        assert rows(t.read()) == [(1, DAYS[0], 10), (2, DAYS[0], 2), (3, DAYS[1], 3)]
    assert {f for f in t.read().inputFiles() if "day=2024-02-01" in f} == {f for f in before if "day=2024-02-01" in f}
    t.replace(table(spark), None, DAYS[:1])
    assert rows(t.read()) == [(3, DAYS[1], 3)], "a partition without rows disappears"
    warehouse.restore("t", 1)
    assert len(rows(t.read())) == 3
    warehouse.restore("t", None)
    assert rows(t.read()) == []


def test_only_own_superseded_files_are_dropped(spark, warehouse):
    other = Warehouse(spark, warehouse.root)
    other.replace(table(spark, (1, DAYS[0], 1), (2, DAYS[1], 2)), "t", partition_by="day")
    theirs = set(other.read("t").inputFiles())
    mine = [set(warehouse.replace_partitions(table(spark, (1, DAYS[0], n)), "t", "day", DAYS[:1]).inputFiles()) - theirs for n in range(5)]
    previous = warehouse.try_read("t", 5)
    warehouse.drop_superseded("t")
    files = {urlparse(f).path for written in mine for f in written}
    assert len(files) == 5 and sum(os.path.exists(f) for f in files) == 2
    assert rows(warehouse.read("t")) == [(1, DAYS[0], 4), (2, DAYS[1], 2)] and rows(previous)[0] == (1, DAYS[0], 3)
    assert rows(other.try_read("t", 1)) == [(1, DAYS[0], 1), (2, DAYS[1], 2)]


def test_a_write_puts_each_partition_into_one_file(spark, warehouse):
    spread = spark.range(0, 400, 1, 8).selectExpr("id", "date_add(date'2024-01-01', cast(id % 2 as int)) AS day", "cast(id % 3 AS int) AS n")
    assert len(warehouse.replace(spread, "t", partition_by="day").inputFiles()) == 2
    log = AppendLog(warehouse, "log", "n")
    log.append(spread, 1)
    assert len(log.read(spread.schema).inputFiles()) == 3 and log.read(spread.schema).count() == 400
