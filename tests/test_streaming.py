from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from patronage.operators.adhoc import monthly_revenue_growth
from patronage.operators.segments import build_summary
from patronage.sources.orders import build_order_facts, current_headers
from patronage.sources.reports import load_segment_reports
from patronage.sources.store import Warehouse
from patronage.sources.tables import Tables
from patronage.streaming import headers as header_stream
from patronage.streaming import reports as report_stream
from patronage.streaming.restate import restate


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_in_slices(df, ts_col, folder, cuts):
    """Write rows as arrival files, one write per time slice, so later slices arrive later."""
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(ts_col) >= F.lit(lo).cast(df.schema[ts_col].dataType))
        if hi is not None:
            part = part.where(F.col(ts_col) < F.lit(hi).cast(df.schema[ts_col].dataType))
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_current_headers_stream_restart_and_replay(spark, small_dir):
    headers = Tables(spark, small_dir).order_headers
    root = _scratch()
    src, ck, wh = f"{root}/src", f"{root}/ck", Warehouse(spark, f"{root}/wh")
    _write_in_slices(headers, "updated_at", src, [dt.datetime(2019, 1, 1)])
    header_stream.run_current_headers(spark, src, headers.schema, wh, ck)
    # later arrivals, including a replay of versions already applied, after a restart
    _write_in_slices(headers.where(F.col("updated_at") >= F.lit(dt.datetime(2018, 6, 1))), "updated_at", src, [dt.datetime(2021, 1, 1)])
    header_stream.run_current_headers(spark, src, headers.schema, wh, ck)
    got = header_stream.read_current_headers(wh)
    want = current_headers(headers)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_report_stream_matches_batch_load(spark, small_dir):
    files = Tables(spark, small_dir).report_files
    root = _scratch()
    wh = Warehouse(spark, f"{root}/wh")
    _write_in_slices(files, "delivered_at", f"{root}/src", [dt.datetime(2021, 1, 1), dt.datetime(2023, 1, 1)])
    report_stream.run_report_stream(spark, f"{root}/src", files.schema, wh, f"{root}/ck")
    # a stale re-delivery arriving late must not replace newer figures
    files.orderBy("delivered_at").limit(1).write.mode("append").parquet(f"{root}/src")
    report_stream.run_report_stream(spark, f"{root}/src", files.schema, wh, f"{root}/ck")
    want = load_segment_reports(files)
    got = report_stream.read_summary(wh)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_restate_converges_to_full_rebuild(spark, small_dir):
    t = Tables(spark, small_dir)
    lines, headers, catalog = t.order_lines, t.order_headers, t.product_catalog
    wh = Warehouse(spark, f"{_scratch()}/wh")
    first = restate(lines, headers, catalog, wh, dt.datetime(2024, 11, 1))
    early = build_summary(
        build_order_facts(lines.where(F.col("loaded_at") < "2024-11-01"), headers.where(F.col("updated_at") < "2024-11-01"), catalog)
    )
    assert _rows(first, early.columns) == _rows(early, early.columns)
    cols = early.columns
    middle = _rows(restate(lines, headers, catalog, wh, dt.datetime(2025, 2, 1)), cols)
    again = _rows(restate(lines, headers, catalog, wh, dt.datetime(2025, 2, 1)), cols)  # rerun of the same batch
    assert again == middle
    final = restate(lines, headers, catalog, wh, dt.datetime(2100, 1, 1))
    full = build_summary(build_order_facts(lines, headers, catalog))
    assert _rows(final, cols) == _rows(full, cols)


def test_restate_records_progress(spark, small_dir):
    from patronage.streaming.restate import PROGRESS

    t = Tables(spark, small_dir)
    wh = Warehouse(spark, f"{_scratch()}/wh")
    restate(t.order_lines, t.order_headers, t.product_catalog, wh, dt.datetime(2024, 11, 1))
    row = wh.read(PROGRESS).first()
    assert row["lines_before"] == dt.datetime(2024, 11, 1)
    assert row["last_loaded_at"] < dt.datetime(2024, 11, 1) and row["last_updated_at"] < dt.datetime(2024, 11, 1)
    latest = t.order_lines.where(F.col("loaded_at") < "2024-11-01").agg(F.max("loaded_at")).first()[0]
    assert row["last_loaded_at"] == latest


def test_an_interrupted_restatement_is_done_again_in_full(spark, monkeypatch):
    """An order moves to another customer, and the run stops after the facts have changed."""
    from patronage.streaming import restate as module

    day = lambda m: dt.datetime(2024, m, 1)
    catalog = spark.createDataFrame([("s", "Feed")], "sku string, category string")
    lines = spark.createDataFrame(
        [(i, i, "s", 1, 5, day(2)) for i in (1, 2)], "line_id bigint, order_id bigint, sku string, units int, demand int, loaded_at timestamp_ntz"
    ).withColumn("demand", F.col("demand").cast("decimal(18,2)"))
    headers = spark.createDataFrame(
        [(1, "a", day(1), day(2)), (2, "b", day(1), day(2)), (1, "c", day(1), day(5))], "order_id bigint, cust_no string, order_ts timestamp_ntz, updated_at timestamp_ntz"
    )
    wh = Warehouse(spark, f"{_scratch()}/wh")
    restate(lines, headers, catalog, wh, day(3))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(module, "segment_members", stop)
        try:
            restate(lines, headers, catalog, wh, day(6))
        except KeyboardInterrupt:
            pass
    again = restate(lines, headers, catalog, wh, day(7))
    assert [r["customers"] for r in again.where("segment = '0 - 12 Month' and period_end = '2024-10-31'").collect()] == [2]


def test_a_late_line_restates_only_the_figures_of_its_customer(spark, monkeypatch):
    from patronage.streaming import restate as module

    day = lambda m: dt.datetime(2024, m, 1)
    catalog = spark.createDataFrame([("s", "Feed")], "sku string, category string")
    lines = spark.createDataFrame(
        [(1, 1, "s", 1, 5, day(2)), (2, 2, "s", 1, 7, day(2)), (3, 1, "s", 1, 90, day(4))],
        "line_id bigint, order_id bigint, sku string, units int, demand int, loaded_at timestamp_ntz",
    ).withColumn("demand", F.col("demand").cast("decimal(18,2)"))
    headers = spark.createDataFrame(
        [(1, "a", day(1), day(2)), (2, "b", day(1), day(2))], "order_id bigint, cust_no string, order_ts timestamp_ntz, updated_at timestamp_ntz"
    )
    wh = Warehouse(spark, f"{_scratch()}/wh")
    restate(lines, headers, catalog, wh, day(3))
    read, members = [], module.segment_members

    def seen(facts, *args):
        read.append({r["customer_id"] for r in facts.select("customer_id").collect()})
        return members(facts, *args)

    monkeypatch.setattr(module, "segment_members", seen)
    late = restate(lines, headers, catalog, wh, day(5))
    assert read == [{"a"}, {"a"}]
    want = build_summary(build_order_facts(lines, headers, catalog))
    assert _rows(late, want.columns) == _rows(want, want.columns)
    # other period ends than before need every customer again
    ends = [dt.date(2024, 3, 31)]
    other = restate(lines, headers, catalog, wh, day(6), ends).where(F.col("period_end").isin(*ends))
    want = build_summary(build_order_facts(lines, headers, catalog), ends)
    assert _rows(other, want.columns) == _rows(want, want.columns)


def test_a_late_header_leaves_the_files_of_other_months(spark, warehouse):
    schema = "order_id bigint, cust_no string, order_ts timestamp_ntz, updated_at timestamp_ntz"
    at = lambda month, day=1: dt.datetime(2024, month, day)
    table = header_stream.current_table(warehouse)
    first = [(i, "a", at(1 + i % 3), at(4)) for i in range(30)] + [(40, "no time", None, at(4))]
    header_stream.write_updates(header_stream.header_updates(spark.createDataFrame(first, schema)), table)
    before = set(table.read().inputFiles())
    # order 3 gets a new customer, order 6 also moves from January to February
    late = [first[3], (3, "b", at(1), at(5)), first[6], (6, "b", at(2), at(5)), first[30], (40, "b", None, at(5))]
    for _ in range(2):
        header_stream.write_updates(header_stream.header_updates(spark.createDataFrame(late, schema)), table)
    kept = before & set(table.read().inputFiles())
    assert kept and kept == {f for f in before if "order_month=2024-03-01" in f}
    got = {r["order_id"]: (r["cust_no"], r["order_ts"], r["versions"]) for r in header_stream.read_current_headers(warehouse).collect()}
    assert header_stream.read_current_headers(warehouse).count() == len(got) == 31
    changed = {3: ("b", at(1), 2), 6: ("b", at(2), 2), 40: ("b", None, 2)}
    assert got == {i: (c, t, 1) for i, c, t, _ in first} | changed
