from __future__ import annotations

import datetime as dt
from decimal import Decimal

from patronage.schema import REPORT_HEADER
from patronage.sources import reports

HEADER = ",".join(REPORT_HEADER)
# Report rows below are made up for these tests; the invalid ones are corrupted on purpose.
ROW_ACTIVE = 'Saddle & Tack,0 - 12 Month,11/1/23,10/31/24,10,6,4,3,4,2,1,14,1423.5,49,1,6,2,1'
ROW_LAPSED = '"Feed, Grain & Hay",13+ Month,11/1/23,10/31/24,20,12,8,20,,,,30,3644,126,8,4,4,4'
ROW_PRIOR = 'Saddle & Tack,"Prior Year New, 2x+",11/1/23,10/31/24,5,0,5,0,,,,12,900.25,20,0,3,1,1'


def _files(spark, files):
    rows = [(name, dt.datetime(2024, 11, day), body) for name, day, body in files]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, body string")


def _body(*lines, end="\r\n", final=True):
    text = "\ufeff" + end.join([HEADER, *lines])
    return text + end if final else text


def test_parse_quoting_line_ends_and_blanks(spark):
    files = _files(spark, [("a.csv", 1, _body(ROW_ACTIVE, ROW_LAPSED, ROW_PRIOR, end="\n", final=False))])
    s = {(r["category"], r["segment"]): r for r in reports.load_segment_reports(files).collect()}
    assert set(s) == {("Saddle & Tack", "0 - 12 Month"), ("Feed, Grain & Hay", "13+ Month"), ("Saddle & Tack", "Prior Year New, 2x+")}
    a = s[("Saddle & Tack", "0 - 12 Month")]
    assert (a["period_start"], a["period_end"]) == (dt.date(2023, 11, 1), dt.date(2024, 10, 31))
    assert a["demand"] == Decimal("1423.50") and a["retained_37_plus"] == 1
    lapsed = s[("Feed, Grain & Hay", "13+ Month")]
    assert lapsed["retained_13_24"] is None and lapsed["demand"] == Decimal("3644.00")


def test_quarantine_reasons_in_check_order(spark):
    bad = [
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0",  # field_count
        ",0 - 1 Month,11/1/23,10/31/24,1,1,0,1,,,,1,5,1,1,0,0,0",  # blank_label
        "Saddle & Tack,0 - 1 Month,11/1/23,2/30/24,1,1,0,1,,,,1,5,1,1,0,0,0",  # bad_date: impossible day
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,1,,,,-1,5,1,1,0,0,0",  # bad_count: negative
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,n/a,,,,1,5,1,1,0,0,0",  # bad_count: text
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,1,,,,1,,1,1,0,0,0",  # bad_demand: blank
        'Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,1,,,,1,"1,234.50",1,1,0,0,0',  # bad_demand: separators
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,1,,,,1,5.123,1,1,0,0,0",  # bad_demand: three decimals
        "Saddle & Tack,0 - 1 Month,11/1/23,10/31/24,1,1,0,,,,,1,5,1,1,0,0,0",  # bad_count: blank acquired
    ]
    files = _files(spark, [("b.csv", 2, _body(ROW_ACTIVE, *bad))])
    q = {r["line_number"]: (r["reason"], r["raw"]) for r in reports.quarantined_report_rows(files).collect()}
    reasons = [q[i][0] for i in sorted(q)]
    assert reasons == ["field_count", "blank_label", "bad_date", "bad_count", "bad_count", "bad_demand", "bad_demand", "bad_demand", "bad_count"]
    assert sorted(q) == list(range(3, 12))
    assert q[3][1] == bad[0]


def test_quotes_line_breaks_and_long_labels(spark):
    figures = ",11/1/23,10/31/24,1,1,0,1,,,,1,5,1,1,0,0,0"
    long = "x" * 20_000
    rows = [
        '"Feed, Grain\n& ""Hay""",13+ Month' + figures,  # lines 2 and 3
        '6" pipe,8" pipe' + figures,
        f'"{long}, {long}",{long}' + figures,
        "",  # a blank line between rows is a bad row
        ROW_ACTIVE,
    ]
    for end in ("\n", "\r\n"):
        files = _files(spark, [("q.csv", 1, _body(*rows, end=end))])
        parsed = {r["line_number"]: (r["category"], r["segment"], r["reason"]) for r in reports.parse_report_rows(files).collect()}
        assert parsed == {
            2: ('Feed, Grain\n& "Hay"', "13+ Month", None),
            4: ('6" pipe', '8" pipe', None),
            5: (f"{long}, {long}", long, None),
            6: (None, None, "field_count"),
            7: ("Saddle & Tack", "0 - 12 Month", None),
        }


def test_latest_delivery_wins_and_resent_files_change_nothing(spark):
    newer = ROW_ACTIVE.replace(",10,6,4,", ",11,7,4,")
    files = _files(
        spark,
        [
            ("old.csv", 1, _body(ROW_ACTIVE, ROW_LAPSED)),
            ("new.csv", 5, _body(newer)),
            ("resent_old.csv", 2, _body(ROW_ACTIVE, ROW_LAPSED)),
        ],
    )
    s = {(r["category"], r["segment"]): r for r in reports.load_segment_reports(files).collect()}
    assert s[("Saddle & Tack", "0 - 12 Month")]["customers"] == 11
    assert s[("Feed, Grain & Hay", "13+ Month")]["customers"] == 20
    log = {r["file_name"]: (r["data_rows"], r["valid_rows"], r["rejected_rows"], r["current_rows"]) for r in reports.report_load_log(files).collect()}
    assert log == {"old.csv": (2, 2, 0, 0), "new.csv": (1, 1, 0, 1), "resent_old.csv": (2, 2, 0, 1)}


def test_same_delivery_time_breaks_ties_by_file_name_then_line(spark):
    later_line = ROW_ACTIVE.replace(",10,6,4,", ",12,8,4,")
    files = _files(spark, [("a.csv", 3, _body(ROW_ACTIVE, later_line)), ("b.csv", 3, _body(ROW_LAPSED))])
    s = {(r["category"], r["segment"]): r["customers"] for r in reports.load_segment_reports(files).collect()}
    assert s[("Saddle & Tack", "0 - 12 Month")] == 12


def test_empty_body_and_header_only_file_are_logged(spark):
    files = _files(spark, [("h.csv", 1, _body()), ("e.csv", 2, "")])
    log = {r["file_name"]: (r["data_rows"], r["valid_rows"], r["current_rows"]) for r in reports.report_load_log(files).collect()}
    assert log == {"h.csv": (0, 0, 0), "e.csv": (0, 0, 0)}


def test_stored_summary_rerun_is_idempotent(spark, small_dir, warehouse):
    from patronage.plans.from_reports import stored_summary, summary

    first = sorted(map(tuple, stored_summary(spark, small_dir, warehouse).collect()))
    again = sorted(map(tuple, stored_summary(spark, small_dir, warehouse).collect()))
    direct = sorted(map(tuple, summary(spark, small_dir).collect()))
    assert first == again == direct


def test_versions_are_the_summary_as_it_was_loaded(spark):
    changed = ROW_ACTIVE.replace("1423.5", "1500")
    deliveries = [("a", 1, _body(ROW_ACTIVE, ROW_LAPSED)), ("b", 2, _body(ROW_ACTIVE)), ("c", 3, _body(ROW_ACTIVE)), ("d", 3, _body(changed)), ("e", 4, _body(ROW_ACTIVE))]
    versions = [r.asDict() for r in reports.summary_versions(_files(spark, deliveries)).collect()]
    active = sorted((v["valid_from"].day, v["valid_to"] and v["valid_to"].day, v["demand"]) for v in versions if v["segment"] == "0 - 12 Month")
    assert active == [(1, 3, Decimal("1423.50")), (3, 4, Decimal("1500.00")), (4, None, Decimal("1423.50"))]
    for day in (1, 2, 3, 4):
        now = dt.datetime(2024, 11, day)
        then = {tuple(v.values())[:-2] for v in versions if v["valid_from"] <= now and (v["valid_to"] is None or v["valid_to"] > now)}
        assert then == {tuple(r) for r in reports.load_segment_reports(_files(spark, [d for d in deliveries if d[1] <= day])).collect()}
