from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from patronage.schema import REPORT_HEADER, SUMMARY_COLUMNS
from patronage.sources.csv_ingest import conform_summary, ingest_csv, normalize_columns, replace_table

# A legacy summary file made up for this test: byte-order mark, CRLF line ends, a label with a
# comma in quotes, money with two, one and no decimals, blank retained counts, no final newline.
LINES = [
    ",".join(REPORT_HEADER),
    '"Feed, Grain & Hay",0 - 12 Month,11/1/23,10/31/24,10,6,4,3,4,2,1,14,1423.25,49,1,6,2,1',
    '"Feed, Grain & Hay",13+ Month,11/1/23,10/31/24,20,12,8,20,,,,30,3644,126,8,4,4,4',
    'Saddle & Tack,"Prior Year New, 2x+",11/1/23,10/31/24,5,0,5,0,,,,12,900.5,20,0,3,1,1',
]


def _write(folder: str) -> str:
    path = os.path.join(folder, "summary.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + "\r\n".join(LINES))
    return path


def test_legacy_csv_ingests_to_the_summary_schema(spark):
    path = _write(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = ingest_csv(spark, path)
    assert raw.columns[0] == "ProductCategory"
    normalized = normalize_columns(raw)
    assert "Retained_from_13_24_mo" in normalized.columns
    s = conform_summary(normalized)
    assert tuple(s.columns) == SUMMARY_COLUMNS
    rows = {(r["category"], r["segment"]): r for r in s.collect()}
    active = rows[("Feed, Grain & Hay", "0 - 12 Month")]
    assert (active["period_start"], active["period_end"]) == (dt.date(2023, 11, 1), dt.date(2024, 10, 31))
    assert active["demand"] == Decimal("1423.25") and active["retained_37_plus"] == 1
    lapsed = rows[("Feed, Grain & Hay", "13+ Month")]
    assert lapsed["retained_13_24"] is None and lapsed["demand"] == Decimal("3644.00")
    assert rows[("Saddle & Tack", "Prior Year New, 2x+")]["demand"] == Decimal("900.50")


def test_replace_table_changes_rows_and_schema(spark, warehouse):
    first = spark.createDataFrame([(1, "a")], "id bigint, label string")
    replace_table(first, "things", warehouse)
    second = spark.createDataFrame([(2, 2.5, True)], "id bigint, score double, flag boolean")
    stored = replace_table(second, "things", warehouse)
    assert stored.columns == ["id", "score", "flag"]
    assert [tuple(r) for r in spark.table("things").collect()] == [(2, 2.5, True)]
