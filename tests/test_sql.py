from __future__ import annotations

import datetime as dt

import pytest

from patronage.operators import sql


@pytest.mark.parametrize(
    "text,count",
    [
        ("SELECT 1", 1),
        ("SELECT 1;", 1),
        ("SELECT ';' AS x; -- trailing comment", 1),
        ("/* a; b */ SELECT 1 ; ; ", 1),
        ("SELECT 1; SELECT 2", 2),
        ("-- only a comment", 0),
    ],
)
def test_split_statements(text, count):
    assert len(sql.split_statements(text)) == count


def _views(spark):
    s = spark.createDataFrame([("A", "0 - 12 Month", dt.date(2024, 10, 31), 5)], "category string, segment string, period_end date, customers bigint")
    f = spark.createDataFrame([("A", 1, "c1", dt.date(2024, 1, 1))], "category string, order_id bigint, customer_id string, order_date date")
    return {"segment_summary": s, "order_facts": f}


def test_request_outcomes(spark):
    # SQL requests made up for the test, including writes and broken statements
    texts = [
        (1, "SELECT * FROM segment_summary;"),
        (2, "-- asked twice\nselect count(*) from order_facts"),
        (3, "DELETE FROM segment_summary WHERE period_end < DATE'2020-01-01'"),
        (4, "WITH x AS (SELECT * FROM segment_summary) INSERT INTO segment_summary SELECT * FROM x;"),
        (5, "SELECT 1; SELECT 2"),
        (6, "SELEC category FROM segment_summary"),
        (7, "SELECT * FROM legacy_summary"),
        (8, "ALTER TABLE segment_summary ADD COLUMNS (note STRING)"),
        (9, "SELECT java_method('java.lang.System', 'currentTimeMillis')"),
        (10, "SELECT * FROM segment_summary;"),
        (11, "SELEC 1; SELECT 2"),
    ]
    req = spark.createDataFrame(texts, "request_id bigint, sql_text string")
    got = {r["request_id"]: (r["status"], r["row_count"]) for r in sql.answer_requests(spark, req, _views(spark)).collect()}
    assert got == {
        1: ("ok", 1),
        2: ("ok", 1),
        3: ("refused", None),
        4: ("refused", None),
        5: ("refused", None),
        6: ("invalid", None),
        7: ("failed", None),
        8: ("refused", None),
        9: ("refused", None),
        10: ("ok", 1),
        11: ("invalid", None),
    }
    assert spark.table("segment_summary").count() == 1


def test_requests_are_judged_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sql, "REQUESTS_PER_BLOCK", 2)
    req = spark.createDataFrame([(i, f"select {i % 5}") for i in range(9)] + [(9, "selec")], "request_id long, sql_text string")
    got = {r["request_id"]: r["status"] for r in sql.answer_requests(spark, req, _views(spark)).collect()}
    assert got == {i: "ok" for i in range(9)} | {9: "invalid"}
    assert sql.answer_requests(spark, req.limit(0), _views(spark)).count() == 0


def test_run_sql_refuses_writes(spark):
    for name, df in _views(spark).items():
        df.createOrReplaceTempView(name)
    with pytest.raises(sql.RefusedStatement):
        sql.run_sql(spark, "DROP VIEW segment_summary")
    assert sql.run_sql(spark, "SELECT customers FROM segment_summary WHERE category = :c", {"c": "A"}).collect()[0][0] == 5


def test_profile_lists_sorted_dimension_values(spark):
    df = spark.createDataFrame([("b", dt.date(2024, 1, 31), 1), ("a", None, 2), ("Z", dt.date(2023, 1, 31), 3)], "category string, period_end date, n bigint")
    got = {r["column_name"]: (r["position"], r["data_type"], r["values"]) for r in sql.profile_table(df, ("category", "period_end")).collect()}
    assert got == {
        "category": (1, "string", ["Z", "a", "b"]),
        "period_end": (2, "date", ["2023-01-31", "2024-01-31"]),
        "n": (3, "bigint", None),
    }


def test_queries_fail_where_running_them_fails(spark):
    spark.createDataFrame([(0, "x")], "n int, word string").createOrReplaceTempView("zero_rows")
    for text in ("SELECT 10 / n FROM zero_rows", "SELECT CAST(word AS INT) FROM zero_rows"):
        status, count, message = sql.judge(spark, text)
        assert status == "failed" and count is None and "\n" in message, "the whole message is kept"
    assert sql.judge(spark, "SELECT n, n FROM zero_rows")[:2] == ("ok", 1)
    spark.catalog.dropTempView("zero_rows")


def test_columns_are_described_even_of_an_empty_view(spark):
    table = spark.createDataFrame([("A", None), (None, None)], "category string, customers bigint")
    meanings = {"category": "Product category", "customers": "Number of customers"}
    want = [("v", 1, "category", "string", "Product category", 1), ("v", 2, "customers", "bigint", "Number of customers", 2)]
    assert [tuple(r) for r in sql.describe_columns(table, "v", meanings).collect()] == want
    assert [r["null_rows"] for r in sql.describe_columns(table.limit(0), "v", meanings).collect()] == [0, 0]
