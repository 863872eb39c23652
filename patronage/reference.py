"""Reference SQL for DuckDB: what each query returns, written independently of the Spark plans.

Each entry is one self-contained query over the input tables registered as views under their
own names (order_lines, order_headers, product_catalog, report_files, lineitem, orders, part).
The tests run them in DuckDB and compare with the Spark results. Ratios are rounded with exact
integer arithmetic, since DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql(relative: str) -> str:
    return (_HERE / relative).read_text()


def rnd(num: str, den: str, digits: int, factor: int = 1, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for round(factor * (num / 10^num_scale) / (den / 10^den_scale), digits), half away
    from zero, exact; num and den are integer-valued expressions. NULL when den is 0 or NULL."""
    n = f"(CAST({num} AS HUGEINT) * {factor * 10 ** den_scale})"
    d = f"(CAST({den} AS HUGEINT) * {10 ** num_scale})"
    p = 10**digits
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * ((2 * abs({n}) * {p} + {d}) // (2 * {d})) AS DOUBLE) / {p} END)"
    )


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


ORDER_FACTS = _sql("sources/order_facts.sql")
SHARED_ORDER_FACTS = _sql("sources/shared_order_facts.sql")
REPORT_ROWS = _sql("sources/report_rows.sql")
ROLLING_YEAR_BUYERS = _sql("operators/rolling_year_buyers.sql")
SEGMENT_MEMBERS = _sql("operators/segment_members.sql")
SEGMENT_SUMMARY = _sql("operators/segment_summary.sql")
ACQUISITION_SOURCES = _sql("operators/acquisition_sources.sql")

OCTOBERS = "SELECT * FROM (VALUES (DATE '2021-10-31'), (DATE '2022-10-31'), (DATE '2023-10-31'), (DATE '2024-10-31')) AS t(period_end)"
JULYS = "SELECT * FROM (VALUES (DATE '1998-07-31'), (DATE '1999-07-31'), (DATE '2000-07-31'), (DATE '2001-07-31')) AS t(period_end)"
MONTH_ENDS = "SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS period_end FROM range(DATE '2019-10-01', DATE '2024-11-01', INTERVAL 1 MONTH) AS t(d)"

SUMMARY_COLUMNS = (
    "category, segment, period_start, period_end, customers, single_buyers, multi_buyers, acquired, retained_13_24, "
    "retained_25_36, retained_37_plus, orders, demand, units, aov_band_1, aov_band_2, aov_band_3, aov_band_4"
)
REPORT_SUMMARY = f"""
SELECT {SUMMARY_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY category, segment, period_end ORDER BY delivered_at DESC, file_name DESC, line_number DESC) AS pick
    FROM ({REPORT_ROWS}) WHERE reason IS NULL
) WHERE pick = 1
"""
REPORT_VERSIONS = f"""
SELECT {SUMMARY_COLUMNS}, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY category, segment, period_end ORDER BY delivered_at) AS valid_to
FROM (
    SELECT *, {{figures}} AS figures, lag({{figures}}) OVER (PARTITION BY category, segment, period_end ORDER BY delivered_at) AS before
    FROM (
        SELECT *, row_number() OVER (PARTITION BY category, segment, period_end, delivered_at ORDER BY file_name DESC, line_number DESC) AS pick
        FROM ({REPORT_ROWS}) WHERE reason IS NULL
    ) WHERE pick = 1
) WHERE before IS NULL OR figures <> before
""".replace("{figures}", f"concat_ws('|', {', '.join(f'coalesce(CAST({c.strip()} AS VARCHAR), chr(45))' for c in SUMMARY_COLUMNS.split(',')[4:])}, period_start)")


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items()) + "\n"


def _summary_from_orders(periods: str, edges: tuple, facts: str = ORDER_FACTS) -> str:
    e = ", ".join(f"CAST({x} AS DECIMAL(20, 2))" for x in edges)
    ctes = _with(order_facts=facts, periods=periods, edges=f"SELECT * FROM (VALUES ({e})) AS t(e1, e2, e3)")
    return ctes.rstrip("\n") + f",\nmeasured AS (\n{SEGMENT_MEMBERS}\n)\n" + SEGMENT_SUMMARY


def _buyers(periods: str = OCTOBERS) -> str:
    return _with(order_facts=ORDER_FACTS, periods=periods, b=ROLLING_YEAR_BUYERS)


_SUMMARY_SOURCE = [REPORT_SUMMARY]


def _over_reports(body: str) -> str:
    """``body`` is a query over ``s``, the loaded summary; it may start with further CTEs (", name AS (...)")."""
    head = _with(s=_SUMMARY_SOURCE[0])
    stripped = body.lstrip()
    if stripped.startswith(","):
        return head.rstrip("\n") + "\n" + stripped
    return head + body


RETURNING = "(retained_13_24 + retained_25_36 + retained_37_plus)"
CUR, PRIOR = "DATE '2024-10-31'", "DATE '2023-10-31'"
FILE = "('0 - 12 Month', '13+ Month')"
MIX = "('0 - 12 Month', '13+ Month', '37+ Month')"


def _metric_sql() -> dict[str, str]:
    r = {}
    r["new_customer_growth"] = _over_reports(f"""
        SELECT category, current_acquired, prior_acquired, {rnd('current_acquired - prior_acquired', 'prior_acquired', 1, 100)} AS yoy_growth
        FROM (SELECT category, CAST(sum(acquired) FILTER (WHERE period_end = {CUR}) AS BIGINT) AS current_acquired,
                     CAST(sum(acquired) FILTER (WHERE period_end = {PRIOR}) AS BIGINT) AS prior_acquired
              FROM s WHERE segment = 'Current Year Acquisition' GROUP BY category)""")
    for name, period, keys in [("customer_retention", CUR, "category"), ("retention_rate_trend", None, "category, period_end")]:
        where = f"AND period_end = {period}" if period else ""
        r[name] = _over_reports(f"""
            SELECT {keys}, {rnd(f'sum({RETURNING})', 'sum(customers)', 1, 100)} AS retention_rate
            FROM s WHERE segment = '0 - 12 Month' {where} GROUP BY {keys} ORDER BY {keys}""")
    per_file = {
        "revenue_per_customer": ("arpc", lambda: rnd(cents("sum(demand)"), "sum(customers)", 2, num_scale=2)),
        "purchase_frequency": ("orders_per_customer", lambda: rnd("sum(orders)", "sum(customers)", 2)),
        "high_value_customer_pct": ("high_value_customer_pct", lambda: rnd("sum(aov_band_4)", "sum(customers)", 1, 100)),
    }
    trend_names = {"revenue_per_customer": "revenue_per_customer_trend", "purchase_frequency": "purchase_frequency_trend", "high_value_customer_pct": "high_value_customer_trend"}
    for name, (col, expr) in per_file.items():
        r[name] = _over_reports(f"SELECT category, {expr()} AS {col} FROM s WHERE segment IN {FILE} AND period_end = {CUR} GROUP BY category")
        r[trend_names[name]] = _over_reports(
            f"SELECT category, period_end, {expr()} AS {col} FROM s WHERE segment IN {FILE} GROUP BY category, period_end ORDER BY category, period_end"
        )
    bands = ", ".join(f"{rnd(f'sum(aov_band_{k})', 'sum(customers)', 1, 100)} AS pct_band_{k}" for k in range(1, 5))
    r["order_value_distribution"] = _over_reports(f"SELECT category, {bands} FROM s WHERE segment IN {FILE} AND period_end = {CUR} GROUP BY category")
    r["order_value_distribution_trend"] = _over_reports(
        f"SELECT category, period_end, {bands} FROM s WHERE segment IN {FILE} GROUP BY category, period_end ORDER BY category, period_end"
    )
    r["revenue_growth"] = _over_reports(f"""
        SELECT category, {rnd(cents('dc - dp'), cents('dp'), 1, 100)} AS revenue_growth
        FROM (SELECT category, sum(demand) FILTER (WHERE period_end = {CUR}) AS dc, sum(demand) FILTER (WHERE period_end = {PRIOR}) AS dp
              FROM s GROUP BY category)""")
    for name, period, keys in [("revenue_mix_by_tenure", CUR, "category"), ("revenue_mix_trend", None, "category, period_end")]:
        where = f"AND period_end = {period}" if period else ""
        r[name] = _over_reports(f"""
            SELECT {keys}, segment, CAST(round(d, 0) AS DOUBLE) AS revenue,
                   {rnd(cents('d'), cents('sum(d) OVER (PARTITION BY ' + keys + ')'), 1, 100)} AS revenue_pct
            FROM (SELECT {keys}, segment, sum(demand) AS d FROM s WHERE segment IN {MIX} {where} GROUP BY {keys}, segment)
            ORDER BY {keys}, revenue DESC, segment""")
    for name, period, keys in [("buyer_loyalty_progression", CUR, "category"), ("buyer_loyalty_trend", None, "category, period_end")]:
        where = f"WHERE period_end = {period}" if period else ""
        r[name] = _over_reports(f"""
            SELECT {keys}, m AS multi_buyers_year1, t AS total_buyers_year1, {rnd('m', 't', 1, 100)} AS multi_buyer_rate_pct
            FROM (SELECT {keys}, CAST(sum(multi_buyers) FILTER (WHERE segment = '0 - 12 Month') AS BIGINT) AS m,
                         CAST(sum(customers) FILTER (WHERE segment = '0 - 12 Month') AS BIGINT) AS t
                  FROM s {where} GROUP BY {keys}) ORDER BY {keys}""")
    return r


def _adhoc_sql() -> dict[str, str]:
    r = {}
    r["revenue_by_category"] = _over_reports(f"SELECT category, CAST(sum(demand) AS DECIMAL(28, 2)) AS revenue FROM s WHERE period_end = {CUR} GROUP BY category")
    r["pooled_retention"] = _over_reports(
        f"SELECT category, {rnd(f'sum({RETURNING})', 'sum(customers)', 1, 100)} AS retention_rate FROM s WHERE segment = '0 - 12 Month' GROUP BY category"
    )
    r["list_records"] = _over_reports(f"SELECT * FROM s WHERE period_end = {CUR} ORDER BY demand DESC, category, segment LIMIT 10")
    r["average_order_value"] = _over_reports(
        f"SELECT category, {rnd(cents('sum(demand)'), 'sum(orders)', 2, num_scale=2)} AS aov FROM s WHERE segment = '0 - 12 Month' AND period_end = {CUR} GROUP BY category"
    )
    r["customers_by_segment"] = _over_reports(f"SELECT segment, CAST(sum(customers) AS BIGINT) AS customers FROM s WHERE period_end = {CUR} GROUP BY segment")
    r["new_vs_retained_revenue"] = _over_reports(f"""
        SELECT category, CAST(n AS DECIMAL(18, 2)) AS new_revenue, CAST(a - n AS DECIMAL(18, 2)) AS retained_revenue,
               {rnd(cents('n'), cents('a'), 1, 100)} AS new_share_pct, {rnd(cents('a - n'), cents('a'), 1, 100)} AS retained_share_pct
        FROM (SELECT category, sum(demand) FILTER (WHERE segment = '0 - 12 Month') AS a,
                     sum(demand) FILTER (WHERE segment = 'Current Year Acquisition') AS n,
                     count(*) FILTER (WHERE segment = '0 - 12 Month') AS has_active
              FROM s WHERE period_end = {CUR} GROUP BY category) WHERE has_active > 0""")
    r["initial_purchase_behavior"] = _over_reports(f"""
        SELECT category, segment, {rnd(cents('sum(demand)'), 'sum(orders)', 2, num_scale=2)} AS aov,
               {rnd('sum(units)', 'sum(orders)', 2)} AS units_per_order, {rnd('sum(multi_buyers)', 'sum(customers)', 1, 100)} AS repeat_buyer_pct
        FROM s WHERE period_end = {CUR} AND segment IN ('Current Year Acquisition', '0-1 Month Acquisition', '0-3 Month Acquisition', '0-6 Month Acquisition')
        GROUP BY category, segment""")
    r["segment_performance"] = _over_reports(f"""
        SELECT segment, CAST(sum(customers) AS BIGINT) AS customers, CAST(sum(orders) AS BIGINT) AS orders,
               CAST(sum(demand) AS DECIMAL(28, 2)) AS demand, {rnd(cents('sum(demand)'), 'sum(orders)', 2, num_scale=2)} AS aov,
               {rnd(cents('sum(demand)'), 'sum(customers)', 2, num_scale=2)} AS arpc, {rnd('sum(multi_buyers)', 'sum(customers)', 1, 100)} AS multi_buyer_rate_pct
        FROM s WHERE period_end = {CUR} GROUP BY segment""")
    return r


def _order_sql() -> dict[str, str]:
    r = {}
    r["build_order_facts"] = ORDER_FACTS
    r["shared_order_facts"] = SHARED_ORDER_FACTS
    r["customer_rollup"] = _buyers() + (
        "SELECT category, period_end, customer_id, CAST(orders AS BIGINT) AS orders, CAST(first_purchase_orders AS BIGINT) AS first_purchase_orders, "
        "CAST(demand AS DECIMAL(18, 2)) AS demand, CAST(units AS BIGINT) AS units FROM b"
    )
    r["prior_activity"] = _buyers() + (
        "SELECT category, period_end, customer_id, CASE WHEN prev_age IS NULL THEN 'new' WHEN prev_age <= 23 THEN 'returning_13_24' "
        "WHEN prev_age <= 35 THEN 'returning_25_36' ELSE 'returning_37_plus' END AS status, CAST(prev_age AS INTEGER) AS months_since_previous FROM b"
    )
    r["buyer_frequency"] = _buyers() + (
        "SELECT category, period_end, count(*) FILTER (WHERE orders = 1) AS buyers_1, count(*) FILTER (WHERE orders = 2) AS buyers_2, "
        "count(*) FILTER (WHERE orders >= 3) AS buyers_3_plus FROM b GROUP BY ALL"
    )
    r["acquisition_retention_counts"] = _buyers() + (
        "SELECT category, period_end, count(*) FILTER (WHERE first_purchase_orders > 0) AS acquired, "
        "count(*) FILTER (WHERE prev_age BETWEEN 12 AND 23) AS retained_13_24, count(*) FILTER (WHERE prev_age BETWEEN 24 AND 35) AS retained_25_36, "
        "count(*) FILTER (WHERE prev_age >= 36) AS retained_37_plus FROM b GROUP BY ALL"
    )
    r["segment_totals"] = _buyers() + (
        "SELECT category, period_end, count(*) AS customers, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(demand) AS DECIMAL(18, 2)) AS demand, "
        "CAST(sum(units) AS BIGINT) AS units FROM b GROUP BY ALL"
    )
    r["aov_bands"] = _buyers() + (
        "SELECT category, period_end, count(*) FILTER (WHERE demand < 70 * orders) AS aov_0_70, "
        "count(*) FILTER (WHERE demand >= 70 * orders AND demand < 100 * orders) AS aov_70_100, "
        "count(*) FILTER (WHERE demand >= 100 * orders AND demand < 145 * orders) AS aov_100_145, "
        "count(*) FILTER (WHERE demand >= 145 * orders) AS aov_145_plus FROM b GROUP BY ALL"
    )
    r["rolling_periods"] = _with(order_facts=ORDER_FACTS, periods=OCTOBERS) + (
        "SELECT f.category, f.order_id, p.period_end, CAST(date_trunc('month', p.period_end) - INTERVAL 11 MONTH AS DATE) AS period_start, "
        "f.customer_id, f.order_date, CAST((year(p.period_end) * 12 + month(p.period_end)) - (year(f.order_date) * 12 + month(f.order_date)) AS INTEGER) AS age "
        "FROM order_facts AS f CROSS JOIN periods AS p WHERE f.order_date BETWEEN date_trunc('month', p.period_end) - INTERVAL 11 MONTH AND p.period_end"
    )
    subsets = {
        "recency_segments": "('0 - 1 Month', '0 - 3 Month', '4 - 6 Month', '7 - 9 Month', '10 - 12 Month')",
        "lapsed_segments": "('13+ Month', '13 - 36 Month', '37+ Month')",
        "inactive_segment": "('1 - 2 Year Inactive')",
        "acquisition_segments": "('Current Year Acquisition', '0-1 Month Acquisition', '0-3 Month Acquisition', '0-6 Month Acquisition')",
        "prior_year_segments": "('Prior Year New, 1x', 'Prior Year New, 2x+', 'Prior Year Non New, 1x', 'Prior Year Non New, 2x+')",
    }
    whole = _summary_from_orders(OCTOBERS, (51, 151, 251))
    r["refresh_segment_summary"] = whole
    for name, labels in subsets.items():
        r[name] = f"SELECT * FROM ({whole}) WHERE segment IN {labels}"
    r["monthly_segment_summary"] = _summary_from_orders(MONTH_ENDS, (51, 151, 251))
    r["customer_segments"] = _with(order_facts=ORDER_FACTS, periods=OCTOBERS) + (
        "SELECT category, period_end, customer_id, segment, CAST(last_age AS INTEGER) AS last_age, CAST(first_age AS INTEGER) AS first_age, "
        f"CAST(o AS BIGINT) AS measured_orders, CAST(d AS DECIMAL(18, 2)) AS measured_demand FROM (\n{SEGMENT_MEMBERS}\n)"
    )
    r["segment_transitions"] = _with(order_facts=ORDER_FACTS, periods=OCTOBERS).rstrip("\n") + """
        , h AS (
            SELECT category, customer_id, period_end, min(age) AS last_age, max(age) AS first_age FROM (
                SELECT f.category, f.customer_id, p.period_end,
                       (year(p.period_end) * 12 + month(p.period_end)) - (year(f.order_date) * 12 + month(f.order_date)) AS age
                FROM order_facts AS f CROSS JOIN periods AS p)
            WHERE age >= 0 GROUP BY ALL
        ),
        st AS (
            SELECT *, CASE WHEN last_age <= 11 AND first_age <= 11 THEN 'new' WHEN last_age <= 11 THEN 'returning'
                           WHEN last_age <= 23 THEN 'lapsed_13_24' WHEN last_age <= 35 THEN 'lapsed_25_36' ELSE 'lapsed_37_plus' END AS state
            FROM h
        )
        SELECT n.category, n.period_end, coalesce(b.state, 'prospect') AS from_state, n.state AS to_state, count(*) AS customers
        FROM st AS n LEFT JOIN st AS b
          ON b.category IS NOT DISTINCT FROM n.category AND b.customer_id IS NOT DISTINCT FROM n.customer_id
         AND b.period_end = CAST(last_day(n.period_end - INTERVAL 12 MONTH) AS DATE)
        WHERE n.period_end > DATE '2021-10-31'
        GROUP BY ALL""".replace("\n        , h AS", ", h AS")
    r["shared_segment_summary"] = _summary_from_orders(JULYS, (40000, 70000, 95000), SHARED_ORDER_FACTS)
    active = "SELECT category, {rate} AS retention_rate FROM ({summary}) WHERE segment = '0 - 12 Month' AND period_end = {end}"
    rate = rnd(RETURNING, "customers", 1, 100)
    r["returning_buyer_share"] = active.format(rate=rate, summary=whole, end=CUR)
    r["shared_returning_buyer_share"] = active.format(rate=rate, summary=r["shared_segment_summary"], end="DATE '2001-07-31'")
    r["monthly_revenue_growth"] = _with(order_facts=ORDER_FACTS) + f"""
        SELECT category, month, demand,
               CASE WHEN prev_month = month - INTERVAL 1 MONTH THEN {rnd(cents('demand - prev_demand'), cents('prev_demand'), 1, 100)} END AS growth_pct
        FROM (SELECT category, month, demand, lag(month) OVER w AS prev_month, lag(demand) OVER w AS prev_demand
              FROM (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(demand) AS DECIMAL(28, 2)) AS demand
                    FROM order_facts GROUP BY ALL)
              WINDOW w AS (PARTITION BY category ORDER BY month))"""
    r["init_flag_audit"] = """
        WITH cur AS (
            SELECT order_id, order_ts, init_purch, rtrim(cust_no) AS customer_id FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS k FROM order_headers) WHERE k = 1 AND rtrim(cust_no) <> ''
        )
        SELECT flag_class, derived_first, count(*) AS orders FROM (
            SELECT CASE upper(trim(init_purch)) WHEN 'Y' THEN 'Y' WHEN 'N' THEN 'N' ELSE 'other' END AS flag_class,
                   row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) = 1 AS derived_first
            FROM cur) GROUP BY ALL"""
    r["order_data_audit"] = """
        SELECT 'repeated_line_copy' AS issue, CAST(count(*) - count(DISTINCT line_id) AS BIGINT) AS affected FROM order_lines
        UNION ALL SELECT 'orphan_line', count(DISTINCT line_id) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_headers)
        UNION ALL SELECT 'unknown_sku', count(DISTINCT line_id) FROM order_lines WHERE sku NOT IN (SELECT sku FROM product_catalog)
        UNION ALL SELECT 'uncategorised_sku', count(DISTINCT line_id) FROM order_lines WHERE sku IN (SELECT sku FROM product_catalog WHERE category IS NULL)
        UNION ALL SELECT 'guest_order', count(*) FROM (
            SELECT cust_no, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS k FROM order_headers) WHERE k = 1 AND coalesce(rtrim(cust_no), '') = ''
        UNION ALL SELECT 'revised_order', count(*) FROM (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(*) > 1)
        UNION ALL SELECT 'order_without_lines', count(DISTINCT order_id) FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM order_lines)"""
    return r


def _report_sql(metrics: dict[str, str]) -> dict[str, str]:
    r = {}
    act = f"segment = '0 - 12 Month' AND period_end = {CUR}"
    r["retention_comparison"] = _over_reports(f"""
        , per AS (SELECT category, sum({RETURNING}) AS n, sum(customers) AS c FROM s WHERE {act} GROUP BY category),
        tot AS (SELECT sum(n) AS tn, sum(c) AS tc FROM per)
        SELECT category, {rnd('n', 'c', 1, 100)} AS retention_rate, {rnd('tn', 'tc', 1, 100)} AS overall_rate,
               {rnd('n * tc - tn * c', 'c * tc', 1, 100)} AS gap_points,
               CAST(CASE WHEN n IS NULL OR c IS NULL OR c = 0 THEN NULL
                    ELSE 1 + (SELECT count(*) FROM per AS o WHERE o.c > 0 AND o.n IS NOT NULL AND o.n * per.c > per.n * o.c) END AS INTEGER) AS retention_rank
        FROM per, tot""").replace("\n\n        , per", ", per").replace("\n        , per", ", per")
    r["top_multi_buyer_categories"] = _over_reports(f"""
        , loyal AS (SELECT category, sum(multi_buyers) FILTER (WHERE segment = '0 - 12 Month') AS m,
                          sum(customers) FILTER (WHERE segment = '0 - 12 Month') AS t
                   FROM s WHERE period_end = {CUR} GROUP BY category)
        SELECT category, CAST(position AS INTEGER) AS position, {rnd('m', 't', 1, 100)} AS multi_buyer_rate_pct FROM (
            SELECT *, row_number() OVER (ORDER BY CAST(m AS HUGEINT) * 1000000000000000000 // t DESC, category) AS position
            FROM loyal WHERE t > 0 AND m IS NOT NULL)
        WHERE position <= 3""")
    r["retention_up_revenue_down"] = _over_reports(f"""
        , act AS (SELECT category, period_end, demand, {RETURNING} AS r, customers AS c FROM s WHERE segment = '0 - 12 Month')
        SELECT a.category, a.period_end, {rnd('a.r', 'a.c', 1, 100)} AS retention_rate, {rnd('b.r', 'b.c', 1, 100)} AS prior_retention_rate,
               a.demand, b.demand AS prior_demand
        FROM act AS a JOIN act AS b ON a.category = b.category AND b.period_end = CAST(last_day(a.period_end - INTERVAL 12 MONTH) AS DATE)
        WHERE a.c > 0 AND b.c > 0 AND a.r * b.c > b.r * a.c AND a.demand < b.demand""")
    r["customer_lifetime_value"] = _over_reports(f"""
        , now AS (SELECT category, sum(demand) AS d, sum(customers) AS c, sum(retained_13_24) AS r FROM s WHERE {act} GROUP BY category),
        bef AS (SELECT category, sum(customers) AS p FROM s WHERE segment = '0 - 12 Month' AND period_end = {PRIOR} GROUP BY category)
        SELECT category, {rnd(cents('d'), 'c', 2, num_scale=2)} AS arpc_active, {rnd('r', 'p', 1, 100)} AS repeat_rate_pct,
               CASE WHEN r < p THEN {rnd(cents('d') + ' * p', 'c * (p - r)', 2, num_scale=2)} END AS clv
        FROM now LEFT JOIN bef USING (category)""")
    r["headline_kpis"] = f"""
        SELECT
          (SELECT {rnd('sum(CAST(round(retention_rate * 10) AS HUGEINT))', 'count(retention_rate)', 1, num_scale=1)} FROM ({metrics['customer_retention']})) AS avg_retention_rate,
          (SELECT {rnd('sum(CAST(round(revenue_growth * 10) AS HUGEINT))', 'count(revenue_growth)', 1, num_scale=1)} FROM ({metrics['revenue_growth']})) AS avg_revenue_growth,
          (SELECT {rnd('sum(CAST(round(arpc * 100) AS HUGEINT))', 'count(arpc)', 2, num_scale=2)} FROM ({metrics['revenue_per_customer']})) AS avg_arpc"""
    prior4 = "('Prior Year New, 1x', 'Prior Year New, 2x+', 'Prior Year Non New, 1x', 'Prior Year Non New, 2x+')"
    r["summary_identity_audit"] = _over_reports(f"""
        , per AS (
            SELECT category, period_end,
                   count(*) FILTER (WHERE segment = '0 - 12 Month') AS has_a, count(*) FILTER (WHERE segment = 'Current Year Acquisition') AS has_n,
                   count(*) FILTER (WHERE segment IN {prior4}) AS n_prior,
                   sum(acquired) FILTER (WHERE segment = '0 - 12 Month') AS acq, sum(customers) FILTER (WHERE segment = '0 - 12 Month') AS cust,
                   sum(customers) FILTER (WHERE segment = 'Current Year Acquisition') AS new, sum(customers) FILTER (WHERE segment IN {prior4}) AS prior
            FROM s GROUP BY category, period_end
        ),
        checks AS (
            SELECT category, period_end, segment, 'buyers' AS identity, single_buyers + multi_buyers AS actual, customers AS expected FROM s
            UNION ALL SELECT category, period_end, segment, 'bands', aov_band_1 + aov_band_2 + aov_band_3 + aov_band_4, customers FROM s
            UNION ALL SELECT category, period_end, segment, 'origins', acquired + {RETURNING}, customers FROM s
                      WHERE segment = '0 - 12 Month' AND retained_13_24 IS NOT NULL AND retained_25_36 IS NOT NULL AND retained_37_plus IS NOT NULL
            UNION ALL SELECT category, period_end, '0 - 12 Month', 'new_in_active', acq, new FROM per WHERE has_a > 0 AND has_n > 0
            UNION ALL SELECT category, period_end, '0 - 12 Month', 'partition', new + prior, cust FROM per WHERE has_a > 0 AND has_n > 0 AND n_prior = 4
        )
        SELECT category, period_end, segment, identity, CAST(actual AS BIGINT) AS actual, CAST(expected AS BIGINT) AS expected
        FROM checks WHERE actual IS DISTINCT FROM expected""")
    r["report_load_log"] = f"""
        WITH rows AS ({REPORT_ROWS}),
        pick AS (SELECT file_name FROM (
            SELECT file_name, row_number() OVER (PARTITION BY category, segment, period_end ORDER BY delivered_at DESC, file_name DESC, line_number DESC) AS k
            FROM rows WHERE reason IS NULL) WHERE k = 1),
        per AS (SELECT file_name, count(*) AS data_rows, count(*) FILTER (WHERE reason IS NULL) AS valid_rows FROM rows GROUP BY file_name),
        cur AS (SELECT file_name, count(*) AS current_rows FROM pick GROUP BY file_name)
        SELECT f.file_name, f.delivered_at, CAST(coalesce(data_rows, 0) AS INTEGER) AS data_rows, CAST(coalesce(valid_rows, 0) AS INTEGER) AS valid_rows,
               CAST(coalesce(data_rows, 0) - coalesce(valid_rows, 0) AS INTEGER) AS rejected_rows, CAST(coalesce(current_rows, 0) AS INTEGER) AS current_rows
        FROM report_files AS f LEFT JOIN per USING (file_name) LEFT JOIN cur USING (file_name)"""
    snap = {name: metrics[name] for name in ("new_customer_growth", "customer_retention", "revenue_per_customer", "revenue_growth",
                                             "purchase_frequency", "high_value_customer_pct", "buyer_loyalty_progression")}
    joins = " ".join(f"LEFT JOIN ({sql}) AS m{i} USING (category)" for i, sql in enumerate(snap.values()))
    r["category_scorecard"] = _over_reports(f"""
        , base AS (SELECT category,
                          CAST(sum(demand) FILTER (WHERE segment = '0 - 12 Month' AND period_end = {CUR}) AS DECIMAL(28, 2)) AS active_demand_cur,
                          CAST(sum(demand) FILTER (WHERE segment = '0 - 12 Month' AND period_end = {PRIOR}) AS DECIMAL(28, 2)) AS active_demand_prior
                   FROM s WHERE period_end IN ({CUR}, {PRIOR}) GROUP BY category)
        SELECT category, active_demand_cur, active_demand_prior, current_acquired, prior_acquired, yoy_growth, retention_rate, arpc,
               revenue_growth, orders_per_customer, high_value_customer_pct, multi_buyer_rate_pct
        FROM base {joins}""")
    return r


# Numeric output columns of each metric, in order; the long table has one row per value.
MEASURES = {
    "new_customer_growth": ("current_acquired", "prior_acquired", "yoy_growth"),
    "customer_retention": ("retention_rate",),
    "revenue_per_customer": ("arpc",),
    "revenue_growth": ("revenue_growth",),
    "purchase_frequency": ("orders_per_customer",),
    "high_value_customer_pct": ("high_value_customer_pct",),
    "revenue_mix_by_tenure": ("revenue", "revenue_pct"),
    "buyer_loyalty_progression": ("multi_buyers_year1", "total_buyers_year1", "multi_buyer_rate_pct"),
    "order_value_distribution": ("pct_band_1", "pct_band_2", "pct_band_3", "pct_band_4"),
    "retention_rate_trend": ("retention_rate",),
    "order_value_distribution_trend": ("pct_band_1", "pct_band_2", "pct_band_3", "pct_band_4"),
    "revenue_per_customer_trend": ("arpc",),
    "purchase_frequency_trend": ("orders_per_customer",),
    "buyer_loyalty_trend": ("multi_buyers_year1", "total_buyers_year1", "multi_buyer_rate_pct"),
    "revenue_mix_trend": ("revenue", "revenue_pct"),
    "high_value_customer_trend": ("high_value_customer_pct",),
}


def _long_metrics(summary: str) -> str:
    """All sixteen metrics over ``summary`` as one long table."""
    _SUMMARY_SOURCE[0] = summary
    try:
        metrics = _metric_sql()
    finally:
        _SUMMARY_SOURCE[0] = REPORT_SUMMARY
    parts = []
    for name, cols in MEASURES.items():
        trend = name.endswith("_trend")
        period = "period_end" if trend else CUR
        segment = "segment" if name in ("revenue_mix_by_tenure", "revenue_mix_trend") else "CAST(NULL AS VARCHAR)"
        casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
        parts.append(
            f"SELECT '{name}' AS metric, '{'trend' if trend else 'snapshot'}' AS kind, category, period_end, segment, measure, value FROM ("
            f"SELECT category, CAST({period} AS DATE) AS period_end, {segment} AS segment, {casts} FROM ({metrics[name]})) "
            f"UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(cols)}))"
        )
    return "\nUNION ALL\n".join(parts)


COUNT_MEASURES = "('current_acquired', 'prior_acquired', 'multi_buyers_year1', 'total_buyers_year1')"


def _formatted(long: str) -> str:
    m = "lower(measure)"
    return f"""
        SELECT metric, category, period_end, segment, measure,
               CASE WHEN value IS NULL THEN NULL
                    WHEN {m} LIKE '%pct%' OR {m} LIKE '%rate%' OR {m} LIKE '%growth%' THEN format('{{:.1f}}%', round(CAST(value AS DECIMAL(38, 10)), 1))
                    WHEN {m} LIKE '%revenue%' OR {m} LIKE '%demand%' THEN '$' || format('{{:,.2f}}', round(CAST(value AS DECIMAL(38, 10)), 2))
                    WHEN {m} IN {COUNT_MEASURES} THEN CAST(CAST(round(value) AS BIGINT) AS VARCHAR)
                    ELSE format('{{:,.2f}}', round(CAST(value AS DECIMAL(38, 10)), 2)) END AS text
        FROM ({long})"""


def _of_facts(relative: str) -> str:
    """A query over ``order_facts``, with those put in."""
    return f"WITH order_facts AS ({ORDER_FACTS})\nSELECT * FROM ({_sql(relative)})"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    r = {}
    r.update(_order_sql())
    r.update(_metric_sql())
    r.update(_adhoc_sql())
    r.update(_report_sql(r))
    r["active_buyer_summary"] = _buyers() + (
        "SELECT category, '0 - 12 Month' AS segment, CAST(date_trunc('month', period_end) - INTERVAL 11 MONTH AS DATE) AS period_start, period_end, "
        "count(*) AS customers, count(*) FILTER (WHERE orders = 1) AS buyers_1, count(*) FILTER (WHERE orders = 2) AS buyers_2, "
        "count(*) FILTER (WHERE orders >= 3) AS buyers_3_plus, count(*) FILTER (WHERE first_purchase_orders > 0) AS acquired, "
        "count(*) FILTER (WHERE prev_age BETWEEN 12 AND 23) AS retained_13_24, count(*) FILTER (WHERE prev_age BETWEEN 24 AND 35) AS retained_25_36, "
        "count(*) FILTER (WHERE prev_age >= 36) AS retained_37_plus, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(demand) AS DECIMAL(18, 2)) AS demand, "
        "CAST(sum(units) AS BIGINT) AS units, count(*) FILTER (WHERE demand < 70 * orders) AS aov_0_70, "
        "count(*) FILTER (WHERE demand >= 70 * orders AND demand < 100 * orders) AS aov_70_100, "
        "count(*) FILTER (WHERE demand >= 100 * orders AND demand < 145 * orders) AS aov_100_145, "
        "count(*) FILTER (WHERE demand >= 145 * orders) AS aov_145_plus FROM b GROUP BY category, period_end"
    )
    monthly = _summary_from_orders(MONTH_ENDS, (51, 151, 251))
    r["reconcile_reports_with_orders"] = _with(rep=REPORT_SUMMARY, blt=monthly) + (
        "SELECT coalesce(r.category, b.category) AS category, coalesce(r.segment, b.segment) AS segment, coalesce(r.period_end, b.period_end) AS period_end, "
        "r.customers AS reported_customers, b.customers AS built_customers, r.demand AS reported_demand, b.demand AS built_demand, "
        "b.customers - r.customers AS customers_diff, CAST(b.demand - r.demand AS DECIMAL(19, 2)) AS demand_diff, "
        "CASE WHEN r.category IS NOT NULL AND b.category IS NOT NULL THEN 'both' WHEN r.category IS NOT NULL THEN 'report_only' ELSE 'orders_only' END AS presence "
        "FROM rep AS r FULL OUTER JOIN blt AS b ON r.category = b.category AND r.segment = b.segment AND r.period_end = b.period_end"
    )
    r["load_segment_reports"] = REPORT_SUMMARY
    r["summary_version_history"] = REPORT_VERSIONS
    r["acquisition_source_value"] = _with(order_facts=ORDER_FACTS) + ACQUISITION_SOURCES
    r["score_customer_file"] = _of_facts("operators/customer_file_scores.sql")
    r["time_to_second_order"] = _of_facts("operators/second_orders.sql")
    r["expected_late_demand"] = _sql("operators/late_demand.sql")
    r["product_price_periods"] = _sql("operators/price_periods.sql")
    r["stream_report_files"] = REPORT_SUMMARY
    r["csv_summary_roundtrip"] = REPORT_SUMMARY
    whole = r["refresh_segment_summary"]
    r["restate_late_orders"] = whole
    r["stream_order_facts"] = ORDER_FACTS
    r["stream_monthly_revenue"] = _with(order_facts=ORDER_FACTS) + (
        "SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(demand) AS DECIMAL(28, 2)) AS demand, "
        "count(*) AS orders FROM order_facts GROUP BY ALL"
    )
    r["current_order_headers"] = """
        SELECT order_id, cust_no, order_ts, channel, init_purch, promo_code, gift_message, updated_at, versions FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS k,
                   count(DISTINCT updated_at) OVER (PARTITION BY order_id) AS versions
            FROM order_headers) WHERE k = 1"""
    r["publish_metric_tables"] = _long_metrics(REPORT_SUMMARY)
    r["publish_order_metrics"] = _long_metrics(whole)
    r["format_metrics"] = _formatted(r["publish_metric_tables"])
    dims = ("category", "segment", "period_start", "period_end")
    types = ["string", "string", "date", "date"] + ["bigint"] * 8 + ["decimal(18,2)"] + ["bigint"] * 5
    names = [c.strip() for c in SUMMARY_COLUMNS.split(",")]
    rows = []
    for i, (c, t) in enumerate(zip(names, types), start=1):
        values = (
            f"(SELECT list_sort(list(DISTINCT CAST({c} AS VARCHAR))) FROM s WHERE {c} IS NOT NULL)" if c in dims else "CAST(NULL AS VARCHAR[])"
        )
        rows.append(f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, {values} AS values")
    r["profile_segment_summary"] = _with(s=REPORT_SUMMARY) + "\nUNION ALL\n".join(rows)
    r["quarantined_report_rows"] = f"SELECT file_name, line_number, raw, reason FROM ({REPORT_ROWS}) WHERE reason IS NOT NULL"
    return r
