-- Order facts from the raw order tables: one row per (category, order), as build_order_facts.
SELECT category, order_id, customer_id, order_date, demand, units, lines,
       row_number() OVER (PARTITION BY category, customer_id ORDER BY order_date, order_id) = 1 AS is_first
FROM (
    SELECT c.category, l.order_id, h.customer_id, h.order_date,
           CAST(sum(l.demand) AS DECIMAL(18, 2)) AS demand,
           CAST(sum(l.units) AS BIGINT) AS units,
           count(*) AS lines
    FROM (SELECT DISTINCT line_id, order_id, sku, units, demand FROM order_lines) AS l
    JOIN (
        SELECT order_id, rtrim(cust_no) AS customer_id, CAST(order_ts AS DATE) AS order_date
        FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS version_rank
            FROM order_headers
        )
        WHERE version_rank = 1 AND rtrim(cust_no) <> ''
    ) AS h ON h.order_id = l.order_id
    JOIN (SELECT sku, category FROM product_catalog WHERE category IS NOT NULL) AS c ON c.sku = l.sku
    GROUP BY c.category, l.order_id, h.customer_id, h.order_date
)
