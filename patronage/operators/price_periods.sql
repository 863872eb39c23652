-- Longest runs of sale days with one price, per product.
WITH sold AS (
    SELECT l.sku, CAST(h.order_ts AS DATE) AS day, l.unit_price, count(*) AS n
    FROM (SELECT DISTINCT line_id, order_id, sku, unit_price FROM order_lines WHERE unit_price > 0) AS l
    JOIN (SELECT order_id, arg_max(order_ts, updated_at) AS order_ts FROM order_headers GROUP BY order_id) AS h ON h.order_id = l.order_id
    GROUP BY ALL
),
days AS (SELECT sku, day, unit_price FROM sold QUALIFY row_number() OVER (PARTITION BY sku, day ORDER BY n DESC, unit_price DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY day) - row_number() OVER (PARTITION BY sku, unit_price ORDER BY day) AS run FROM days
)
SELECT sku, min(day) AS first_day, max(day) AS last_day, unit_price, count(*) AS sale_days FROM runs GROUP BY sku, unit_price, run
