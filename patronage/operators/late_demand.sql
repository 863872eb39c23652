-- Demand still to arrive from late lines, estimated at the end of October 2024.
WITH kept AS (
    SELECT c.category, 12 * year(h.order_ts) + month(h.order_ts) AS m, 12 * year(l.loaded_at) + month(l.loaded_at) AS loaded, l.demand
    FROM (SELECT DISTINCT line_id, order_id, sku, units, demand, loaded_at FROM order_lines) AS l
    JOIN (SELECT order_id, arg_max(cust_no, updated_at) AS cust_no, arg_max(order_ts, updated_at) AS order_ts
          FROM (SELECT order_id, coalesce(cust_no, '') AS cust_no, order_ts, updated_at FROM order_headers) GROUP BY order_id) AS h ON h.order_id = l.order_id AND rtrim(h.cust_no) <> ''
    JOIN product_catalog AS c ON c.sku = l.sku AND c.category IS NOT NULL
),
cells AS (
    SELECT category, 12 * 2024 + 10 - m AS age, greatest(loaded - m, 0) AS delay, sum(demand) AS demand FROM kept
    WHERE greatest(loaded, m) <= 12 * 2024 + 10 GROUP BY ALL
),
growth AS (
    SELECT category, k, coalesce(CAST(sum(demand) FILTER (WHERE delay <= k + 1) AS DOUBLE) / nullif(CAST(sum(demand) FILTER (WHERE delay <= k) AS DOUBLE), 0), 1) AS g
    FROM cells JOIN (SELECT unnest(range(400)) AS k) ON age >= k + 1 GROUP BY ALL
),
known AS (SELECT category, age, CAST(sum(demand) AS DECIMAL(28, 2)) AS known_demand FROM cells GROUP BY ALL)
SELECT n.category, CAST(make_date(2024, 10, 1) - to_months(CAST(n.age AS INTEGER)) AS DATE) AS month, n.known_demand,
       round(CAST(n.known_demand AS DOUBLE) * (coalesce(product(g.g), 1) - 1), 2) AS late_demand
FROM known AS n LEFT JOIN growth AS g ON g.category = n.category AND g.k >= n.age
GROUP BY n.category, n.age, n.known_demand
