-- Waiting times for the second order, customers without one included, from order_facts.
WITH ranked AS (
    SELECT category, customer_id, order_date, row_number() OVER (PARTITION BY category, customer_id ORDER BY order_date, order_id) AS k FROM order_facts
),
waits AS (
    SELECT f.category, s.order_date IS NOT NULL AS ended, coalesce(s.order_date, (SELECT max(order_date) FROM order_facts)) - f.order_date AS days
    FROM (SELECT * FROM ranked WHERE k = 1) AS f LEFT JOIN (SELECT * FROM ranked WHERE k = 2) AS s ON f.category = s.category AND f.customer_id = s.customer_id
),
steps AS (
    SELECT d.category, d.days, count(*) AS at_risk, count(*) FILTER (WHERE w.ended AND w.days = d.days) AS second_orders
    FROM (SELECT DISTINCT category, days FROM waits WHERE ended) AS d JOIN waits AS w ON w.category = d.category AND w.days >= d.days GROUP BY ALL
)
SELECT category, CAST(days AS INTEGER) AS days, at_risk, second_orders,
       product(1 - second_orders / at_risk) OVER (PARTITION BY category ORDER BY days) AS waiting_share
FROM steps
