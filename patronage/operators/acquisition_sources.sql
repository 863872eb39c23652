-- New customers by channel and promotion of their first order; reads the order_facts rows.
SELECT period_end, channel, promo_code, count(*) AS new_customers,
       CAST(sum(first_order_demand) AS DECIMAL(28, 2)) AS first_order_demand,
       CAST(sum(year_demand) AS DECIMAL(28, 2)) AS year_demand,
       count(*) FILTER (WHERE year_orders > 1) AS repeat_customers,
       CAST((2000 * count(*) FILTER (WHERE year_orders > 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS repeat_pct
FROM (
    SELECT p.period_end, nullif(lower(trim(h.channel)), '') AS channel,
           CASE WHEN trim(h.promo_code) <> '' THEN h.promo_code END AS promo_code,
           (SELECT sum(f.demand) FROM order_facts AS f WHERE f.order_id = c.order_id) AS first_order_demand,
           y.year_demand, y.year_orders
    FROM (
        SELECT DISTINCT ON (customer_id) customer_id, order_id, order_date
        FROM order_facts WHERE order_date IS NOT NULL ORDER BY customer_id, order_date, order_id
    ) AS c
    JOIN (VALUES (DATE '2021-10-31'), (DATE '2022-10-31'), (DATE '2023-10-31')) AS p(period_end)
      ON c.order_date <= p.period_end AND c.order_date > p.period_end - INTERVAL 1 YEAR
    JOIN (SELECT DISTINCT ON (order_id) order_id, channel, promo_code FROM order_headers ORDER BY order_id, updated_at DESC) AS h
      ON h.order_id = c.order_id
    JOIN (
        SELECT a.customer_id, sum(a.demand) AS year_demand, count(DISTINCT a.order_id) AS year_orders
        FROM order_facts AS a
        JOIN (SELECT customer_id, min(order_date) AS first_date FROM order_facts GROUP BY customer_id) AS d
          ON d.customer_id = a.customer_id AND a.order_date BETWEEN d.first_date AND d.first_date + 365
        GROUP BY a.customer_id
    ) AS y ON y.customer_id = c.customer_id
)
GROUP BY period_end, channel, promo_code
