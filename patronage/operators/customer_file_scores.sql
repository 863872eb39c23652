-- Recency, frequency and value scores of all customers, from order_facts.
WITH customers AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders, CAST(sum(demand) AS DECIMAL(28, 2)) AS demand
    FROM order_facts WHERE order_date <= DATE '2024-10-31' GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY demand) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM customers
