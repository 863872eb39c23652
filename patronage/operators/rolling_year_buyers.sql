-- Per (category, period end, customer) of the rolling year's buyers: their facts aged 0-11 and
-- the least age of their earlier facts. Reads a relation order_facts and a relation periods(period_end).
SELECT f.category, p.period_end, f.customer_id,
       count(*) FILTER (WHERE a.age <= 11) AS orders,
       count(*) FILTER (WHERE a.age <= 11 AND f.is_first) AS first_purchase_orders,
       sum(f.demand) FILTER (WHERE a.age <= 11) AS demand,
       sum(f.units) FILTER (WHERE a.age <= 11) AS units,
       min(a.age) FILTER (WHERE a.age >= 12) AS prev_age
FROM order_facts AS f
CROSS JOIN periods AS p
CROSS JOIN LATERAL (
    SELECT (year(p.period_end) * 12 + month(p.period_end)) - (year(f.order_date) * 12 + month(f.order_date)) AS age
) AS a
WHERE a.age >= 0
GROUP BY f.category, p.period_end, f.customer_id
HAVING count(*) FILTER (WHERE a.age <= 11) > 0
