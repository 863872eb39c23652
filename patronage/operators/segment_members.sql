-- Segment memberships, one SELECT per segment, with each member's measured facts re-read from
-- the facts up to the segment's horizon. Reads relations order_facts and periods(period_end).
WITH aged AS (
    SELECT f.category, f.customer_id, f.demand, f.units, p.period_end,
           (year(p.period_end) * 12 + month(p.period_end)) - (year(f.order_date) * 12 + month(f.order_date)) AS age
    FROM order_facts AS f CROSS JOIN periods AS p
),
history AS (
    SELECT category, customer_id, period_end,
           min(age) AS last_age, max(age) AS first_age,
           count(*) FILTER (WHERE age <= 11) AS n,
           min(age) FILTER (WHERE age >= 12) AS prev_age
    FROM aged WHERE age >= 0
    GROUP BY ALL
),
members AS (
    SELECT *, '0 - 12 Month' AS segment, 11 AS horizon, first_age <= 11 AS acq FROM history WHERE last_age <= 11
    UNION ALL SELECT *, '13+ Month', 100000, true FROM history WHERE last_age >= 12
    UNION ALL SELECT *, '0 - 1 Month', 0, first_age <= 11 FROM history WHERE last_age = 0
    UNION ALL SELECT *, '0 - 3 Month', 2, first_age <= 11 FROM history WHERE last_age <= 2
    UNION ALL SELECT *, '4 - 6 Month', 5, first_age <= 11 FROM history WHERE last_age BETWEEN 3 AND 5
    UNION ALL SELECT *, '7 - 9 Month', 8, first_age <= 11 FROM history WHERE last_age BETWEEN 6 AND 8
    UNION ALL SELECT *, '10 - 12 Month', 11, first_age <= 11 FROM history WHERE last_age BETWEEN 9 AND 11
    UNION ALL SELECT *, '37+ Month', 100000, true FROM history WHERE last_age >= 36
    UNION ALL SELECT *, '1 - 2 Year Inactive', 23, false FROM history WHERE last_age BETWEEN 12 AND 23
    UNION ALL SELECT *, 'Current Year Acquisition', 11, true FROM history WHERE first_age <= 11
    UNION ALL SELECT *, '0-1 Month Acquisition', 0, true FROM history WHERE first_age = 0
    UNION ALL SELECT *, '0-3 Month Acquisition', 2, true FROM history WHERE first_age <= 2
    UNION ALL SELECT *, '0-6 Month Acquisition', 5, true FROM history WHERE first_age <= 5
    UNION ALL SELECT *, '13 - 36 Month', 35, true FROM history WHERE last_age BETWEEN 12 AND 35
    UNION ALL SELECT *, 'Prior Year New, 1x', 11, false FROM history WHERE first_age BETWEEN 12 AND 23 AND n = 1
    UNION ALL SELECT *, 'Prior Year New, 2x+', 11, false FROM history WHERE first_age BETWEEN 12 AND 23 AND n >= 2
    UNION ALL SELECT *, 'Prior Year Non New, 1x', 11, false FROM history WHERE first_age >= 24 AND n = 1
    UNION ALL SELECT *, 'Prior Year Non New, 2x+', 11, false FROM history WHERE first_age >= 24 AND n >= 2
)
SELECT m.category, m.segment, m.period_end, m.customer_id, m.last_age, m.first_age, m.acq, m.prev_age,
       count(*) AS o, sum(a.demand) AS d, sum(a.units) AS u
FROM members AS m
JOIN aged AS a ON a.category IS NOT DISTINCT FROM m.category AND a.customer_id IS NOT DISTINCT FROM m.customer_id
               AND a.period_end = m.period_end AND a.age BETWEEN 0 AND m.horizon
GROUP BY ALL
