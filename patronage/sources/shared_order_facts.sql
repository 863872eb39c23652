-- Order facts over the star-schema tables: one row per (part type, order), as shared_order_facts.
SELECT category, order_id, customer_id, order_date, demand, units, lines,
       row_number() OVER (PARTITION BY category, customer_id ORDER BY order_date, order_id) = 1 AS is_first
FROM (
    SELECT p.p_type AS category, o.o_orderkey AS order_id, o.o_custkey AS customer_id,
           CAST(o.o_orderdate AS DATE) AS order_date,
           CAST(sum(round(CAST(l.l_extendedprice AS DECIMAL(20, 6)), 2)) AS DECIMAL(18, 2)) AS demand,
           CAST(sum(l.l_quantity) AS BIGINT) AS units,
           count(*) AS lines
    FROM lineitem AS l
    JOIN orders AS o ON o.o_orderkey = l.l_orderkey
    JOIN part AS p ON p.p_partkey = l.l_partkey
    GROUP BY ALL
)
