-- The rolling-year segment summary from segment memberships. Reads relations measured (see
-- segment_members.sql) and edges(e1, e2, e3).
SELECT category, segment,
       CAST(date_trunc('month', period_end) - INTERVAL 11 MONTH AS DATE) AS period_start,
       period_end,
       count(*) AS customers,
       count(*) FILTER (WHERE o = 1) AS single_buyers,
       count(*) FILTER (WHERE o >= 2) AS multi_buyers,
       count(*) FILTER (WHERE acq) AS acquired,
       CASE WHEN segment = '0 - 12 Month' THEN count(*) FILTER (WHERE prev_age BETWEEN 12 AND 23) END AS retained_13_24,
       CASE WHEN segment = '0 - 12 Month' THEN count(*) FILTER (WHERE prev_age BETWEEN 24 AND 35) END AS retained_25_36,
       CASE WHEN segment = '0 - 12 Month' THEN count(*) FILTER (WHERE prev_age >= 36) END AS retained_37_plus,
       CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(d) AS DECIMAL(18, 2)) AS demand,
       CAST(sum(u) AS BIGINT) AS units,
       count(*) FILTER (WHERE d < (SELECT e1 FROM edges) * o) AS aov_band_1,
       count(*) FILTER (WHERE d >= (SELECT e1 FROM edges) * o AND d < (SELECT e2 FROM edges) * o) AS aov_band_2,
       count(*) FILTER (WHERE d >= (SELECT e2 FROM edges) * o AND d < (SELECT e3 FROM edges) * o) AS aov_band_3,
       count(*) FILTER (WHERE d >= (SELECT e3 FROM edges) * o) AS aov_band_4
FROM measured
GROUP BY category, segment, period_end
