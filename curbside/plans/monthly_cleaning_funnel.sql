-- The cleaning funnel per pickup month.
WITH f AS (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM (/*@rule_flags*/) r)
SELECT month, 0 AS position, 'input' AS stage, count(*) AS rows FROM f GROUP BY month
UNION ALL SELECT month, 1, 'inside', count(*) FILTER (WHERE r1) FROM f GROUP BY month
UNION ALL SELECT month, 2, 'has_passengers', count(*) FILTER (WHERE r1 AND r2) FROM f GROUP BY month
UNION ALL SELECT month, 3, 'min_distance', count(*) FILTER (WHERE r1 AND r2 AND r3) FROM f GROUP BY month
UNION ALL SELECT month, 4, 'max_distance', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) FROM f GROUP BY month
UNION ALL SELECT month, 5, 'positive_amount', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) FROM f GROUP BY month
UNION ALL SELECT month, 6, 'time_order', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6) FROM f GROUP BY month
UNION ALL SELECT month, 7, 'max_duration', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7) FROM f
    GROUP BY month
