-- Rows left after each rule, cumulatively.
WITH f AS (/*@rule_flags*/)
SELECT 0 AS position, 'input' AS stage, count(*) AS rows FROM f
UNION ALL SELECT 1, 'inside', count(*) FILTER (WHERE r1) FROM f
UNION ALL SELECT 2, 'has_passengers', count(*) FILTER (WHERE r1 AND r2) FROM f
UNION ALL SELECT 3, 'min_distance', count(*) FILTER (WHERE r1 AND r2 AND r3) FROM f
UNION ALL SELECT 4, 'max_distance', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) FROM f
UNION ALL SELECT 5, 'positive_amount', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) FROM f
UNION ALL SELECT 6, 'time_order', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6) FROM f
UNION ALL SELECT 7, 'max_duration', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7) FROM f
