-- Rows failing each rule on its own, and their share of all rows.
WITH f AS (/*@rule_flags*/), c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT r1) AS f1, count(*) FILTER (WHERE NOT r2) AS f2,
           count(*) FILTER (WHERE NOT r3) AS f3, count(*) FILTER (WHERE NOT r4) AS f4,
           count(*) FILTER (WHERE NOT r5) AS f5, count(*) FILTER (WHERE NOT r6) AS f6,
           count(*) FILTER (WHERE NOT r7) AS f7
    FROM f)
SELECT 1 AS position, 'inside' AS rule, f1 AS failing, f1 / n AS share FROM c
UNION ALL SELECT 2, 'has_passengers', f2, f2 / n FROM c
UNION ALL SELECT 3, 'min_distance', f3, f3 / n FROM c
UNION ALL SELECT 4, 'max_distance', f4, f4 / n FROM c
UNION ALL SELECT 5, 'positive_amount', f5, f5 / n FROM c
UNION ALL SELECT 6, 'time_order', f6, f6 / n FROM c
UNION ALL SELECT 7, 'max_duration', f7, f7 / n FROM c
