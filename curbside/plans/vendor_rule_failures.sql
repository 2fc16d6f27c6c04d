-- Rows failing each rule on its own, per meter vendor.
WITH f AS (/*@rule_flags*/), c AS (
    SELECT vendor_id, count(*) AS n,
           count(*) FILTER (WHERE NOT r1) AS f1, count(*) FILTER (WHERE NOT r2) AS f2,
           count(*) FILTER (WHERE NOT r3) AS f3, count(*) FILTER (WHERE NOT r4) AS f4,
           count(*) FILTER (WHERE NOT r5) AS f5, count(*) FILTER (WHERE NOT r6) AS f6,
           count(*) FILTER (WHERE NOT r7) AS f7
    FROM f GROUP BY vendor_id)
SELECT vendor_id, 1 AS position, 'inside' AS rule, n AS rows, f1 AS failing FROM c
UNION ALL SELECT vendor_id, 2, 'has_passengers', n, f2 FROM c
UNION ALL SELECT vendor_id, 3, 'min_distance', n, f3 FROM c
UNION ALL SELECT vendor_id, 4, 'max_distance', n, f4 FROM c
UNION ALL SELECT vendor_id, 5, 'positive_amount', n, f5 FROM c
UNION ALL SELECT vendor_id, 6, 'time_order', n, f6 FROM c
UNION ALL SELECT vendor_id, 7, 'max_duration', n, f7 FROM c
