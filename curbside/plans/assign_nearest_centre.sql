-- Clean trips labelled with the nearest of the six default centres (ties to the smaller index).
WITH f AS (/*@rule_flags*/), c AS (SELECT * FROM f WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7),
centres(idx, cx, cy) AS (VALUES (0, -74.0212, 40.7433), (1, -73.9982, 40.7221), (2, -73.9735, 40.7655),
                                (3, -73.9124, 40.6893), (4, -73.8807, 40.7524), (5, -73.98731, 40.75094)),
d AS (
    SELECT c.rid, c.trip_id, c.weekday, c.hour, c.pickup_longitude, c.pickup_latitude, c.score, k.idx,
           (c.pickup_longitude - k.cx) * (c.pickup_longitude - k.cx)
         + (c.pickup_latitude - k.cy) * (c.pickup_latitude - k.cy) AS d2
    FROM c, centres k)
SELECT trip_id, weekday, hour, CAST(hour // 4 AS INTEGER) AS band, pickup_longitude, pickup_latitude, score,
       CAST(idx AS INTEGER) AS cluster, d2
FROM d QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d2, idx) = 1
