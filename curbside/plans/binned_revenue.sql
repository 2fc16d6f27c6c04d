-- Summed revenue and trips per integer bin of each feature.
WITH c AS (/*@clean_trips*/), p AS (
    SELECT 'trip_time' AS feature, CAST(trip_time AS DOUBLE) AS x, total_amount AS y FROM c
    UNION ALL SELECT 'trip_distance', CAST(trip_distance AS DOUBLE), total_amount FROM c
    UNION ALL SELECT 'passenger_count', CAST(passenger_count AS DOUBLE), total_amount FROM c)
SELECT feature, CAST(trunc(x) AS INTEGER) AS bin, sum(y) AS revenue, count(*) AS trips FROM p GROUP BY 1, 2
