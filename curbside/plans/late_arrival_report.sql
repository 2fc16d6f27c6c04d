-- Rows per pickup month and arrival-lag bucket.
WITH l AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
           date_diff('microsecond', greatest(tpep_pickup_datetime, coalesce(tpep_dropoff_datetime, tpep_pickup_datetime)),
                     received_at) AS lag_us
    FROM taxi_trips)
SELECT month,
       CASE WHEN lag_us < 3600000000 THEN 'under_1h'
            WHEN lag_us < 86400000000 THEN '1h_to_1d'
            WHEN lag_us < 604800000000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS bucket,
       count(*) AS rows
FROM l GROUP BY 1, 2
