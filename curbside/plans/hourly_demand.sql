-- Raw trips per pickup hour.
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips FROM taxi_trips GROUP BY 1
