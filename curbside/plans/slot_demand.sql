-- Raw trips per (weekday, hour), Monday = 0.
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM taxi_trips GROUP BY 1, 2
