-- Enriched trips with the seven rules as non-null flags r1 .. r7.
-- NaN is tested through its text form: DuckDB folds isnan() from Parquet
-- statistics, which leave NaN out.
SELECT *,
       coalesce(inside, false) AS r1,
       coalesce(passenger_count > 0, false) AS r2,
       coalesce(trip_distance > 0 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')), false) AS r3,
       coalesce(trip_distance < 100 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')), false) AS r4,
       coalesce(total_amount > 0 AND NOT (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')), false) AS r5,
       coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) AS r6,
       coalesce(trip_time < 180, false) AS r7
FROM (/*@enriched_trips*/) e
