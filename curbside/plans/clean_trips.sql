-- Clean trips: enriched trips passing the seven rules (null or NaN fails).
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, ratecode_id, store_and_fwd_flag, dropoff_longitude,
       dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, pickup_location_id, dropoff_location_id, received_at,
       inside, trip_time, weekday, hour, score
FROM (/*@rule_flags*/) f
WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7
