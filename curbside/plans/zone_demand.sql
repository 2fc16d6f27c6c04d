-- Raw trips per pickup zone code (null is a group) and share of all rows.
SELECT pickup_location_id, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM taxi_trips GROUP BY pickup_location_id
