-- Trip ids delivered more than once.
SELECT trip_id, count(*) AS rows, count(DISTINCT received_at) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT total_amount) + CASE WHEN count(total_amount) < count(*) THEN 1 ELSE 0 END > 1
           AS amount_changed
FROM taxi_trips GROUP BY trip_id HAVING count(*) > 1
