-- Per slot: clean trips, summed score and revenue, mean duration and distance.
SELECT weekday, hour, count(*) AS trips, sum(score) AS score_sum, sum(total_amount) AS revenue,
       avg(trip_time) AS mean_trip_time, avg(trip_distance) AS mean_distance
FROM (/*@clean_trips*/) c GROUP BY weekday, hour
