-- Pearson matrix of trip time, distance and passenger count over clean trips.
WITH c AS (/*@clean_trips*/)
, cc AS (SELECT *, row_number() OVER () AS rid FROM c),
pairs AS (
    SELECT a.name AS a, b.name AS b,
           regr_sxx(CASE b.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END,
                    CASE a.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END) AS sxx,
           regr_syy(CASE b.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END,
                    CASE a.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END) AS syy,
           regr_sxy(CASE b.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END,
                    CASE a.name WHEN 'trip_time' THEN trip_time WHEN 'trip_distance' THEN trip_distance ELSE passenger_count END) AS sxy
    FROM cc,
         (VALUES ('trip_time'), ('trip_distance'), ('passenger_count')) a(name),
         (VALUES ('trip_time'), ('trip_distance'), ('passenger_count')) b(name)
    GROUP BY 1, 2)
SELECT a, b, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       round_even(CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END, 2) AS r_rounded
FROM pairs
