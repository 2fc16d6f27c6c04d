-- Pearson r between the hourly profiles of every ordered pair of weekdays.
WITH g AS (/*@weekday_grid*/), p AS (
    SELECT a.weekday AS day_a, b.weekday AS day_b,
           regr_sxx(b.trips, a.trips) AS sxx, regr_syy(b.trips, a.trips) AS syy, regr_sxy(b.trips, a.trips) AS sxy
    FROM g a JOIN g b ON a.hour = b.hour GROUP BY 1, 2)
SELECT day_a, day_b,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       round_even(CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END, 2) AS r_rounded
FROM p
