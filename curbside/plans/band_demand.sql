-- Clean trips and summed score per four-hour band.
SELECT CAST(hour // 4 AS INTEGER) AS band,
       CAST(hour // 4 * 4 AS VARCHAR) || '-' || CAST(hour // 4 * 4 + 4 AS VARCHAR) || ' hours' AS band_label,
       count(*) AS trips, sum(score) AS score_sum
FROM (/*@clean_trips*/) c GROUP BY 1, 2
