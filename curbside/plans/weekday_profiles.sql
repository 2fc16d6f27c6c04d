-- One 24-entry hourly series per weekday.
SELECT weekday,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1] AS weekday_name,
       list(trips ORDER BY hour) AS counts, sum(trips) AS total
FROM (/*@weekday_grid*/) g GROUP BY weekday
