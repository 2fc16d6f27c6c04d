-- Within-cluster squared distances per band under the default centres.
SELECT band, count(*) AS trips, sum(d2) AS cost FROM (/*@assign_nearest_centre*/) a GROUP BY band
