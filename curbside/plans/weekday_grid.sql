-- Raw trips on the full 7 x 24 (weekday, hour) grid, 0 for empty slots.
SELECT g.weekday, g.hour, coalesce(s.trips, 0) AS trips
FROM (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(7) t(w), range(24) u(h)) g
LEFT JOIN (/*@slot_demand*/) s ON s.weekday = g.weekday AND s.hour = g.hour
