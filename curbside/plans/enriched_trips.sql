-- Every trip with its derived columns, computed independently in DuckDB:
-- each pickup is tested against every region edge (no strip index).
-- Adds rid (row number), region_codes (regions containing the pickup),
-- inside, trip_time, weekday, hour and score.
WITH shapes AS (
    SELECT region_code,
           json_extract_string(geojson, '$.geometry.type') AS gtype,
           json_extract(geojson, '$.geometry.coordinates') AS coords
    FROM region_shapes
),
poly_parts AS (
    SELECT region_code, [coords::DOUBLE[][][]] AS parts FROM shapes WHERE gtype = 'Polygon'
    UNION ALL
    SELECT region_code, coords::DOUBLE[][][][] AS parts FROM shapes WHERE gtype = 'MultiPolygon'
),
part_rows AS (
    SELECT region_code, unnest(range(1, len(parts) + 1)) AS part, unnest(parts) AS rings FROM poly_parts
),
ring_rows AS (
    SELECT region_code, part, unnest(range(1, len(rings) + 1)) AS ring, unnest(rings) AS pts FROM part_rows
),
idx AS (
    SELECT region_code, part, ring, pts, unnest(range(1, len(pts) + 1)) AS i FROM ring_rows
),
edges AS (
    SELECT region_code, part, ring,
           pts[i][1] AS x1, pts[i][2] AS y1,
           pts[i % len(pts) + 1][1] AS x2, pts[i % len(pts) + 1][2] AS y2
    FROM idx
),
trips AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM taxi_trips
),
pts AS (
    SELECT rid,
           CASE WHEN (CAST(pickup_longitude AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pickup_longitude END AS x,
           CASE WHEN (CAST(pickup_latitude AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pickup_latitude END AS y
    FROM trips
),
ring_status AS (
    SELECT p.rid, e.region_code, e.part, e.ring,
           bool_or(
               (round(e.x2 * 1e7) - round(e.x1 * 1e7)) * (round(p.y * 1e7) - round(e.y1 * 1e7))
             - (round(e.y2 * 1e7) - round(e.y1 * 1e7)) * (round(p.x * 1e7) - round(e.x1 * 1e7)) = 0
               AND round(p.x * 1e7) BETWEEN least(round(e.x1 * 1e7), round(e.x2 * 1e7))
                                        AND greatest(round(e.x1 * 1e7), round(e.x2 * 1e7))
               AND round(p.y * 1e7) BETWEEN least(round(e.y1 * 1e7), round(e.y2 * 1e7))
                                        AND greatest(round(e.y1 * 1e7), round(e.y2 * 1e7))
           ) AS on_b,
           sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                         AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                    THEN 1 ELSE 0 END) % 2 = 1 AS odd
    FROM pts p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
    GROUP BY p.rid, e.region_code, e.part, e.ring
),
inside_rows AS (
    SELECT DISTINCT o.rid, o.region_code
    FROM ring_status o
    WHERE o.ring = 1 AND (o.on_b OR o.odd)
      AND NOT EXISTS (
          SELECT 1 FROM ring_status h
          WHERE h.rid = o.rid AND h.region_code = o.region_code AND h.part = o.part
            AND h.ring > 1 AND h.odd AND NOT h.on_b)
),
region_lists AS (
    SELECT rid, list(region_code ORDER BY region_code) AS region_codes FROM inside_rows GROUP BY rid
),
enriched AS (
    SELECT t.*,
           coalesce(r.region_codes, []) AS region_codes,
           r.rid IS NOT NULL AS inside,
           trunc(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) /*@wrap*/ / 60.0 AS trip_time,
           isodow(tpep_pickup_datetime) - 1 AS weekday,
           hour(tpep_pickup_datetime) AS hour
    FROM trips t LEFT JOIN region_lists r ON r.rid = t.rid
)
SELECT * EXCLUDE (weekday, hour), CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour,
       (422.52 * trip_time + 2728.12 * (CASE WHEN (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE trip_distance END)
        + 171616.23 * passenger_count) / 100000 AS score
FROM enriched
