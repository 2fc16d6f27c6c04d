-- One row per ring vertex of every region outline, positions 0-based.
WITH shapes AS (
    SELECT region_code,
           json_extract_string(geojson, '$.properties.region_name') AS region_name,
           json_extract_string(geojson, '$.geometry.type') AS gtype,
           json_extract(geojson, '$.geometry.coordinates') AS coords
    FROM region_shapes
),
parts AS (
    SELECT region_code, region_name, [coords::DOUBLE[][][]] AS parts FROM shapes WHERE gtype = 'Polygon'
    UNION ALL
    SELECT region_code, region_name, coords::DOUBLE[][][][] AS parts FROM shapes WHERE gtype = 'MultiPolygon'
),
p AS (SELECT region_code, region_name, unnest(range(len(parts))) AS polygon, unnest(parts) AS rings FROM parts),
r AS (SELECT region_code, region_name, polygon, unnest(range(len(rings))) AS ring, unnest(rings) AS pts FROM p),
v AS (SELECT region_code, region_name, polygon, ring, unnest(range(len(pts))) AS point, unnest(pts) AS xy FROM r)
SELECT region_code, region_name, CAST(polygon AS INTEGER) AS polygon, CAST(ring AS INTEGER) AS ring,
       CAST(point AS INTEGER) AS point, xy[1] AS lng, xy[2] AS lat
FROM v
