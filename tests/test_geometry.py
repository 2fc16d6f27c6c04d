"""Hand-made geometry cases: containment, hulls, distances, closest points, rings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside.functions.geometry import (
    close_ring, closest_point, edges_from_ring, is_degenerate, pairs_to_ring, polygon_wkt, ring_distance_m,
)
from curbside.operators.containment import RegionIndex

SQUARE = [(-74.00, 40.75), (-73.99, 40.75), (-73.99, 40.76), (-74.00, 40.76)]


def _ring_df(spark, points):
    return spark.createDataFrame([(points,)], "pts array<struct<lng:double,lat:double>>")


@pytest.mark.parametrize("lng,lat,closest,metres", [
    (-73.995, 40.755, (-73.995, 40.755), 0.0),
    (-73.995, 40.770, (-73.995, 40.76), 1111.95),
    (-73.980, 40.770, (-73.99, 40.76), 1394.89),
    (-73.995, 40.832, (-73.995, 40.76), 8006.05),
    (-73.995, 40.833, (-73.995, 40.76), 8117.24),
])
def test_distance_and_closest_point(spark, lng, lat, closest, metres):
    df = _ring_df(spark, SQUARE).withColumn("e", edges_from_ring("pts"))
    row = df.select(
        ring_distance_m(F.col("e"), F.lit(lng), F.lit(lat)).alias("d"),
        closest_point(F.col("e"), F.lit(lng), F.lit(lat)).alias("p"),
    ).first()
    assert row["d"] == pytest.approx(metres, abs=0.1)
    assert row["p"]["lng"] == pytest.approx(closest[0], abs=1e-9)
    assert row["p"]["lat"] == pytest.approx(closest[1], abs=1e-9)
    assert (row["d"] <= 5 * 1609.344) == (lat < 40.833)


def test_ring_closing_wkt_and_degeneracy(spark):
    df = spark.createDataFrame([
        ([[0.0, 0.0], [2.0, 0.0], [2.0, 2.0]],),
        ([[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 0.0]],),
        ([[0.0, 0.0], [1.0, 1.0]],),
        # collinear in decimal terms, not in binary doubles
        ([[-73.983985, 40.750803], [-73.982985, 40.751803], [-73.981985, 40.752803]],),
        ([[1.0, 1.0], [1.0, 1.0], [1.0, 1.0]],),
    ], "v array<array<double>>")
    rows = df.select(close_ring(pairs_to_ring("v")).alias("r")).select(
        F.size("r").alias("n"), polygon_wkt("r").alias("wkt"), is_degenerate("r").alias("bad")).collect()
    assert [r["n"] for r in rows] == [4, 4, 3, 4, 3]
    assert rows[0]["wkt"] == "POLYGON((0.0 0.0, 2.0 0.0, 2.0 2.0, 0.0 0.0))"
    assert [r["bad"] for r in rows] == [False, False, True, True, True]


# Made-up outlines for the containment tests: a square with a square hole,
# a triangle, and a region of two separate squares.
SHAPES = [
    (1, "Holed", '{"type": "Feature", "properties": {"region_code": "1", "region_name": "Holed"}, '
                 '"geometry": {"type": "Polygon", "coordinates": [[[0,0],[10,0],[10,10],[0,10],[0,0]],'
                 '[[4,4],[6,4],[6,6],[4,6],[4,4]]]}}'),
    (2, "Tri", '{"type": "Feature", "properties": {"region_code": "2", "region_name": "Tri"}, '
               '"geometry": {"type": "MultiPolygon", "coordinates": [[[[10,0],[20,0],[10,10],[10,0]]]]}}'),
    (3, "Pair", '{"type": "Feature", "properties": {"region_code": "3", "region_name": "Pair"}, '
                '"geometry": {"type": "MultiPolygon", "coordinates": [[[[30,0],[31,0],[31,1],[30,1],[30,0]]],'
                '[[[40,0],[41,0],[41,1],[40,1],[40,0]]]]}}'),
    (4, "Line", '{"type": "Feature", "properties": {"region_code": "4", "region_name": "Line"}, '
                '"geometry": {"type": "LineString", "coordinates": [[0,0],[1,1]]}}'),
]


@pytest.mark.parametrize("lng,lat,codes", [
    (1.0, 1.0, [1]),            # inside the outer ring
    (5.0, 5.0, []),             # strictly inside the hole
    (4.0, 5.0, [1]),            # on the hole boundary
    (0.0, 5.0, [1]),            # on the outer boundary
    (10.0, 5.0, [1, 2]),        # on the shared edge
    (12.0, 1.0, [2]),           # inside the triangle
    (19.0, 9.0, []),            # outside the triangle's slanted edge
    (40.5, 0.5, [3]),           # second part of a multipolygon
    (35.0, 0.5, []),            # between the parts
    (None, 1.0, []),            # missing position
    (float("nan"), 1.0, []),    # NaN position
])
@pytest.mark.parametrize("cell_deg", [None, 0.5])
def test_region_containment(spark, lng, lat, codes, cell_deg):
    shapes = spark.createDataFrame(SHAPES, "region_code int, region_name string, geojson string")
    index = RegionIndex(shapes, strip_deg=1.0, cell_deg=cell_deg)
    pts = spark.createDataFrame([(lng, lat)], "x double, y double")
    got = index.locate(pts, "x", "y").first()["region_codes"]
    assert got == codes


def test_point_text_round_trip(spark):
    from curbside.functions.geometry import point, point_from_wkt, point_wkt

    df = spark.createDataFrame([(-73.989774, 40.752336), (0.1, -0.2)], "x double, y double")
    rows = df.select(point_wkt(point("x", "y")).alias("t")).select(
        "t", point_from_wkt("t").alias("p")).collect()
    assert rows[0]["t"] == "SRID=4326;POINT(-73.989774 40.752336)"
    assert [(r["p"]["lng"], r["p"]["lat"]) for r in rows] == [(-73.989774, 40.752336), (0.1, -0.2)]
    bad = spark.createDataFrame([("POINT(1)",)], "t string").select(point_from_wkt("t").alias("p")).first()
    assert bad["p"] is None


def test_all_regions_mode_keeps_only_overlaps(spark):
    from curbside.operators.cleaning import CleaningConfig, enrich

    shapes = spark.createDataFrame(SHAPES[:2], "region_code int, region_name string, geojson string")
    index = RegionIndex(shapes, strip_deg=1.0, cell_deg=None)
    trips = spark.createDataFrame([(10.0, 5.0), (1.0, 1.0)], "pickup_longitude double, pickup_latitude double")
    for col in ["tpep_pickup_datetime", "tpep_dropoff_datetime"]:
        trips = trips.withColumn(col, F.lit("2016-01-04 08:00:00").cast("timestamp_ntz"))
    trips = trips.withColumn("trip_distance", F.lit(1.0)).withColumn("passenger_count", F.lit(1))
    got = [r["inside"] for r in enrich(trips, index, CleaningConfig(region_mode="all")).collect()]
    assert got == [True, False]


def test_outlines_are_judged_without_computing_their_points_again(spark):
    """Within a function over an array, every mention of the points would be computed for each vertex."""
    ring = close_ring(pairs_to_ring("vertices"))
    judged = str(is_degenerate(ring))
    assert judged.count("array_distinct") == 1 and judged.count("vertices") == 1
    assert str(closest_point("edges", F.lit(1.0), F.lit(2.0))).count("array_min") == 1
    rows = [([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]],), ([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]],), ([[0.0, 0.0], [0.0, 0.0]],), ([],)]
    found = spark.createDataFrame(rows, "vertices array<array<double>>").select(is_degenerate(ring).alias("d"), F.size(ring).alias("n")).collect()
    assert [(r.d, r.n) for r in found] == [(False, 4), (True, 4), (True, 2), (True, 0)]
