"""Nearest region edges and nearest outlines against plain searches over all of them."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from curbside.functions.geometry import edges_from_ring, ring_distance_m
from curbside.operators.containment import RegionIndex
from curbside.operators.nearest import nearest_outline_m, with_nearest_edge
from curbside.plans.evaluation import drive_report

SQUARE = [[0, 0], [1, 0], [1, 1], [0, 1]]
HOLE = [[0.4, 0.4], [0.6, 0.4], [0.6, 0.6], [0.4, 0.6]]
NEIGHBOUR = [[1, 0], [2, 0], [2, 1], [1, 1]]


def _regions(spark, features):
    rows = [(code, f"r{code}", json.dumps({"type": "Feature", "properties": {"region_name": "r"}, "geometry": {"type": "Polygon", "coordinates": rings}}))
            for code, rings in features]
    return spark.createDataFrame(rows, "region_code int, region_name string, geojson string")


def _segment_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@pytest.mark.parametrize("reach", [0.002, 0.07, 3.0])
def test_nearest_edge_equals_a_search_of_all_edges(spark, reach):
    features = [(2, [SQUARE, HOLE]), (1, [NEIGHBOUR])]
    draw = random.Random(2)
    points = [(draw.uniform(-0.5, 2.5), draw.uniform(-0.5, 1.5)) for _ in range(400)]
    points += [(0.41, 0.5), (1.0, 1.05), (1.0, -0.001), (1.0, 1.0), (None, 0.5), (0.5, math.nan)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, lng double, lat double")
    found = {row.i: tuple(row.nearest) for row in with_nearest_edge(frame, RegionIndex(_regions(spark, features)).regions, "lng", "lat", reach).collect()}
    expected = {}
    for i, p in enumerate(points):
        if None in p or any(map(math.isnan, p)):
            continue
        distances = [(round(_segment_distance(p, a, b), 11), code) for code, rings in features for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])]
        if min(distances)[0] <= reach:
            expected[i] = min(distances)
    assert {i: (pytest.approx(d, abs=1e-9), code) for i, (d, code) in expected.items()} == found


def _outlines(spark, shapes):
    rows = [(slot, [{"lng": x, "lat": y} for x, y in ring], min(x for x, _ in ring), min(y for _, y in ring), max(x for x, _ in ring), max(y for _, y in ring))
            for slot, ring in shapes]
    schema = "hour int, ring array<struct<lng:double,lat:double>>, min_lng double, min_lat double, max_lng double, max_lat double"
    return spark.createDataFrame(rows, schema).withColumn("weekday", F.lit(0))


def test_nearest_outline_equals_a_search_of_all_outlines(spark):
    draw = random.Random(4)
    shapes = []
    for _ in range(40):
        x, y, size = draw.uniform(-74.3, -73.5), draw.uniform(40.4, 41), draw.uniform(0.001, 0.05)
        shapes.append((draw.randrange(2), [(x, y), (x + size, y), (x, y + size)]))
    shapes.append((2, [(10.0, 10.0), (10.1, 10.0), (10.0, 10.1)]))  # a slot with one remote outline
    outlines = _outlines(spark, shapes)
    rows = [(0, slot, draw.uniform(-74.3, -73.5), draw.uniform(40.4, 41)) for slot in (0, 1, 2, 3) for _ in range(60)]
    points = spark.createDataFrame(rows + rows[:1], "weekday int, hour int, x double, y double")
    keys = ["weekday", "hour"]
    found = sorted(tuple(row) for row in nearest_outline_m(points, outlines, keys).select("hour", "x", "y", F.round("distance_m", 3)).collect())
    pairs = points.withColumn("copy", F.monotonically_increasing_id()).join(outlines, keys)
    every = pairs.groupBy("copy", "hour", "x", "y").agg(F.min(ring_distance_m(edges_from_ring("ring"), "x", "y")).alias("d"))
    assert found == sorted(tuple(row) for row in every.select("hour", "x", "y", F.round("d", 3)).collect())
    assert len(found) == 181


def test_drive_report_counts_slots_without_hotspots(spark):
    outlines = _outlines(spark, [(5, [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)])])
    drop_offs = spark.createDataFrame([(0, 5, 0.1, 0.1), (0, 5, 0.0, 0.0), (0, 5, -1.0, 0.0), (0, 6, 0.1, 0.1)], "weekday int, hour int, x double, y double")
    rows = {row.hour: row for row in drive_report(drop_offs, outlines).collect()}
    assert (rows[5].trips, rows[5].hotspots, rows[5].at_hotspot) == (3, 1, 2)
    assert rows[5].mean_distance_m == pytest.approx(111_195 / 3, rel=1e-3)
    assert tuple(rows[6])[2:] == (1, 0, 0, None)
