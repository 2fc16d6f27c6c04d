"""Monthly trip files with different headers, and the map layers of the bands."""

import json
import os
import tempfile
from collections import Counter

import pytest

from curbside.functions.temporal import hour_band
from curbside.operators.kmeans import spread_starts
from curbside.plans.band_layers import segment_bands, write_band_layers
from curbside.plans.context import Workload
from curbside.schema import MONTH_FILE_SCHEMA
from curbside.sources.tables import read_headed_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)


def test_columns_are_found_by_each_files_own_header(spark):
    folder = tempfile.mkdtemp(prefix="months-")
    _write(folder, "b.csv", "vendor_id,trip_distance,store_and_fwd_flag\n1,2.5, N\n2,NaN,\n")
    _write(folder, "a.csv", "Store_and_fwd_flag, trip_distance ,vendor_id,unknown\nY,0.1,x,7\n")
    _write(folder, "c.csv", "tpep_pickup_datetime,vendor_id\n2016-02-29 23:59:59.123456,3\n")
    _write(folder, "empty.csv", "")
    rows = read_headed_files(spark, folder, MONTH_FILE_SCHEMA)
    assert rows.columns == MONTH_FILE_SCHEMA.names
    found = {tuple(map(str, row)) for row in rows.select("vendor_id", "trip_distance", "store_and_fwd_flag", "tpep_pickup_datetime").collect()}
    assert found == {("1", "2.5", " N", "None"), ("2", "nan", "None", "None"), ("None", "0.1", "Y", "None"), ("3", "None", "None", "2016-02-29 23:59:59.123456")}


def test_starts_lie_apart(spark):
    places = [(float(x), float(y)) for x in range(3) for y in range(3)]
    rows = [(0, x + i * 1e-6, y) for x, y in places for i in range(200)] + [(1, 5.0, 5.0)] * 9
    points = spark.createDataFrame(rows, "band int, x double, y double")
    starts = spread_starts(points, ["band"], 9, seed=3)
    assert {(round(x), round(y)) for x, y in starts[0,]} == set(places)
    assert starts[1,].tolist() == [[5.0, 5.0]]


def test_band_layers(spark, small_dir):
    clean = Workload(spark, small_dir).clean()
    layers, _fit = segment_bands(clean, k=5)
    rows = layers.collect()
    assert sorted(map(str, rows)) == sorted(map(str, segment_bands(clean.repartition(5), k=5)[0].collect()))
    centres, members, pickups = {}, {}, Counter()
    for row in rows:
        feature = json.loads(row.geojson)
        assert feature["properties"] == {"band": row.band, "cluster": row.cluster}
        place = tuple(feature["geometry"]["coordinates"])
        if row.layer == "centres":
            centres[row.band, row.cluster] = place
        else:
            members.setdefault(row.band, []).append((row.cluster, place))
            pickups[row.band, place] += 1
    assert pickups == Counter((r[0], (r[1], r[2])) for r in clean.select(hour_band("hour"), "pickup_longitude", "pickup_latitude").collect())
    d2 = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
    for band, found in members.items():
        own = {cluster: place for (b, cluster), place in centres.items() if b == band}
        assert sorted(own) == list(range(len(own)))
        assert all(d2(own[cluster], place) == pytest.approx(min(d2(c, place) for c in own.values())) for cluster, place in found)
        before = sum(d2(own[cluster], place) for cluster, place in found)
        moved = {}
        for cluster in own:
            mine = [place for c, place in found if c == cluster]
            moved[cluster] = tuple(sum(axis) / len(mine) for axis in zip(*mine)) if mine else own[cluster]
        assert sum(min(d2(c, place) for c in moved.values()) for _, place in found) > 0.95 * before
    path = tempfile.mkdtemp(prefix="layers-")
    write_band_layers(layers, path)
    assert spark.read.text(path).groupBy("layer").count().count() == 2
