"""Round trips of exported layers, answers and streamed aggregates."""

import json
import tempfile

from pyspark.sql import functions as F

from curbside.cli import build_parser
from curbside.plans.context import Workload
from curbside.plans.serving import map_layers_frame, published_frame, write_map_layers


def test_region_layer_reproduces_input_geometry(spark, odd_dir):
    w = Workload(spark, odd_dir)
    shapes = {r["region_code"]: json.loads(r["geojson"]) for r in w.tables.region_shapes().collect()}
    layers = map_layers_frame(w.tables.region_shapes(), published_frame(w.tables.mined_hotspots()))
    out = tempfile.mkdtemp(prefix="layers-") + "/layers"
    write_map_layers(layers, out)
    regions = [json.loads(r["value"]) for r in spark.read.text(f"{out}/layer=regions").collect()]
    assert len(regions) == len(shapes)
    for feat in regions:
        code = feat["properties"]["region_code"]
        geom = shapes[code]["geometry"]
        coords = geom["coordinates"] if geom["type"] == "MultiPolygon" else [geom["coordinates"]]
        assert feat["geometry"] == {"type": "MultiPolygon", "coordinates": coords}
        assert feat["properties"]["region_name"] == shapes[code]["properties"]["region_name"]
    hotspots = [json.loads(r["value"]) for r in spark.read.text(f"{out}/layer=hotspots").collect()]
    pub = {r["id"]: r for r in published_frame(w.tables.mined_hotspots()).collect()}
    assert len(hotspots) == len(pub)
    for feat in hotspots:
        ring = pub[feat["properties"]["id"]]["ring"]
        assert feat["geometry"]["coordinates"] == [[[p["lng"], p["lat"]] for p in ring]]


def test_cli_parses_every_job():
    p = build_parser()
    a = p.parse_args(["ingest", "--data", "/d", "--output", "/o"])
    assert a.command == "ingest" and a.format == "parquet"
    a = p.parse_args(["stream", "recommend", "--data", "/d", "--output", "/o", "--checkpoint", "/c"])
    assert a.job == "recommend" and not a.continuous
    a = p.parse_args(["upsert", "--hotspots", "/h", "--store", "/s", "--max-runs", "1"])
    assert a.max_runs == 1


def test_frame_helpers(spark):
    from curbside.operators.frames import (
        cluster_centers, combine_results, select_group, take_trips, with_features)
    from curbside.sources.sinks import export_layer

    df = spark.createDataFrame([(0, 8, 1.0, 2.0), (0, 9, 3.0, 4.0), (1, 8, 5.0, None)],
                               "weekday int, hour int, pickup_longitude double, pickup_latitude double")
    assert select_group(df, weekday=0, hour=8).count() == 1
    assert with_features(df).where(F.col("features").isNotNull()).count() == 2
    assert [r["hour"] for r in take_trips(df, 2, ["pickup_longitude"]).collect()] == [8, 9]
    assert combine_results(df, df).count() == 6
    model = spark.createDataFrame([(0, 1, -73.9, 40.7), (0, 0, -74.0, 40.6)], "band int, cluster int, lng double, lat double")
    assert [r["cluster"] for r in cluster_centers(model, ["band"]).collect()] == [0, 1]
    out = tempfile.mkdtemp(prefix="layer-") + "/pts"
    export_layer(df.where("pickup_latitude IS NOT NULL"),
                 F.struct(F.lit("Point").alias("type"),
                          F.array("pickup_longitude", "pickup_latitude").alias("coordinates")),
                 F.struct("weekday", "hour"), out)
    feats = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert sorted(f["geometry"]["coordinates"] for f in feats) == [[1.0, 2.0], [3.0, 4.0]]
