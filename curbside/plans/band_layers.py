"""Map layers of the four-hour bands: cluster centres, labelled pickups and hotspot outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.temporal import hour_band
from curbside.operators.kmeans import KMeansResult, fit_until_settled, nearest_of, spread_starts
from curbside.plans.context import Workload
from curbside.plans.hotspots import DEFAULT_SEED
from curbside.session import stored
from curbside.sources.sinks import feature_json

#: Centres are rounded to this many decimals (0.1 mm), so that the order of summing can't change a layer.
CENTRE_DECIMALS = 9


def _point_feature(lng: str, lat: str):
    return feature_json(F.struct(F.lit("Point").alias("type"), F.array(lng, lat).alias("coordinates")), F.struct("band", "cluster"))


def segment_bands(clean: DataFrame, k: int = 30, seed: int = DEFAULT_SEED) -> tuple[DataFrame, KMeansResult]:
    """The map layers of all clean pickups clustered per band, and the k-means fit behind them.

    Layer ``centres`` has a feature for each band and centre, layer ``points`` one for each row of ``clean`` with the number
    of its band's nearest centre (of equally near ones the smallest). Columns: layer, band, cluster, geojson.
    """
    points = stored(clean.select(hour_band("hour").alias("band"), F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y")), "band-pickups")
    fit = fit_until_settled(points, ["band"], spread_starts(points, ["band"], k, seed))
    # At most k rows for each of the day's bands.
    rows = [(int(band), number, round(float(x), CENTRE_DECIMALS), round(float(y), CENTRE_DECIMALS))
            for (band,), found in sorted(fit.centres.items()) for number, (x, y) in enumerate(found)]
    centres = clean.sparkSession.createDataFrame(rows, "band int, cluster int, cx double, cy double")
    packed = centres.groupBy("band").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("cluster", "cx", "cy"))), lambda c: F.struct(c["cx"].alias("cx"), c["cy"].alias("cy"))).alias("centres"))
    labelled = points.join(F.broadcast(packed), "band").withColumn("cluster", nearest_of(F.col("centres"), F.col("x"), F.col("y"))["cluster"])
    layer = lambda rows, name, lng, lat: rows.select(F.lit(name).alias("layer"), "band", "cluster", _point_feature(lng, lat).alias("geojson"))
    return layer(centres, "centres", "cx", "cy").unionByName(layer(labelled, "points", "x", "y")), fit


def outline_layer(hotspots: DataFrame) -> DataFrame:
    """Layer ``outlines``: a Polygon feature for each hotspot of a band (band, cluster, score, rank, vertices)."""
    ring = F.transform(F.concat("vertices", F.slice("vertices", 1, 1)), lambda p: F.array(p["lng"], p["lat"]))
    feature = feature_json(F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")), F.struct("band", "cluster", "score", "rank"))
    return hotspots.select(F.lit("outlines").alias("layer"), "band", "cluster", feature.alias("geojson"))


def write_band_layers(layers: DataFrame, path: str, files: int = 1) -> None:
    """Text files of feature lines, ``files`` of them for each layer and band, in folders layer=.../band=...."""
    part = F.pmod(F.xxhash64("geojson"), F.lit(files))
    (layers.repartition("layer", "band", part).select("layer", "band", "geojson")
     .write.mode("overwrite").partitionBy("layer", "band").text(path))


def export_band_layers(spark: SparkSession, data_dir: str, k: int = 30, seed: int = DEFAULT_SEED) -> DataFrame:
    """Segment all clean pickups per four-hour band: cluster centres and labelled points as map features."""
    return segment_bands(Workload(spark, data_dir).clean(), k, seed)[0]
