"""Serving table of recommended hotspots: import, merge, audit and export.

Mined hotspot outlines arrive as rows (run_at, weekday, hour, score,
vertices). Publishing keeps, per slot, only the rows of the latest run,
rejects unusable rows (quarantined with a reason), closes each ring, adds
bounds and a WKT polygon, and gives each row a stable id. The table is
stored partitioned by weekday; a publish replaces whole weekdays, so running
it again adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.temporal import wall_clock
from curbside.functions.geometry import (
    close_ring, edges_from_ring, in_or_on_ring, is_degenerate, pairs_to_ring, polygon_wkt, ring_bounds,
)
from curbside.operators.ids import stable_ids
from curbside.plans.context import Workload
from curbside.schema import RECOMMENDATION_SCHEMA
from curbside.session import stored
from curbside.sources.regions import region_vertices

TOP_N = 10
# Grid used to pair trips with hotspots: cells of this many degrees.
COVERAGE_CELL_DEG = 0.01


def _bad_vertex(v) -> F.Column:
    return (v.isNull()) | (F.size(v) < 2) | v[0].isNull() | v[1].isNull() | F.isnan(v[0]) | F.isnan(v[1])


def with_reject_reason(hotspots: DataFrame) -> DataFrame:
    """Add the closed ``ring`` and the ``reason`` why a row can't be published, null when it can."""
    ring = close_ring(pairs_to_ring("vertices"))
    reason = (
        F.when(F.col("score").isNull() | F.isnan("score"), F.lit("null_score"))
        .when(~F.col("weekday").between(0, 6), F.lit("weekday_out_of_range"))
        .when(~F.col("hour").between(0, 23), F.lit("hour_out_of_range"))
        .when(F.exists("vertices", _bad_vertex), F.lit("bad_vertex"))
        .when(is_degenerate(ring), F.lit("degenerate_outline"))
    )
    return hotspots.withColumn("ring", ring).withColumn("reason", reason)


def judge_hotspots(mined: DataFrame) -> DataFrame:
    """Distinct rows of the latest run per slot, with ring and reject reason."""
    distinct = mined.dropDuplicates()
    latest = distinct.groupBy("weekday", "hour").agg(F.max("run_at").alias("_latest"))
    current = (distinct.join(latest, ["weekday", "hour"])
               .where(F.col("run_at") == F.col("_latest")).drop("_latest"))
    return with_reject_reason(current)


def publishable(judged: DataFrame) -> DataFrame:
    """Published rows: id, weekday, hour, score, ring, wkt and bounds."""
    kept = judged.where(F.col("reason").isNull())
    with_ids = stable_ids(kept, F.col("weekday") * 24 + F.col("hour"), ["run_at", "score", "ring"])
    return with_ids.select("id", "weekday", "hour", "score", "ring", polygon_wkt("ring").alias("wkt"),
                           *ring_bounds("ring"))


def published_frame(mined: DataFrame) -> DataFrame:
    return publishable(judge_hotspots(mined))


def write_published(published: DataFrame, weekdays: DataFrame, path: str) -> None:
    """Store partitioned by weekday, replacing exactly the ``weekdays``.

    Weekdays that have no valid hotspot any more leave the table: it is then written anew from a copy of the others, as
    overwriting single partitions can't empty one.
    """
    spark = published.sparkSession
    published.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("weekday").parquet(path)
    replaced = weekdays.select("weekday").distinct().join(published.select("weekday").distinct(), "weekday", "left_anti")
    table = spark.read.schema(RECOMMENDATION_SCHEMA).parquet(path)
    if not table.join(replaced, "weekday", "left_semi").isEmpty():
        others = stored(table.join(replaced, "weekday", "left_anti"), "other-weekdays")
        others.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("weekday").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(path).select(*RECOMMENDATION_SCHEMA.names)


def publish_to(spark: SparkSession, mined: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Publish ``mined`` into the table at ``table_path``; quarantine rejects."""
    judged = judge_hotspots(mined).persist()
    try:
        (judged.where(F.col("reason").isNotNull()).drop("ring")
         .write.mode("overwrite").parquet(quarantine_path))
        write_published(publishable(judged), judged, table_path)
    finally:
        judged.unpersist()
    return read_published(spark, table_path)


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mined hotspot file into a fresh serving table and read it back."""
    from curbside.session import fresh_work_dir
    work = fresh_work_dir(spark, "publish")
    return publish_to(spark, Workload(spark, data_dir).tables.mined_hotspots(), f"{work}/table",
                      f"{work}/quarantine")


def top_slot_hotspots(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ten best-scoring published hotspots of each slot."""
    pub = published_frame(Workload(spark, data_dir).tables.mined_hotspots())
    rank = F.row_number().over(Window.partitionBy("weekday", "hour").orderBy(F.desc("score"), "id"))
    return (pub.select("weekday", "hour", rank.alias("rank"), "id", "score")
            .where(F.col("rank") <= n))


def hotspot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mining run: rows, distinct rows, null scores, degenerate and closed outlines, slots."""
    mined = Workload(spark, data_dir).tables.mined_hotspots()
    per_row = mined.groupBy(*mined.columns).agg(F.count("*").alias("n"))
    ring = pairs_to_ring("vertices")
    flagged = per_row.select(
        "run_at", "weekday", "hour", "n",
        F.col("score").isNull().alias("null_score"),
        is_degenerate(ring).alias("degenerate"),
        (F.get("vertices", F.lit(0)) == F.get("vertices", F.size("vertices") - 1)).alias("closed"),
    )
    return flagged.groupBy("run_at").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("null_score"), F.col("n")).otherwise(0)).cast("bigint").alias("null_scores"),
        F.sum(F.when(F.col("degenerate"), F.col("n")).otherwise(0)).cast("bigint").alias("degenerate"),
        F.sum(F.when(F.coalesce(F.col("closed"), F.lit(False)), F.col("n")).otherwise(0)).cast("bigint").alias("closed"),
        F.count_distinct("weekday", "hour").cast("bigint").alias("slots"),
    ).orderBy("run_at")


def grid_cells(min_x, min_y, max_x, max_y, cell_deg: float) -> F.Column:
    """array<struct<cx, cy>> of grid cells covering a bounding box."""
    c = F.lit(cell_deg)
    xs = F.sequence(F.floor(min_x / c), F.floor(max_x / c))
    ys = F.sequence(F.floor(min_y / c), F.floor(max_y / c))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def _trips_inside(published: DataFrame, clean: DataFrame, cell_deg: float = COVERAGE_CELL_DEG) -> DataFrame:
    """(hotspot id, trip) pairs: clean trips of the hotspot's slot inside or on its ring.

    Hotspots are replicated to the grid cells their bounds touch and trips
    keyed by their one cell, so the join is an equi-join on (weekday, hour,
    cell) followed by an exact ring test; no pair outside the bounds is
    ever formed.
    """
    cells = published.select(
        "id", "weekday", "hour", "min_lng", "min_lat", "max_lng", "max_lat",
        edges_from_ring("ring").alias("edges"),
        F.explode(grid_cells(F.col("min_lng"), F.col("min_lat"), F.col("max_lng"), F.col("max_lat"),
                             cell_deg)).alias("cell"),
    ).select("*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).drop("cell")
    c = F.lit(cell_deg)
    trips = clean.select("weekday", "hour", "score", "total_amount", F.col("pickup_longitude").alias("x"),
                         F.col("pickup_latitude").alias("y"),
                         F.floor(F.col("pickup_longitude") / c).alias("cx"),
                         F.floor(F.col("pickup_latitude") / c).alias("cy"))
    return trips.join(cells, ["weekday", "hour", "cx", "cy"]).where(
        F.col("x").between(F.col("min_lng"), F.col("max_lng"))
        & F.col("y").between(F.col("min_lat"), F.col("max_lat"))
        & in_or_on_ring(F.col("edges"), F.col("x"), F.col("y")))


def hotspot_coverage(published: DataFrame, clean: DataFrame, cell_deg: float = COVERAGE_CELL_DEG) -> DataFrame:
    """Clean trips of the same slot inside or on each hotspot ring, and their summed score."""
    pairs = _trips_inside(published, clean, cell_deg)
    sums = pairs.groupBy("id").agg(F.count("*").alias("trips_inside"), F.sum("score").alias("score_inside"))
    return published.select("id", "weekday", "hour").join(sums, "id", "left").select(
        "id", "weekday", "hour",
        F.coalesce("trips_inside", F.lit(0)).cast("bigint").alias("trips_inside"),
        F.coalesce("score_inside", F.lit(0.0)).alias("score_inside"))


def hotspot_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid trips of its slot start inside each published hotspot."""
    w = Workload(spark, data_dir)
    return hotspot_coverage(published_frame(w.tables.mined_hotspots()), w.clean())


# ------------------------------------------------------------------ map layers

def region_features(region_shapes: DataFrame) -> DataFrame:
    """layer 'regions': a MultiPolygon feature per region, from its vertex rows."""
    v = region_vertices(region_shapes)
    rings = v.groupBy("region_code", "region_name", "polygon", "ring").agg(
        F.sort_array(F.collect_list(F.struct("point", F.array("lng", "lat").alias("xy")))).alias("pts"))
    rings = rings.select("region_code", "region_name", "polygon", "ring",
                         F.transform("pts", lambda p: p["xy"]).alias("coords"))
    polys = rings.groupBy("region_code", "region_name", "polygon").agg(
        F.sort_array(F.collect_list(F.struct("ring", "coords"))).alias("rs"))
    polys = polys.select("region_code", "region_name", "polygon",
                         F.transform("rs", lambda r: r["coords"]).alias("rings"))
    regions = polys.groupBy("region_code", "region_name").agg(
        F.sort_array(F.collect_list(F.struct("polygon", "rings"))).alias("ps"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"),
                 F.transform("ps", lambda p: p["rings"]).alias("coordinates")).alias("geometry"),
        F.struct(F.col("region_code").alias("region_code"), F.col("region_name").alias("region_name"))
        .alias("properties"),
    )
    return regions.select(F.lit("regions").alias("layer"), F.col("region_code").cast("bigint").alias("feature_id"),
                          F.to_json(feature).alias("geojson"))


def hotspot_features(published: DataFrame) -> DataFrame:
    """layer 'hotspots': a Polygon feature per published hotspot."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"),
                 F.array(F.transform("ring", lambda p: F.array(p["lng"], p["lat"]))).alias("coordinates"))
        .alias("geometry"),
        F.struct("id", "weekday", "hour", "score").alias("properties"),
    )
    return published.select(F.lit("hotspots").alias("layer"), F.col("id").alias("feature_id"),
                            F.to_json(feature).alias("geojson"))


def map_layers_frame(region_shapes: DataFrame, published: DataFrame) -> DataFrame:
    return region_features(region_shapes).unionByName(hotspot_features(published))


def export_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and hotspot map layers as GeoJSON feature rows."""
    w = Workload(spark, data_dir)
    return map_layers_frame(w.tables.region_shapes(), published_frame(w.tables.mined_hotspots()))


def write_map_layers(layers: DataFrame, path: str) -> None:
    """One folder of GeoJSON feature lines per layer (layer=regions, layer=hotspots)."""
    layers.select("layer", "geojson").write.mode("overwrite").partitionBy("layer").text(path)



# ------------------------------------------------------------- run-by-run merge

def _run_key(run_at) -> str:
    return run_at.strftime("%Y%m%dT%H%M%S%f")


def merged_runs(spark: SparkSession, store: str) -> set[str]:
    from pyspark.sql.utils import AnalysisException
    try:
        return {r["run"] for r in spark.read.json(f"{store}/_merged").select("run").collect()}
    except AnalysisException:
        return set()


def merge_run(spark: SparkSession, store: str, run_rows: DataFrame, key: str) -> None:
    """Merge one mining run into the serving table under ``store``.

    The run's distinct rows are kept as a layer (runs/run=<key>) and its
    rejects quarantined. Then every weekday the run touches is rebuilt from
    the merged layers: per slot, the rows of the newest run covering it.
    Slots the run does not cover keep their rows; weekdays it does not
    touch are not rewritten. Merging the same run again changes nothing.
    """
    judged_alone = judge_hotspots(run_rows)
    run_rows.dropDuplicates().write.mode("overwrite").parquet(f"{store}/runs/run={key}")
    (judged_alone.where(F.col("reason").isNotNull()).drop("ring")
     .write.mode("overwrite").parquet(f"{store}/quarantine/run={key}"))
    done = merged_runs(spark, store) | {key}
    layers = (spark.read.parquet(f"{store}/runs").where(F.col("run").isin(sorted(done))).drop("run"))
    touched = spark.read.parquet(f"{store}/runs/run={key}").select("weekday").distinct()
    scope = layers.join(F.broadcast(touched), "weekday", "left_semi")
    write_published(published_frame(scope), touched, f"{store}/table")
    spark.createDataFrame([(key,)], "run string").coalesce(1).write.mode("overwrite").json(
        f"{store}/_merged/run={key}")


def upsert(spark: SparkSession, mined: DataFrame, store: str, max_runs: int | None = None) -> DataFrame:
    """Merge the runs of ``mined`` in run_at order, resuming after the last merged run."""
    # One row per mining run: a short list.
    runs = sorted(r["run_at"] for r in mined.select("run_at").distinct().collect())
    done = merged_runs(spark, store)
    applied = 0
    for run_at in runs:
        key = _run_key(run_at)
        if key in done:
            continue
        if max_runs is not None and applied >= max_runs:
            break
        merge_run(spark, store, mined.where(F.col("run_at") == wall_clock(run_at)), key)
        applied += 1
    return read_published(spark, f"{store}/table")


def upsert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table built by merging the mining runs one at a time into a fresh store."""
    from curbside.session import fresh_work_dir
    mined = Workload(spark, data_dir).tables.mined_hotspots()
    return upsert(spark, mined, fresh_work_dir(spark, "upsert"))


def hotspot_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do published hotspots capture more valuable pickups than their slot?

    Per published hotspot: clean trips of its slot starting inside or on the
    ring, their mean total amount and mean score, the same means over all
    clean trips of the slot, and lift = inside mean amount / slot mean amount
    (null when no trip starts inside).
    """
    w = Workload(spark, data_dir)
    clean = w.clean()
    published = published_frame(w.tables.mined_hotspots())
    inside = _trips_inside(published, clean)
    sums = inside.groupBy("id").agg(F.count("*").alias("trips_inside"), F.sum("total_amount").alias("amt"),
                                    F.sum("score").alias("sc"))
    slot = clean.groupBy("weekday", "hour").agg(F.avg("total_amount").alias("slot_mean_amount"),
                                                F.avg("score").alias("slot_mean_score"))
    out = (published.select("id", "weekday", "hour").join(sums, "id", "left")
           .join(slot, ["weekday", "hour"], "left"))
    n = F.coalesce(F.col("trips_inside"), F.lit(0))
    mean_amt = F.try_divide(F.col("amt"), F.col("trips_inside"))
    return out.select(
        "id", "weekday", "hour", n.cast("bigint").alias("trips_inside"),
        mean_amt.alias("mean_amount_inside"),
        F.try_divide(F.col("sc"), F.col("trips_inside")).alias("mean_score_inside"),
        "slot_mean_amount", "slot_mean_score",
        F.try_divide(mean_amt, F.col("slot_mean_amount")).alias("lift"),
    )
