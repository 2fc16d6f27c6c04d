"""How good hotspots are: stable between mining runs, close to where drivers end up, right about later demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.geometry import edges_from_ring, in_or_on_ring
from curbside.functions.temporal import pickup_hour, pickup_weekday, wall_clock
from curbside.operators.nearest import nearest_outline_m
from curbside.operators.polygons import overlapping_pairs, with_hulls
from curbside.plans.context import Workload
from curbside.plans.hotspots import DEFAULT_SEED, TOP_N, mine_hotspots_from_clean
from curbside.plans.serving import published_frame, with_reject_reason
from curbside.session import stored

SLOT = ["weekday", "hour"]


def drive_report(drop_offs: DataFrame, published: DataFrame) -> DataFrame:
    """Per slot of ``drop_offs`` (weekday, hour, x, y): trips, published hotspots, trips that end in one, mean distance to the nearest."""
    drop_offs = stored(drop_offs, "drop-offs")
    distances = nearest_outline_m(drop_offs, published, SLOT).groupBy(*SLOT).agg(
        F.count_if(F.col("distance_m") == 0).alias("at_hotspot"), F.avg("distance_m").alias("mean_distance_m"))
    trips = drop_offs.groupBy(*SLOT).agg(F.count("*").alias("trips"))
    hotspots = published.groupBy(*SLOT).agg(F.count("*").alias("hotspots"))
    none = F.lit(0).cast("bigint")
    return trips.join(hotspots, SLOT, "left").join(distances, SLOT, "left").select(
        *SLOT, "trips", F.coalesce("hotspots", none).alias("hotspots"), F.coalesce("at_hotspot", none).alias("at_hotspot"), "mean_distance_m")


def empty_drive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far drivers are from the nearest hotspot of the moment when they drop a passenger off inside a region."""
    w = Workload(spark, data_dir)
    ended = w.regions.locate(w.clean().select("tpep_dropoff_datetime", "dropoff_longitude", "dropoff_latitude"), "dropoff_longitude", "dropoff_latitude")
    drop_offs = ended.where(F.size("region_codes") > 0).select(
        pickup_weekday("tpep_dropoff_datetime").alias("weekday"), pickup_hour("tpep_dropoff_datetime").alias("hour"),
        F.col("dropoff_longitude").alias("x"), F.col("dropoff_latitude").alias("y"))
    return drive_report(drop_offs, stored(published_frame(w.tables.mined_hotspots()), "published"))


def compare_runs(mined: DataFrame) -> DataFrame:
    """Each usable hotspot of a slot's latest two runs, with its largest overlap with one of the other run.

    Repeated rows count once. Slots with a single run give no rows. ``overlap`` is the shared area of two convex hulls
    divided by the area they cover together; 0 marks a hotspot that appeared or vanished, 1 one that stayed as it was.
    """
    distinct = mined.dropDuplicates()
    runs = distinct.select(*SLOT, "run_at").distinct()
    recent = runs.withColumn("age", F.row_number().over(Window.partitionBy(*SLOT).orderBy(F.desc("run_at"))))
    recent = recent.where("age <= 2").withColumn("runs", F.count("*").over(Window.partitionBy(*SLOT))).where("runs = 2")
    usable = with_reject_reason(distinct.join(recent, [*SLOT, "run_at"])).where("reason IS NULL")
    rows = usable.select(
        F.monotonically_increasing_id().alias("id"), *SLOT, F.when(F.col("age") == 1, "new").otherwise("old").alias("run"), "run_at", "score", "vertices")
    rows = stored(with_hulls(rows, "vertices"), "run-outlines")
    sides = [rows.where(F.col("run") == run).select(*SLOT, "id", "hull") for run in ("new", "old")]
    pairs = stored(overlapping_pairs(*sides, SLOT), "run-overlaps")
    largest = pairs.select(F.explode(F.array("left_id", "right_id")).alias("id"), "overlap").groupBy("id").agg(F.max("overlap").alias("overlap"))
    return rows.join(largest, "id", "left").select(
        *SLOT, "run", "run_at", "score", "vertices", F.coalesce("overlap", F.lit(0.0)).alias("overlap"))


def compare_mining_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slot's latest mining run with the one before: which hotspots stayed, appeared or vanished."""
    return compare_runs(Workload(spark, data_dir).tables.mined_hotspots())


def backtest(clean: DataFrame, split: datetime, k: int = 1000, n: int = TOP_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mine hotspots on trips before ``split`` and count what the ``n`` best of each slot capture of the trips from then on.

    Returns a row per slot with a trip: ``train_trips``, ``test_trips`` and ``test_score`` (the later trips' summed score),
    ``outlines`` (best first), and ``hits`` and ``hit_score`` of later trips inside or on at least one outline, each counted once.
    """
    trips = stored(clean.select(*SLOT, "trip_id", "tpep_pickup_datetime", "pickup_longitude", "pickup_latitude", "score"), "backtest-trips")
    before = F.col("tpep_pickup_datetime") < wall_clock(split)
    best = mine_hotspots_from_clean(trips.where(before), k, seed).where(F.col("rank") <= n)
    # At most ``n`` outlines for each of the 168 slots of a week.
    outlines = stored(best.groupBy(*SLOT).agg(F.sort_array(F.collect_list(F.struct("rank", "vertices"))).alias("best")).select(
        *SLOT, F.transform("best", lambda b: b["vertices"]).alias("outlines")), "backtest-outlines")
    edges = outlines.select(*SLOT, F.transform("outlines", edges_from_ring).alias("edges"))
    captured = F.coalesce(F.exists("edges", lambda e: in_or_on_ring(e, F.col("pickup_longitude"), F.col("pickup_latitude"))), F.lit(False))
    judged = trips.join(F.broadcast(edges), SLOT, "left").withColumn("later", ~before).withColumn("hit", F.col("later") & captured)
    total = lambda of: F.coalesce(F.sum(F.when(F.col(of), F.col("score"))), F.lit(0.0))
    sums = judged.groupBy(*SLOT).agg(
        F.count_if(~F.col("later")).alias("train_trips"), F.count_if("later").alias("test_trips"), total("later").alias("test_score"),
        F.count_if("hit").alias("hits"), total("hit").alias("hit_score"))
    none = F.array().cast(outlines.schema["outlines"].dataType)
    return sums.join(outlines, SLOT, "left").select(
        *SLOT, "train_trips", "test_trips", "test_score", F.coalesce("outlines", none).alias("outlines"), "hits", "hit_score")


def backtest_hotspots(spark: SparkSession, data_dir: str, split: datetime = datetime(2016, 7, 1)) -> DataFrame:
    """Mine hotspots on the first half of the year and measure how much later demand the ten best of each slot capture."""
    return backtest(Workload(spark, data_dir).clean(), split)
