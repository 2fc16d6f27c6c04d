"""Hotspot mining: label pickups with clusters, score clusters, outline them.

A hotspot is one cluster of pickups in a time slot (or four-hour band): its
summed trip score and the convex hull of its pickup points. Clusters come
from a fixed model (nearest centre), from k-means, or from a Gaussian
mixture fitted per group by distributed EM.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.numeric import ScoreWeights, trip_score
from curbside.functions.temporal import band_label, hour_band
from curbside.operators.hulls import convex_hulls
from curbside.operators.kmeans import fit_kmeans, hashed_starts, nearest_fixed, nearest_of
from curbside.operators.mixture import PARAMS_SCHEMA, MixtureParams, fit_mixtures, label_points, params_rows
from curbside.operators.sampling import sample_rows
from curbside.plans.context import Workload
from curbside.plans.revenue import binned_fits
from curbside.session import stored

# Default model centres as (lng, lat), cluster indices 0 to 5.
DEFAULT_CENTRES = [
    (-74.0212, 40.7433),
    (-73.9982, 40.7221),
    (-73.9735, 40.7655),
    (-73.9124, 40.6893),
    (-73.8807, 40.7524),
    (-73.98731, 40.75094),
]
# Starting covariance of each component in the fixed-start mixture.
FIXED_START_VARIANCE = 1e-4
# Sampling fraction used by the band studies.
BAND_SAMPLE_FRACTION = 0.005
DEFAULT_SEED = 1
TOP_N = 10


# ---------------------------------------------------------------- fixed model

def assigned_frame(clean: DataFrame, centres=DEFAULT_CENTRES) -> DataFrame:
    near = nearest_fixed(centres, F.col("pickup_longitude"), F.col("pickup_latitude"))
    return clean.select(
        "trip_id", "weekday", "hour", hour_band("hour").alias("band"),
        "pickup_longitude", "pickup_latitude", "score",
        near["cluster"].alias("cluster"), near["d2"].alias("d2"),
    )


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip labelled with its nearest default centre."""
    return assigned_frame(Workload(spark, data_dir).clean())


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances per band under the default centres."""
    a = assigned_frame(Workload(spark, data_dir).clean())
    return (a.groupBy("band").agg(F.count("*").alias("trips"), F.sum("d2").alias("cost"))
            .orderBy("band"))


def score_and_outline(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """keys, cluster, n_trips, score, rank, vertices for every valid cluster.

    Clusters without a hull (fewer than three distinct points or all
    collinear) are dropped with their scores; rank counts the survivors,
    highest score first, ties by smaller cluster.
    """
    group = [*keys, "cluster"]
    sums = labelled.groupBy(*group).agg(F.count("*").alias("n_trips"), F.sum("score").alias("score"))
    hulls = convex_hulls(labelled, group, "pickup_longitude", "pickup_latitude")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "cluster"))
    return (sums.join(hulls, group)
            .select(*group, "n_trips", "score", rank.alias("rank"), "vertices"))


def fixed_centre_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hulls of every (weekday, hour, cluster) under the default centres."""
    a = assigned_frame(Workload(spark, data_dir).clean())
    return score_and_outline(a, ["weekday", "hour"])


def fixed_centre_band_hotspots(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The n best scored hulls per four-hour band under the default centres."""
    a = assigned_frame(Workload(spark, data_dir).clean())
    return score_and_outline(a, ["band"]).where(F.col("rank") <= n)


def current_weights(clean: DataFrame) -> ScoreWeights:
    """Score weights from the trips at hand: how steeply the summed revenue of a feature's bins changes with it, 0 when unknown."""
    slopes = {row.feature: abs(row.slope or 0.0) for row in binned_fits(clean).select("feature", "slope").collect()}
    return ScoreWeights(slopes.get("trip_time", 0.0), slopes.get("trip_distance", 0.0), slopes.get("passenger_count", 0.0))


def rescored(clean: DataFrame, weights: ScoreWeights, centres=DEFAULT_CENTRES) -> DataFrame:
    """Each slot's hotspots under fixed centres, with their usual score and rank and those by other ``weights``."""
    near = nearest_fixed(centres, F.col("pickup_longitude"), F.col("pickup_latitude"))
    slot = ["weekday", "hour"]
    labelled = clean.select(*slot, near["cluster"].alias("cluster"), "pickup_longitude", "pickup_latitude", "score",
                            trip_score("trip_time", "trip_distance", "passenger_count", weights).alias("new_score"))
    anew = labelled.groupBy(*slot, "cluster").agg(F.sum("new_score").alias("new_score"))
    rank = F.row_number().over(Window.partitionBy(*slot).orderBy(F.desc("new_score"), "cluster"))
    return score_and_outline(labelled, slot).join(anew, [*slot, "cluster"]).select(
        *slot, "cluster", "score", "rank", "new_score", rank.alias("new_rank"))


def rescore_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the score weights anew from the current trips and rank each slot's hotspots by them, beside the old ranking."""
    clean = stored(Workload(spark, data_dir).clean(), "clean-trips")
    return rescored(clean, current_weights(clean))


def zone_pickup_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex hull, trips and summed score of the clean pickups of each zone code."""
    clean = Workload(spark, data_dir).clean().where(F.col("pickup_location_id").isNotNull())
    sums = clean.groupBy("pickup_location_id").agg(
        F.count("*").alias("n_trips"), F.sum("score").alias("score"))
    hulls = convex_hulls(clean, ["pickup_location_id"], "pickup_longitude", "pickup_latitude")
    return sums.join(hulls, "pickup_location_id")


# ------------------------------------------------------------------- k-means

def _kmeans_frame(spark: SparkSession, result, key: str) -> DataFrame:
    rows = []
    for g, c in sorted(result.centres.items()):
        for j in range(len(c)):
            rows.append((int(g[0]), j, float(c[j, 0]), float(c[j, 1]), int(result.counts[g][j]),
                         float(result.costs[g][j]), int(result.iterations[g])))
    schema = T.StructType([
        T.StructField(key, T.IntegerType()), T.StructField("cluster", T.IntegerType()),
        T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType()),
        T.StructField("n_trips", T.LongType()), T.StructField("cost", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema)


def _band_points(clean: DataFrame) -> DataFrame:
    return clean.select(hour_band("hour").alias("band"),
                        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))


def band_kmeans_fixed_start(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES,
                            max_moves: int = 20) -> DataFrame:
    """K-means per band from the default centres: final centres, counts, cost."""
    pts = _band_points(Workload(spark, data_dir).clean())
    bands = [r["band"] for r in pts.select("band").distinct().collect()]
    start = {(b,): np.asarray(centres, dtype=float) for b in bands}
    return _kmeans_frame(spark, fit_kmeans(pts, ["band"], start, max_moves), "band")


def fit_band_kmeans(spark: SparkSession, data_dir: str, k: int = 30, fraction: float = BAND_SAMPLE_FRACTION,
                    seed: int = DEFAULT_SEED, max_moves: int = 20) -> DataFrame:
    """K-means (k=30) per band on a 0.5% sample of trips: centres and cost."""
    w = Workload(spark, data_dir)
    sample = sample_rows(w.trips, fraction, seed)
    pts = _band_points(w.clean_of(sample))
    start = hashed_starts(pts, ["band"], k, seed)
    return _kmeans_frame(spark, fit_kmeans(pts, ["band"], start, max_moves), "band")


def band_segments(spark: SparkSession, data_dir: str, k: int = 30, fraction: float = BAND_SAMPLE_FRACTION,
                  seed: int = DEFAULT_SEED, max_moves: int = 20) -> DataFrame:
    """Sampled pickups per band labelled with their k-means segment, for the map.

    One row per sampled clean pickup: its band, label, segment centre and the
    band's clustering cost.
    """
    w = Workload(spark, data_dir)
    clean = w.clean_of(sample_rows(w.trips, fraction, seed)).select(
        "trip_id", hour_band("hour").alias("band"),
        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))
    start = hashed_starts(clean, ["band"], k, seed)
    result = fit_kmeans(clean, ["band"], start, max_moves)
    model = _kmeans_frame(spark, result, "band")
    band_cost = model.groupBy("band").agg(F.sum("cost").alias("band_cost"))
    packed = model.groupBy("band").agg(
        F.sort_array(F.collect_list(F.struct("cluster", F.col("lng").alias("cx"), F.col("lat").alias("cy"))))
        .alias("c"))
    centres = F.transform("c", lambda e: F.struct(e["cx"].alias("cx"), e["cy"].alias("cy")))
    labelled = (clean.join(F.broadcast(packed.join(band_cost, "band")), "band")
                .withColumn("near", nearest_of(centres, F.col("x"), F.col("y"))))
    c = F.col("c")[F.col("near.cluster")]
    return labelled.select(
        "band", band_label("band").alias("band_label"), "trip_id",
        F.col("x").alias("lng"), F.col("y").alias("lat"), F.col("near.cluster").alias("cluster"),
        c["cx"].alias("centre_lng"), c["cy"].alias("centre_lat"), "band_cost")


# ------------------------------------------------------------------ mixtures

def slot_mixture_fixed_start(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES,
                             rounds: int = 10) -> DataFrame:
    """Six-component mixture per slot from the default centres, ten EM rounds."""
    clean = Workload(spark, data_dir).clean()
    pts = clean.select((F.col("weekday") * 24 + F.col("hour")).cast("bigint").alias("gid"),
                       F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))
    slots = [r["gid"] for r in pts.select("gid").distinct().collect()]
    k = len(centres)
    base = MixtureParams(np.full(k, 1.0 / k), np.asarray(centres, dtype=float),
                         np.tile(np.eye(2) * FIXED_START_VARIANCE, (k, 1, 1)))
    start = {g: MixtureParams(base.weight.copy(), base.mean.copy(), base.cov.copy()) for g in slots}
    fit = fit_mixtures(pts, start, max_rounds=rounds, tol=None)
    params = spark.createDataFrame(params_rows(fit), PARAMS_SCHEMA)
    return params.select(
        (F.col("gid") / 24).cast("int").alias("weekday"), (F.col("gid") % 24).cast("int").alias("hour"),
        "cluster", "weight", "lng", "lat", "var_lng", "cov", "var_lat", "log_likelihood",
    ).orderBy("weekday", "hour", "cluster")


def fit_group_mixtures(points: DataFrame, k: int, seed: int, max_rounds: int = 100, tol: float = 0.01):
    """Mixture per gid with up to k components started on hashed distinct points.

    A group gets k components, or one for each distinct point if there are fewer. Starting covariances are the group's own variances.
    """
    spark = points.sparkSession
    sizes = {int(r["gid"]): r for r in points.groupBy("gid").agg(
        F.count("*").alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")).collect()}
    starts = hashed_starts(points, ["gid"], k, seed)
    start = {}
    for (g,), means in starts.items():
        info = sizes[int(g)]
        kk = len(means)
        var = np.array([max(info["vx"] or 0.0, 1e-10), max(info["vy"] or 0.0, 1e-10)])
        start[int(g)] = MixtureParams(np.full(kk, 1.0 / kk), means, np.tile(np.diag(var), (kk, 1, 1)))
    fit = fit_mixtures(points, start, max_rounds=max_rounds, tol=tol)
    return fit, spark.createDataFrame(params_rows(fit), PARAMS_SCHEMA)


def _slot_points(clean: DataFrame) -> DataFrame:
    return clean.select((F.col("weekday") * 24 + F.col("hour")).cast("bigint").alias("gid"),
                        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"),
                        "weekday", "hour", "pickup_longitude", "pickup_latitude", "score")


def _band_gid_points(clean: DataFrame) -> DataFrame:
    return clean.select(hour_band("hour").cast("bigint").alias("gid"),
                        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"),
                        hour_band("hour").alias("band"), "pickup_longitude", "pickup_latitude",
                        "score")


def fit_slot_mixtures(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Full-covariance mixture (up to k=1000 components) per slot on all clean pickups."""
    pts = _slot_points(Workload(spark, data_dir).clean())
    _fit, params = fit_group_mixtures(pts, k, seed)
    return params.select((F.col("gid") / 24).cast("int").alias("weekday"),
                         (F.col("gid") % 24).cast("int").alias("hour"), *PARAMS_SCHEMA.names[1:])


def fit_band_mixtures(spark: SparkSession, data_dir: str, k: int = 1000, fraction: float = BAND_SAMPLE_FRACTION,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Mixture per four-hour band, weekdays pooled, on a 0.5% sample of trips."""
    w = Workload(spark, data_dir)
    pts = _band_gid_points(w.clean_of(sample_rows(w.trips, fraction, seed)))
    _fit, params = fit_group_mixtures(pts, k, seed)
    return params.select(F.col("gid").cast("int").alias("band"), *PARAMS_SCHEMA.names[1:])


def mine_hotspots(points: DataFrame, keys: list[str], k: int, seed: int) -> DataFrame:
    """Fit a mixture per group on all its trips, label every trip, score and outline each cluster.

    The points are stored before the first of many passes over them, and the labels before scores and outlines are
    taken from them, so trips are cleaned and labelled once.
    """
    points = stored(points, "pickups")
    fit, _params = fit_group_mixtures(points, k, seed)
    labelled = label_points(points, fit.params, [*keys, "pickup_longitude", "pickup_latitude", "score"])
    return score_and_outline(stored(labelled, "labelled-pickups"), keys)


def mine_slot_hotspots(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """The main mining job: clean, fit a mixture of ``k`` components per slot, label, score, outline."""
    return mine_hotspots_from_clean(Workload(spark, data_dir).clean(), k, seed)


def mine_hotspots_from_clean(clean: DataFrame, k: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Scored hulls of every slot's mixture components, from clean trips."""
    return mine_hotspots(_slot_points(clean), ["weekday", "hour"], k, seed)


def mine_band_hotspots(spark: SparkSession, data_dir: str, k: int = 1000, fraction: float = BAND_SAMPLE_FRACTION,
                       seed: int = DEFAULT_SEED, n: int = TOP_N) -> DataFrame:
    """Sample 0.5% of trips, fit a mixture per band and keep its ten best hulls."""
    return band_hotspots(Workload(spark, data_dir), k, fraction, seed, n)


def band_hotspots(w: Workload, k: int = 1000, fraction: float = BAND_SAMPLE_FRACTION, seed: int = DEFAULT_SEED, n: int = TOP_N) -> DataFrame:
    """The ``n`` best scored hulls of each band's mixture, fitted on a sample of the workload's trips."""
    pts = _band_gid_points(w.clean_of(sample_rows(w.trips, fraction, seed)))
    return mine_hotspots(pts, ["band"], k, seed).where(F.col("rank") <= n)


# The sweep grid: trips per fit and components per fit.
SWEEP_SIZES = [1, 10, 100, 1000, 10000, 100000]
SWEEP_KS = [5, 25, 50, 100, 500, 1000]


def mixture_sweep(spark: SparkSession, data_dir: str, sizes=SWEEP_SIZES, ks=SWEEP_KS,
                  seed: int = DEFAULT_SEED, max_rounds: int = 100, tol: float = 0.01) -> DataFrame:
    """Fit and apply a mixture for every (n trips, k components) pair.

    The n trips are the first n clean trips in a seeded hash order (nested:
    smaller n are prefixes of larger). All fits run together as groups of one
    distributed EM. Reports components fitted, components used by the hard
    labels, log-likelihood and rounds.
    """
    clean = Workload(spark, data_dir).clean()
    largest = max(sizes)
    ordered = (clean.select("trip_id", "pickup_longitude", "pickup_latitude",
                            F.xxhash64(F.lit(seed), *[F.col(c) for c in clean.columns]).alias("h"))
               .orderBy("h", "trip_id").limit(largest))
    # At most max(sizes) rows, a bound set by the parameters.
    ranked = ordered.withColumn("rank", F.row_number().over(Window.orderBy("h", "trip_id")))
    grid = [(i * len(ks) + j, n, kk) for i, n in enumerate(sizes) for j, kk in enumerate(ks)]
    # Each trip joins every (n, k) fit whose first n trips include it.
    cells = F.array(*[F.struct(F.lit(g).cast("bigint").alias("gid"), F.lit(n).cast("bigint").alias("n"))
                      for g, n, _k in grid])
    pts = ranked.select(
        F.explode(F.filter(cells, lambda c: F.col("rank") <= c["n"])).alias("cell"),
        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"),
    ).select(F.col("cell.gid").alias("gid"), "x", "y")
    # The ranking above runs in one task (at most max(sizes) rows); spread its
    # output so that the fits and the labelling use every core.
    pts = pts.repartition(spark.sparkContext.defaultParallelism).persist()
    starts_all = hashed_starts(pts, ["gid"], max(ks), seed)
    sizes_rows = {int(r["gid"]): r for r in pts.groupBy("gid").agg(
        F.count("*").alias("rows"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")).collect()}
    start = {}
    for gid, n, kk in grid:
        if (gid,) not in starts_all:
            continue
        means = starts_all[(gid,)][:kk]
        info = sizes_rows[gid]
        var = np.array([max(info["vx"] or 0.0, 1e-10), max(info["vy"] or 0.0, 1e-10)])
        m = len(means)
        start[gid] = MixtureParams(np.full(m, 1.0 / m), means, np.tile(np.diag(var), (m, 1, 1)))
    fit = fit_mixtures(pts, start, max_rounds=max_rounds, tol=tol)
    labelled = label_points(pts, fit.params, ["gid"])
    used = labelled.groupBy("gid").agg(F.countDistinct("cluster").alias("clusters_used"))
    rows = [(gid, n, kk, fit.params[gid].k if gid in fit.params else 0, int(fit.n.get(gid, 0)),
             float(fit.log_likelihood.get(gid, 0.0)), int(fit.iterations.get(gid, 0)))
            for gid, n, kk in grid]
    summary = spark.createDataFrame(
        rows, "gid long, n long, k int, components int, trips long, log_likelihood double, iterations int")
    out = (summary.join(used, "gid", "left")
           .select("n", "k", "trips", "components",
                   F.coalesce("clusters_used", F.lit(0)).cast("bigint").alias("clusters_used"),
                   "log_likelihood", "iterations")
           .orderBy("n", "k"))
    return out
