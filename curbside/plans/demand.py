"""Demand profiles: when and where trips start, raw and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.temporal import (
    band_label, hour_band, month_label, pickup_hour, pickup_weekday, weekday_name,
)
from curbside.operators.sampling import sample_rows
from curbside.operators.stats import pearson
from curbside.plans.context import Workload

DEMAND_SAMPLE_FRACTION = 0.05
DEFAULT_SEED = 42
# Relative accuracy of the percentile sketches: rank error about n / accuracy.
QUANTILE_ACCURACY = 10000


def _slot_counts(trips: DataFrame) -> DataFrame:
    return (trips.select(pickup_weekday("tpep_pickup_datetime").alias("weekday"),
                         pickup_hour("tpep_pickup_datetime").alias("hour"))
            .groupBy("weekday", "hour").agg(F.count("*").alias("trips")))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per pickup hour; hours without trips give no row."""
    trips = Workload(spark, data_dir).trips
    return (trips.select(pickup_hour("tpep_pickup_datetime").alias("hour"))
            .groupBy("hour").agg(F.count("*").alias("trips")).orderBy("hour"))


def slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per (weekday, hour) slot; empty slots give no row."""
    return _slot_counts(Workload(spark, data_dir).trips).orderBy("weekday", "hour")


def _slot_grid(spark: SparkSession) -> DataFrame:
    """All 168 (weekday, hour) pairs: a fixed-size frame."""
    return spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))


def _filled_profiles(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """weekday, hour, trips over the full 7 x 24 grid (missing slots are 0)."""
    counts = _slot_counts(trips)
    return (_slot_grid(spark).join(F.broadcast(counts), ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven rows: the 24 hourly counts of each weekday, aligned on hour."""
    grid = _filled_profiles(spark, Workload(spark, data_dir).trips)
    series = grid.groupBy("weekday").agg(
        F.sort_array(F.collect_list(F.struct("hour", "trips"))).alias("s"),
        F.sum("trips").alias("total"),
    )
    return series.select(
        "weekday",
        weekday_name("weekday").alias("weekday_name"),
        F.transform("s", lambda e: e["trips"]).alias("counts"),
        F.col("total").cast("bigint").alias("total"),
    ).orderBy("weekday")


def weekday_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between the hourly profiles of every ordered pair of weekdays."""
    grid = _filled_profiles(spark, Workload(spark, data_dir).trips)
    a = grid.select(F.col("weekday").alias("day_a"), "hour", F.col("trips").cast("double").alias("x"))
    b = grid.select(F.col("weekday").alias("day_b"), "hour", F.col("trips").cast("double").alias("y"))
    pairs = a.join(b, "hour")
    r = pairs.groupBy("day_a", "day_b").agg(pearson("x", "y").alias("r"))
    return r.select("day_a", "day_b", "r", F.bround("r", 2).alias("r_rounded")).orderBy("day_a", "day_b")


def band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and summed score per four-hour band."""
    clean = Workload(spark, data_dir).clean()
    return (clean.select(hour_band("hour").alias("band"), "score")
            .groupBy("band").agg(F.count("*").alias("trips"), F.sum("score").alias("score_sum"))
            .select("band", band_label("band").alias("band_label"), "trips", "score_sum")
            .orderBy("band"))


def slot_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: valid trips, summed score, revenue, mean duration and distance."""
    clean = Workload(spark, data_dir).clean()
    return clean.groupBy("weekday", "hour").agg(
        F.count("*").alias("trips"),
        F.sum("score").alias("score_sum"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_time").alias("mean_trip_time"),
        F.avg("trip_distance").alias("mean_distance"),
    ).orderBy("weekday", "hour")


def region_slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and summed score per region and slot."""
    clean = Workload(spark, data_dir).clean(keep_region_codes=True)
    return (clean.select(F.explode("region_codes").alias("region_code"), "weekday", "hour", "score")
            .groupBy("region_code", "weekday", "hour")
            .agg(F.count("*").alias("trips"), F.sum("score").alias("score_sum"))
            .orderBy("region_code", "weekday", "hour"))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per pickup zone code and each zone's share of all trips."""
    trips = Workload(spark, data_dir).trips
    counts = trips.groupBy("pickup_location_id").agg(F.count("*").alias("trips"))
    # The aggregate holds one row per zone code: a small frame, so a global
    # window over it is cheap.
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("pickup_location_id", "trips",
                         (F.col("trips") / total).alias("share")).orderBy("pickup_location_id")


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = DEMAND_SAMPLE_FRACTION,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random sample of raw trips, independent of partitioning."""
    return sample_rows(Workload(spark, data_dir).trips, fraction, seed)


def sampled_slot_demand(spark: SparkSession, data_dir: str, fraction: float = DEMAND_SAMPLE_FRACTION,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Slot demand estimated from a sample: kept rows / fraction."""
    sample = sample_rows(Workload(spark, data_dir).trips, fraction, seed)
    return (_slot_counts(sample)
            .select("weekday", "hour", (F.col("trips") / F.lit(fraction)).alias("estimated_trips"))
            .orderBy("weekday", "hour"))


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip time per slot."""
    clean = Workload(spark, data_dir).clean()
    q = F.percentile_approx("trip_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (clean.groupBy("weekday", "hour").agg(F.count("*").alias("n"), q.alias("q"))
            .select("weekday", "hour", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99"))
            .orderBy("weekday", "hour"))


def approx_revenue_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of total amount per service region."""
    clean = Workload(spark, data_dir).clean(keep_region_codes=True)
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (clean.select(F.explode("region_codes").alias("region_code"), "total_amount")
            .groupBy("region_code").agg(F.count("*").alias("n"), q.alias("q"))
            .select("region_code", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))
            .orderBy("region_code"))


def approx_distinct_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct trip ids per pickup month (HyperLogLog++)."""
    trips = Workload(spark, data_dir).trips
    return (trips.groupBy(month_label("tpep_pickup_datetime").alias("month"))
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("trip_id", rsd=0.01).alias("distinct_trips"))
            .orderBy("month"))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, as copies or corrections.

    Two aggregation levels instead of distinct counts: first per (trip_id,
    received_at), which collapses copies map-side, then per trip_id.
    """
    trips = Workload(spark, data_dir).trips
    per_version = trips.groupBy("trip_id", "received_at").agg(
        F.count("*").alias("n"),
        F.min("total_amount").alias("lo"),
        F.max("total_amount").alias("hi"),
        F.count("total_amount").alias("n_amount"),
    )
    per_trip = per_version.groupBy("trip_id").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("n_amount").alias("n_amount"),
    )
    some_null = (F.col("n_amount") > 0) & (F.col("n_amount") < F.col("rows"))
    changed = F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)) | some_null
    return per_trip.where(F.col("rows") > 1).select(
        "trip_id", F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"),
        "first_received", "last_received", changed.alias("amount_changed"),
    )


# Lag buckets: label and exclusive upper bound in hours (the last is open).
LAG_BUCKETS = [("under_1h", 1), ("1h_to_1d", 24), ("1d_to_7d", 24 * 7), ("over_7d", None)]


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup month and arrival-lag bucket.

    lag = received_at minus the later of pickup and drop-off (pickup when
    drop-off is null).
    """
    trips = Workload(spark, data_dir).trips
    ended = F.greatest("tpep_pickup_datetime", "tpep_dropoff_datetime")
    lag_us = F.timestamp_diff("MICROSECOND", ended, F.col("received_at"))
    bucket = None
    for label, hours in LAG_BUCKETS:
        if hours is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            cond = lag_us < F.lit(hours * 3_600_000_000)
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (trips.groupBy(month_label("tpep_pickup_datetime").alias("month"), bucket.alias("bucket"))
            .agg(F.count("*").alias("rows")).orderBy("month", "bucket"))


def region_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service region and weekday: the 24 hourly counts of valid pickups.

    One row per (region, weekday) with at least one clean pickup; counts[h]
    is the pickups of hour h (0 when none), total their sum. Lets the daily
    demand pattern of each region be compared with the others.
    """
    clean = Workload(spark, data_dir).clean(keep_region_codes=True)
    per_hour = (clean.select(F.explode("region_codes").alias("region_code"), "weekday", "hour")
                .groupBy("region_code", "weekday", "hour").agg(F.count("*").alias("n")))
    # At most 24 entries per (region, weekday).
    grouped = per_hour.groupBy("region_code", "weekday").agg(F.collect_list(F.struct("hour", "n")).alias("s"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(
        F.aggregate(F.filter("s", lambda e: e["hour"] == h), F.lit(0).cast("bigint"),
                    lambda acc, e: acc + e["n"]), F.lit(0).cast("bigint")))
    return grouped.select(
        "region_code", "weekday", weekday_name("weekday").alias("weekday_name"), counts.alias("counts"),
        F.aggregate("s", F.lit(0).cast("bigint"), lambda acc, e: acc + e["n"]).alias("total"),
    ).orderBy("region_code", "weekday")
