"""Revenue study: how total amount relates to duration, distance and passengers.

Each fit is a single grouped aggregate over the clean trips (the three
features are unpivoted into one ``feature`` column), so the study reads the
table once per output and never brings trip rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.numeric import integer_bin, short_decimal, unit_value
from curbside.operators.stats import FIT_COLUMNS, pearson, simple_fits
from curbside.plans.context import Workload

# The trip features studied, with the caption label of each.
FEATURES = ["trip_time", "trip_distance", "passenger_count"]
FEATURE_LABELS = {"trip_time": "Trip Time", "trip_distance": "Trip Distance",
                  "passenger_count": "Passenger count"}


def feature_points(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per clean row and feature: feature, x (double), y = total_amount."""
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in FEATURES
    ])
    return clean.select(*(extra or []), F.col("total_amount").alias("y"), F.inline(entries))


def binned_revenue_frame(clean: DataFrame) -> DataFrame:
    pts = feature_points(clean)
    return (pts.groupBy("feature", integer_bin("x").alias("bin"))
            .agg(F.sum("y").alias("revenue"), F.count("*").alias("trips")))


def raw_fits(clean: DataFrame) -> DataFrame:
    return simple_fits(feature_points(clean), ["feature"])


def unit_fits(clean: DataFrame) -> DataFrame:
    pts = feature_points(clean).withColumn("y", unit_value("y", "x"))
    return simple_fits(pts, ["feature"])


def binned_fits(clean: DataFrame) -> DataFrame:
    bins = binned_revenue_frame(clean).select(
        "feature", F.col("bin").cast("double").alias("x"), F.col("revenue").alias("y"))
    return simple_fits(bins, ["feature"])


def study_frame(clean: DataFrame) -> DataFrame:
    parts = [("raw", raw_fits(clean)), ("per_unit", unit_fits(clean)), ("binned", binned_fits(clean))]
    out = None
    for name, fits in parts:
        labelled = fits.select(F.lit(name).alias("fit"), "feature", *FIT_COLUMNS)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def correlation_frame(clean: DataFrame) -> DataFrame:
    """a, b, r, r_rounded for every ordered pair of the three features."""
    pairs = [(a, b) for a in FEATURES for b in FEATURES]
    aggs = [pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs]
    wide = clean.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs
    ])
    return wide.select(F.inline(entries)).select("a", "b", "r", F.bround("r", 2).alias("r_rounded"))


def captions_frame(study: DataFrame) -> DataFrame:
    label = F.element_at(F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.lit(FEATURE_LABELS[f]))]),
                         F.col("feature"))
    caption = F.concat(label, F.lit(", β="), short_decimal("slope"), F.lit(", r="), short_decimal("r"))
    return (study.where(F.col("slope").isNotNull() & F.col("r").isNotNull())
            .select("fit", "feature", caption.alias("caption")))


def binned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed revenue and trips per integer bin of each feature."""
    return binned_revenue_frame(Workload(spark, data_dir).clean()).orderBy("feature", "bin")


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of total amount on each feature separately."""
    return raw_fits(Workload(spark, data_dir).clean())


def unit_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit of revenue per unit of each feature on that feature."""
    return unit_fits(Workload(spark, data_dir).clean())


def binned_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted fit of each bin's summed revenue on the bin value."""
    return binned_fits(Workload(spark, data_dir).clean())


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 Pearson matrix of trip time, distance and passenger count."""
    return correlation_frame(Workload(spark, data_dir).clean())


def revenue_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, per-unit and binned fits of total amount on each feature."""
    return study_frame(Workload(spark, data_dir).clean())


def revenue_fit_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chart caption per fit, naming the rounded slope and correlation."""
    return captions_frame(study_frame(Workload(spark, data_dir).clean()))


def revenue_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted revenue of every clean trip under each simple fit."""
    clean = Workload(spark, data_dir).clean()
    # One row per feature: three rows whatever the data volume.
    fits = F.broadcast(raw_fits(clean).select("feature", "slope", "intercept"))
    pts = feature_points(clean, extra=["trip_id"])
    return pts.join(fits, "feature").select(
        "trip_id", "feature", "x", "y", (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted"))


def run_revenue_study(spark: SparkSession, w: Workload, output: str) -> DataFrame:
    """Write fits, binned revenue, correlation matrix and captions under ``output``."""
    clean = w.clean().persist()
    try:
        study = study_frame(clean)
        study.write.mode("overwrite").parquet(f"{output}/fits")
        binned_revenue_frame(clean).write.mode("overwrite").parquet(f"{output}/binned_revenue")
        correlation_frame(clean).write.mode("overwrite").parquet(f"{output}/correlation")
        stored = spark.read.parquet(f"{output}/fits")
        captions_frame(stored).write.mode("overwrite").parquet(f"{output}/captions")
    finally:
        clean.unpersist()
    return spark.read.parquet(f"{output}/fits")
