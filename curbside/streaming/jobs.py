"""Continuous versions of the cleaning, demand, funnel, lateness and answering jobs.

Records are read as a file stream in arrival order. Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left
off without losing or repeating records: file sinks are exactly-once, and
``foreachBatch`` writers overwrite a folder named after the batch id, so a
replayed batch replaces its own output.

The ``*_job`` functions start a query and return it; the ``(spark,
data_dir)`` functions run one to completion over the files present
(``availableNow``) and return the result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from curbside.operators.cleaning import DEFAULT_CONFIG, CleaningConfig, cumulative_rules, enrich, passes_all, STAGES
from curbside.operators.containment import RegionIndex
from curbside.plans.recommend import prepare, recommend_frame
from curbside.plans.serving import published_frame
from curbside.schema import CLEAN_COLUMNS, REQUEST_SCHEMA, TRIP_SCHEMA
from curbside.session import fresh_work_dir, stored
from curbside.sources.tables import Tables, conform

LATE_AFTER_HOURS = 24


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A parquet file stream from a landing folder, or from one file.

    A single file is watched through a glob pattern with its folder as the
    base path (the file source treats a plain file path as its own base).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        reader = reader.option("basePath", os.path.dirname(path))
        path = path + "*"
    return conform(reader.parquet(path), schema)


def _start(df: DataFrame, sink: str, checkpoint: str, once: bool, fmt: str = "parquet",
           mode: str = "append") -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start(sink)


def _start_batches(df: DataFrame, fn, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def clean_stream_job(trips: DataFrame, regions: RegionIndex, sink: str, checkpoint: str, once: bool = True,
                     config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Append every arriving row that passes the rules to the clean table."""
    clean = enrich(trips, regions, config).where(passes_all(config)).select(*CLEAN_COLUMNS)
    return _start(clean, sink, checkpoint, once)


def slot_demand_stream_job(trips: DataFrame, regions: RegionIndex, sink: str, checkpoint: str,
                           once: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Running trips and summed score per slot; the result table is rewritten each batch."""
    clean = enrich(trips, regions, config).where(passes_all(config))
    counts = clean.groupBy("weekday", "hour").agg(F.count("*").alias("trips"), F.sum("score").alias("score_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return _start_batches(counts, write, checkpoint, once, mode="complete")


def funnel_stream_job(trips: DataFrame, regions: RegionIndex, sink: str, checkpoint: str,
                      once: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Running cleaning funnel over all records received."""
    enriched = enrich(trips, regions, config)
    counts = enriched.agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(cumulative_rules(config))])

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(s).alias("stage"), F.col(f"n{i}").alias("rows"))
            for i, s in enumerate(STAGES)])
        batch.select(F.inline(entries)).write.mode("overwrite").parquet(sink)

    return _start_batches(counts, write, checkpoint, once, mode="complete")


def late_records_stream_job(trips: DataFrame, sink: str, checkpoint: str, once: bool = True,
                            late_after_hours: float = LATE_AFTER_HOURS) -> StreamingQuery:
    """Append an alert row for every record received over a day after its trip ended."""
    ended = F.greatest("tpep_pickup_datetime", "tpep_dropoff_datetime")
    lag_hours = F.timestamp_diff("MICROSECOND", ended, F.col("received_at")) / F.lit(3_600_000_000.0)
    late = trips.select("trip_id", "received_at", "tpep_pickup_datetime", lag_hours.alias("lag_hours")).where(
        F.col("lag_hours") > F.lit(float(late_after_hours)))
    return _start(late, sink, checkpoint, once)


def hourly_pickups_stream_job(trips: DataFrame, regions: RegionIndex, sink: str, checkpoint: str,
                              once: bool = True, delay: str = "2 hours",
                              config: CleaningConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Valid pickups per calendar hour of pickup time, dropping records later than the watermark.

    A window is written once the watermark passes its end (append mode).
    """
    clean = enrich(trips, regions, config).where(passes_all(config))
    # Watermarks need a TIMESTAMP; the wall-clock value is carried through the
    # session time zone and cast back for output.
    timed = clean.select(F.col("tpep_pickup_datetime").cast("timestamp").alias("event_time"))
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count("*").alias("pickups"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"), "pickups"))
    return _start(counts, sink, checkpoint, once)


def recommend_stream_job(requests: DataFrame, published: DataFrame, sink: str, checkpoint: str,
                         once: bool = True, dedupe_delay: str = "1 hour") -> StreamingQuery:
    """Answer each request once, at its first arrival, against a fixed published table.

    Repeats of a request carry the same requested_at, so de-duplication on
    (request_id, requested_at) under a watermark keeps bounded state.
    """
    timed = requests.withColumn("_event_time", F.col("requested_at").cast("timestamp"))
    firsts = (timed.withWatermark("_event_time", dedupe_delay)
              .dropDuplicates(["request_id", "_event_time"]).drop("_event_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = prepare(batch, dedupe=False).where("valid")
        recommend_frame(valid, published).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _start_batches(firsts, write, checkpoint, once)


# ------------------------------------------------ runs over a data folder

def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, Tables(spark, data_dir).path("taxi_trips"), TRIP_SCHEMA)


def _regions(spark: SparkSession, data_dir: str) -> RegionIndex:
    return RegionIndex(Tables(spark, data_dir).region_shapes())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-clean the trip records into a fresh sink and return the sink's rows."""
    work = fresh_work_dir(spark, "stream-clean")
    _run(clean_stream_job(_trip_stream(spark, data_dir), _regions(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink").select(*CLEAN_COLUMNS)


def stream_slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running valid pickups and score per slot, after all records arrived."""
    work = fresh_work_dir(spark, "stream-slots")
    _run(slot_demand_stream_job(_trip_stream(spark, data_dir), _regions(spark, data_dir), f"{work}/result",
                                f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/result").select("weekday", "hour", "trips", "score_sum")


def stream_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel maintained over the record stream."""
    work = fresh_work_dir(spark, "stream-funnel")
    _run(funnel_stream_job(_trip_stream(spark, data_dir), _regions(spark, data_dir), f"{work}/result",
                           f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/result").select("position", "stage", "rows")


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived more than a day after their trip ended."""
    work = fresh_work_dir(spark, "stream-late")
    _run(late_records_stream_job(_trip_stream(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink").select("trip_id", "received_at", "tpep_pickup_datetime", "lag_hours")


def stream_hourly_pickups_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per calendar hour; windows closed by the watermark."""
    work = fresh_work_dir(spark, "stream-hourly")
    _run(hourly_pickups_stream_job(_trip_stream(spark, data_dir), _regions(spark, data_dir), f"{work}/sink",
                                   f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink").select("window_start", "window_end", "pickups")


def stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the request stream against the published hotspots."""
    tables = Tables(spark, data_dir)
    work = fresh_work_dir(spark, "stream-recommend")
    published = stored(published_frame(tables.mined_hotspots()).drop("wkt"), "published")
    reqs = read_stream(spark, tables.path("ride_requests"), REQUEST_SCHEMA)
    _run(recommend_stream_job(reqs, published, f"{work}/sink", f"{work}/checkpoint"))
    cols = ["request_id", "rank", "id", "score", "distance_m", "lng", "lat", "letter", "directions_url"]
    try:
        return spark.read.parquet(f"{work}/sink").select(*cols)
    except AnalysisException:
        # No micro-batch produced answers.
        return spark.createDataFrame([], "request_id bigint, rank int, id bigint, score double, distance_m double, "
                                         "lng double, lat double, letter string, directions_url string")
