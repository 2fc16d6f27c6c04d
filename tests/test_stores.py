"""Stored tables: ingest, incremental restarts, serving-table merges and streams."""

import tempfile

import pytest
from pyspark.sql import functions as F

from curbside.plans.context import Workload
from curbside.plans.serving import published_frame, upsert
from curbside.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_equals_publish_and_is_idempotent(spark, odd_dir):
    mined = Workload(spark, odd_dir).tables.mined_hotspots()
    store = tempfile.mkdtemp(prefix="upsert-")
    upsert(spark, mined, store, max_runs=1)
    final = upsert(spark, mined, store)
    cols = ["id", "weekday", "hour", "score", "wkt"]
    expected = _rows(published_frame(mined), cols)
    assert _rows(final, cols) == expected
    # merging a run again changes nothing
    from curbside.plans.serving import merge_run, _run_key
    first_run = sorted(r[0] for r in mined.select("run_at").distinct().collect())[-1]
    merge_run(spark, store, mined.where(F.col("run_at") == first_run), _run_key(first_run))
    assert _rows(spark.read.parquet(f"{store}/table"), cols) == expected


def test_stream_clean_resumes_without_loss_or_duplicates(spark, small_dir):
    w = Workload(spark, small_dir)
    src = tempfile.mkdtemp(prefix="landing-")
    trips = w.tables.trips()
    # Two arrival files, the second written after the first run.
    ordered = trips.withColumn("part", F.when(F.col("received_at") < "2016-07-01", 0).otherwise(1))
    ordered.where("part = 0").drop("part").write.mode("overwrite").parquet(f"{src}/a")
    work = tempfile.mkdtemp(prefix="stream-")
    from curbside.schema import TRIP_SCHEMA
    stream = jobs.read_stream(spark, f"{src}/*", TRIP_SCHEMA)
    q = jobs.clean_stream_job(stream, w.regions, f"{work}/sink", f"{work}/ckpt")
    q.awaitTermination()
    ordered.where("part = 1").drop("part").write.mode("overwrite").parquet(f"{src}/b")
    stream = jobs.read_stream(spark, f"{src}/*", TRIP_SCHEMA)
    q = jobs.clean_stream_job(stream, w.regions, f"{work}/sink", f"{work}/ckpt")
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/sink")
    cols = ["trip_id", "received_at", "score"]
    assert _rows(got, cols) == _rows(w.clean(), cols)


def test_csv_trips_read_with_fixed_schema(spark, small_dir):
    from curbside.sources.tables import read_trips

    parquet = read_trips(spark, f"{small_dir}/taxi_trips.parquet")
    path = tempfile.mkdtemp(prefix="csv-") + "/trips"
    parquet.write.option("header", True).csv(path)
    back = read_trips(spark, path, fmt="csv")
    assert back.schema == parquet.schema
    cols = ["trip_id", "tpep_pickup_datetime", "passenger_count", "trip_distance", "total_amount"]
    assert _rows(back.na.fill(-1.0, ["trip_distance"]), cols) == _rows(parquet.na.fill(-1.0, ["trip_distance"]), cols)
    # Made-up malformed record: unreadable values become null.
    bad = tempfile.mkdtemp(prefix="csv-bad-") + "/t.csv"
    with open(bad, "w") as fh:
        fh.write("trip_id,passenger_count,trip_distance,tpep_pickup_datetime\n7,two,1.5x,not a time\n")
    row = read_trips(spark, bad, fmt="csv").first()
    assert row["trip_id"] == 7 and row["passenger_count"] is None and row["trip_distance"] is None
    assert row["tpep_pickup_datetime"] is None and row["received_at"] is None


def _run(spark, run_at, rows):
    import datetime
    return spark.createDataFrame(
        [(datetime.datetime(2016, 1, run_at), weekday, 5, score, vertices) for weekday, score, vertices in rows],
        "run_at timestamp_ntz, weekday int, hour int, score double, vertices array<array<double>>")


SQUARE = [[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_a_weekday_without_valid_hotspots_is_emptied(spark, zone):
    from curbside.plans.serving import publish_to, upsert

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        old = _run(spark, 1, [(0, 1.0, SQUARE), (1, 2.0, SQUARE)])
        new = _run(spark, 2, [(0, 3.0, [])])
        work = tempfile.mkdtemp(prefix="publish-")
        publish_to(spark, old, f"{work}/table", f"{work}/rejected")
        published = publish_to(spark, new, f"{work}/table", f"{work}/rejected")
        assert [r["weekday"] for r in published.collect()] == [1]
        merged = upsert(spark, old.unionByName(new), tempfile.mkdtemp(prefix="upsert-"))
        assert [r["weekday"] for r in merged.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
