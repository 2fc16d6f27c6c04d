"""Stored frames: equal to what was stored, without leftovers of the way there."""

import time

from curbside.session import stored


def _shuffle_files(spark) -> int:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return sum("shuffle" in files.apply(number).getName() for number in range(files.size()))


def test_storing_keeps_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = stored(spark.range(1000).repartition(4, "id"), "numbers")
    deadline = time.monotonic() + 10
    while _shuffle_files(spark) > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
    assert kept.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
