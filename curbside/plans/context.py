"""Shared inputs of one job: tables, the region index, enriched and clean trips."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.cleaning import DEFAULT_CONFIG, CleaningConfig, clean, enrich
from curbside.operators.containment import RegionIndex
from curbside.schema import CLEAN_COLUMNS
from curbside.sources.tables import Tables, read_region_shapes


_REGION_INDEXES: dict = {}


def region_index(spark: SparkSession, path: str) -> RegionIndex:
    """The region index of ``path``, built once per application.

    Region outlines are a small, fixed table read by nearly every job; its
    cached index (strip and cell tables) is reused instead of rebuilt.
    """
    import os
    stamp = os.path.getmtime(path) if os.path.exists(path) else None
    key = (spark.sparkContext.applicationId, path, stamp)
    if key not in _REGION_INDEXES:
        _REGION_INDEXES[key] = RegionIndex(read_region_shapes(spark, path))
    return _REGION_INDEXES[key]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that arrives in fewer partitions than the cluster has cores.

    A file written as one row group is read by a single task; every per-row
    step after it would then run on one core. Large inputs made of many
    files or row groups already have enough partitions and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Workload:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, config: CleaningConfig = DEFAULT_CONFIG,
                 paths: dict | None = None, clean_table: str | None = None):
        """``clean_table``: a stored clean table (``ingest`` output) to read
        instead of cleaning the raw trips again."""
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir, paths)
        self.config = config
        self.clean_table = clean_table

    @cached_property
    def trips(self) -> DataFrame:
        return spread(self.tables.trips())

    @cached_property
    def regions(self) -> RegionIndex:
        return region_index(self.spark, self.tables.path("region_shapes"))

    def enriched(self, keep_region_codes: bool = False) -> DataFrame:
        return enrich(self.trips, self.regions, self.config, keep_region_codes)

    def clean(self, keep_region_codes: bool = False) -> DataFrame:
        if self.clean_table:
            stored = self.spark.read.parquet(self.clean_table).select(*CLEAN_COLUMNS)
            if keep_region_codes:
                stored = self.regions.locate(stored, "pickup_longitude", "pickup_latitude")
            return stored
        return clean(self.trips, self.regions, self.config, keep_region_codes)

    def clean_of(self, trips: DataFrame, keep_region_codes: bool = False) -> DataFrame:
        """Clean another frame of trips (a sample, a batch) with these regions."""
        return clean(trips, self.regions, self.config, keep_region_codes)
