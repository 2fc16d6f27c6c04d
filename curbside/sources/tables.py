"""Readers with fixed schemas.

Every reader conforms the file to the documented schema by column name: a
column stored with another type is converted with ``try_cast`` (a value that
cannot be read as the target type becomes null) and a missing column is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schema import (
    MINED_HOTSPOT_SCHEMA,
    REGION_SHAPES_SCHEMA,
    REQUEST_SCHEMA,
    TRIP_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, converting mismatched types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` (parquet, or headered CSV with every column as text)."""
    if fmt == "csv":
        # Without a schema, columns are text and take their names from the header.
        raw = spark.read.option("header", True).csv(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema)


def read_headed_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read all CSV files under ``path``, each by the names in its own header line.

    Files may order their columns differently, or lack some, which are then null. Names match without regard to case and
    surrounding white space. Files with equal headers are read together, so the plan grows with the number of
    different headers, not of files; a value that can't be read as its column's type is null.
    """
    # One path per published file: a short list.
    files = [row.path for row in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").collect()]
    reader = spark.read.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(files):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    result = conform(spark.createDataFrame([], T.StructType([])), schema)
    for header, same in sorted(by_header.items()):
        if header:
            result = result.unionByName(conform(reader.csv(same).toDF(*[name.strip().lower() for name in header]), schema))
    return result


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, TRIP_SCHEMA, fmt)


def read_region_shapes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REGION_SHAPES_SCHEMA)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, REQUEST_SCHEMA, fmt)


def read_mined_hotspots(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MINED_HOTSPOT_SCHEMA)


class Tables:
    """The four inputs: ``<name>.parquet`` files of a data folder, or explicit paths."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, paths: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.data_dir is None:
            raise ValueError(f"no path given for table {name!r}")
        return table_path(self.data_dir, name)

    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path("taxi_trips"))

    def region_shapes(self) -> DataFrame:
        return read_region_shapes(self.spark, self.path("region_shapes"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("ride_requests"))

    def mined_hotspots(self) -> DataFrame:
        return read_mined_hotspots(self.spark, self.path("mined_hotspots"))
