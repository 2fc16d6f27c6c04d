"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.session import stored


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows is planned from stored files that every
    executor can read, so a lost executor costs no recomputation.
    """
    return stored(frame, purpose)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
