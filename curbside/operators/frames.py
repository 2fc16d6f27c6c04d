"""Small DataFrame helpers shared by the jobs and useful on their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_group(df: DataFrame, **keys) -> DataFrame:
    """Equality slice by slot, band or cluster: ``select_group(df, weekday=0, hour=8)``."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in keys.items()], F.lit(True))
    return df.where(cond)


def cluster_points(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Narrow labelled trips to position, cluster label and score."""
    return assigned.select(*(keys or []), "pickup_longitude", "pickup_latitude", "cluster", "score")


def with_features(df: DataFrame, cols: tuple[str, ...] = ("pickup_latitude", "pickup_longitude"),
                  out: str = "features") -> DataFrame:
    """Pack coordinate columns into an MLlib vector, for use with ``pyspark.ml`` estimators."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def take_trips(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """n rows; with ``order_by`` the same n rows on every run (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def combine_results(*frames: DataFrame) -> DataFrame:
    """Concatenate per-group results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def cluster_centers(model: DataFrame, keys: list[str]) -> DataFrame:
    """Centre coordinates per group and cluster from a model table."""
    return model.select(*keys, "cluster", "lng", "lat").orderBy(*keys, "cluster")
