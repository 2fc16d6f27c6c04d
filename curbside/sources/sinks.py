"""Writers for feature layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_json(geometry: Column, properties: Column) -> Column:
    """A GeoJSON Feature as JSON text from a geometry struct and a properties struct."""
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                              properties.alias("properties")))


def export_layer(df: DataFrame, geometry: Column, properties: Column, path: str) -> None:
    """Write one GeoJSON feature per row as text lines (a map layer)."""
    df.select(feature_json(geometry, properties).alias("value")).write.mode("overwrite").text(path)
