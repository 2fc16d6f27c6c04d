"""Service-region outlines from GeoJSON features.

Each ``region_shapes`` row holds one GeoJSON Feature whose geometry is a
``Polygon`` or ``MultiPolygon`` of ``[lng, lat]`` rings (first ring outer,
later rings holes). A Polygon is treated as a MultiPolygon of one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEATURE = (
    "struct<type: string, properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>"
)
_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def parse_regions(region_shapes: DataFrame) -> DataFrame:
    """One row per feature: region_code, region_name, geometry_type, polygons.

    ``polygons`` is part > ring > point > [lng, lat]; it is null when the
    geometry is neither Polygon nor MultiPolygon. ``region_name`` is the
    feature's ``properties.region_name``, verbatim.
    """
    feat = F.from_json("geojson", _FEATURE)
    gtype = feat["geometry"]["type"]
    coords = feat["geometry"]["coordinates"]
    polygons = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
    )
    return region_shapes.select(
        "region_code",
        feat["properties"]["region_name"].alias("region_name"),
        gtype.alias("geometry_type"),
        polygons.alias("polygons"),
    )


def valid_regions(region_shapes: DataFrame) -> DataFrame:
    """Parsed regions whose geometry is a Polygon or MultiPolygon."""
    return parse_regions(region_shapes).where(F.col("polygons").isNotNull())


def rejected_regions(region_shapes: DataFrame) -> DataFrame:
    """Features that are not polygons, with the geometry type found."""
    return (
        parse_regions(region_shapes)
        .where(F.col("polygons").isNull())
        .select("region_code", "geometry_type")
    )


def region_vertices(region_shapes: DataFrame) -> DataFrame:
    """One row per vertex of every ring, closing vertex included.

    polygon is the 0-based part, ring 0 the outer ring and 1.. the holes in
    file order, point the 0-based position in the ring as written.
    """
    parts = valid_regions(region_shapes).select(
        "region_code", "region_name", F.posexplode("polygons").alias("polygon", "rings")
    )
    rings = parts.select(
        "region_code", "region_name", "polygon", F.posexplode("rings").alias("ring", "pts")
    )
    pts = rings.select(
        "region_code", "region_name", "polygon", "ring", F.posexplode("pts").alias("point", "xy")
    )
    return pts.select(
        "region_code",
        "region_name",
        F.col("polygon").cast("int"),
        F.col("ring").cast("int"),
        F.col("point").cast("int"),
        F.col("xy")[0].alias("lng"),
        F.col("xy")[1].alias("lat"),
    )
