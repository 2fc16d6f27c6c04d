"""Nearest-neighbour searches: the closest region edge, and the closest outline however far it is.

Both pair points with candidates through grid cells, so every join is an equi-join on a cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.geometry import EARTH_RADIUS_M, edges_from_pairs
from curbside.functions.numeric import finite
from curbside.operators.containment import box_touches
from curbside.operators.joins import broadcast_if_small
from curbside.operators.outlines import least_distances
from curbside.session import stored

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
# Search distances start here and grow by this factor until a search covers the globe.
FIRST_REACH_DEG, WIDENING = 0.01, 4


def _edge_distance(e: Column, x: Column, y: Column) -> Column:
    """Plain distance in degrees; exact at the edge's ends, so edges that meet there tie."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    along = F.coalesce(F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    px = F.when(along <= 0, e["x1"]).when(along >= 1, e["x2"]).otherwise(e["x1"] + along * dx)
    py = F.when(along <= 0, e["y1"]).when(along >= 1, e["y2"]).otherwise(e["y1"] + along * dy)
    return F.sqrt((x - px) * (x - px) + (y - py) * (y - py))


def region_edge_cells(regions: DataFrame, reach_deg: float, cell_deg: float) -> DataFrame:
    """Per grid cell (cx, cy), the region edges (holes' edges too) that may be within ``reach_deg`` of a point in it."""
    rings = regions.select("region_code", F.explode(F.flatten("polygons")).alias("pts"))
    ends = rings.select("region_code", F.explode(edges_from_pairs("pts")).alias("e")).select(
        "region_code", F.array_sort(F.array(F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y")),
                                            F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y")))).alias("p"))
    # Both neighbours of a shared border hold its edges in one direction, so their distances are equal.
    e = F.struct("region_code", F.col("p")[0]["x"].alias("x1"), F.col("p")[0]["y"].alias("y1"),
                 F.col("p")[1]["x"].alias("x2"), F.col("p")[1]["y"].alias("y2"))
    edges = ends.select(e.alias("e"))
    c, reach = F.lit(cell_deg), F.lit(reach_deg * (1 + 1e-9) + 1e-12)

    def cells(a: str, b: str) -> Column:
        return F.explode(F.sequence(F.floor((F.least(a, b) - reach) / c), F.floor((F.greatest(a, b) + reach) / c)))

    keyed = edges.select("e", cells("e.x1", "e.x2").alias("cx")).select("e", "cx", cells("e.y1", "e.y2").alias("cy"))
    box = (F.col("cx") * c - reach, F.col("cy") * c - reach, (F.col("cx") + 1) * c + reach, (F.col("cy") + 1) * c + reach)
    return keyed.where(box_touches(F.col("e"), *box)).groupBy("cx", "cy").agg(F.collect_set("e").alias("edges"))


def with_nearest_edge(points: DataFrame, regions: DataFrame, lng: str, lat: str, reach_deg: float,
                      out: str = "nearest") -> DataFrame:
    """The points within ``reach_deg`` of a region's edge, with ``out``: struct<distance_deg, region_code>.

    Points inside a region count as well. Regions at the same distance (to 1e-12 degrees) tie, and the smallest code
    wins. Null and NaN positions give no row.
    """
    cell_deg = max(reach_deg, FIRST_REACH_DEG)
    table = broadcast_if_small(region_edge_cells(regions, reach_deg, cell_deg))
    x, y = finite(F.col(lng)), finite(F.col(lat))
    keyed = points.withColumn("_cx", F.floor(x / F.lit(cell_deg))).withColumn("_cy", F.floor(y / F.lit(cell_deg)))
    paired = keyed.join(table, (F.col("_cx") == table["cx"]) & (F.col("_cy") == table["cy"]))
    found = F.array_min(F.transform("edges", lambda e: F.struct(
        F.round(_edge_distance(e, x, y), 12).alias("rounded"), e["region_code"].alias("region_code"),
        _edge_distance(e, x, y).alias("distance_deg"))))
    result = paired.withColumn("_found", found).where(F.col("_found.distance_deg") <= reach_deg)
    nearest = F.struct(F.col("_found.distance_deg").alias("distance_deg"), F.col("_found.region_code").alias("region_code"))
    return result.withColumn(out, nearest).drop("_cx", "_cy", "cx", "cy", "edges", "_found")


def nearest_outline_m(points: DataFrame, outlines: DataFrame, keys: list[str]) -> DataFrame:
    """Metres from each point to the nearest outline with the same ``keys``, 0 inside or on one.

    ``points`` has the keys, ``x`` and ``y``; ``outlines`` the keys, ``ring`` and its bounds. Returns the keys, ``x``, ``y``
    and ``distance_m`` for every point row whose keys have an outline.

    The search widens in rounds. A round pairs each open point with the outlines whose bounds lie within the round's
    reach; if the nearest of them is closer than the reach, no other outline can be closer and the point is done. Most
    points are done in the first round, so only remote ones meet many outlines.
    """
    numbered = points.join(outlines.select(*keys).distinct(), keys, "left_semi")
    open_points = stored(numbered.select(F.monotonically_increasing_id().alias("point"), *keys, "x", "y"), "open-points")
    shapes = outlines.select(*keys, "min_lng", "min_lat", "max_lng", "max_lat", "ring")
    done, reach = None, FIRST_REACH_DEG
    while True:
        everywhere = reach >= 360
        if everywhere:
            best = least_distances(open_points, shapes, keys)
        else:
            c = F.lit(reach)
            span = lambda low, high: F.sequence(F.floor((F.col(low) - c) / c), F.floor((F.col(high) + c) / c))
            cells = shapes.select("*", F.explode(span("min_lng", "max_lng")).alias("cx")).select("*", F.explode(span("min_lat", "max_lat")).alias("cy"))
            keyed = open_points.withColumn("cx", F.floor(F.col("x") / c)).withColumn("cy", F.floor(F.col("y") / c))
            best = least_distances(keyed, cells, [*keys, "cx", "cy"])
        judged = open_points.join(best, "point", "left")
        # A degree of longitude is shortest at the end of the reach that is nearer to a pole.
        shortest = F.cos(F.radians(F.least(F.abs("y") + reach, F.lit(90.0)))) * (METRES_PER_DEGREE * 0.999 * min(reach, 90.0))
        closed = F.lit(True) if everywhere else F.coalesce(F.col("distance_m") <= shortest, F.lit(False))
        judged = stored(judged.withColumn("closed", closed), "judged-points")
        found = judged.where("closed").select(*keys, "x", "y", "distance_m")
        done = found if done is None else done.unionByName(found)
        open_points = judged.where("NOT closed").select("point", *keys, "x", "y")
        if everywhere or open_points.isEmpty():
            return done
        reach *= WIDENING
