"""Planar and spherical geometry as Spark column expressions.

Coordinates are always (lng, lat) in degrees. Rings are arrays of points;
each ring is turned into an array of edges ``struct<x1, y1, x2, y2>`` (edge i
joins point i to point i+1, wrapping to point 0), so closed and open rings
give the same edges. Every test runs inside the JVM with higher-order array
functions; nothing here calls Python per row.

Exactness: boundary and collinearity tests snap coordinates to integer units
of 1e-7 degree (about 1 cm), so points that are collinear in decimal terms
are collinear here, independent of binary rounding of the decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.temporal import col, once

# Integer grid used for exact orientation tests: 1e-7 degree.
SNAP = 1e7
# Mean Earth radius in metres, used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609.344


def snap(c) -> Column:
    """Coordinate in integer units of 1e-7 degree (as an integral double)."""
    return F.rint(col(c) * F.lit(SNAP))


def edges_from_pairs(points) -> Column:
    """Edges of a ring given as array<array<double>> ([lng, lat] pairs).

    Each edge also carries its snapped coordinates sx1, sy1, sx2, sy2.
    """
    pts = col(points)
    n = F.size(pts)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            pts[i][0].alias("x1"),
            pts[i][1].alias("y1"),
            pts[F.pmod(i + 1, n)][0].alias("x2"),
            pts[F.pmod(i + 1, n)][1].alias("y2"),
            snap(pts[i][0]).alias("sx1"),
            snap(pts[i][1]).alias("sy1"),
            snap(pts[F.pmod(i + 1, n)][0]).alias("sx2"),
            snap(pts[F.pmod(i + 1, n)][1]).alias("sy2"),
        ),
    )


def edges_from_ring(ring) -> Column:
    """Edges of a ring given as array<struct<lng, lat>> (with snapped copies)."""
    pts = col(ring)
    n = F.size(pts)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            pts[i]["lng"].alias("x1"),
            pts[i]["lat"].alias("y1"),
            pts[F.pmod(i + 1, n)]["lng"].alias("x2"),
            pts[F.pmod(i + 1, n)]["lat"].alias("y2"),
            snap(pts[i]["lng"]).alias("sx1"),
            snap(pts[i]["lat"]).alias("sy1"),
            snap(pts[F.pmod(i + 1, n)]["lng"]).alias("sx2"),
            snap(pts[F.pmod(i + 1, n)]["lat"]).alias("sy2"),
        ),
    )


def crosses(e: Column, x: Column, y: Column) -> Column:
    """Does the eastward ray from (x, y) cross edge e? (half-open in y)"""
    spans = (e["y1"] > y) != (e["y2"] > y)
    x_at = e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return F.when(spans, x < x_at).otherwise(F.lit(False))


def on_edge(e: Column, X: Column, Y: Column) -> Column:
    """Is the snapped point (X, Y) on segment e? Exact on the 1e-7 degree grid.

    The bounds tests come first so that most edges are rejected cheaply.
    """
    X1, Y1, X2, Y2 = e["sx1"], e["sy1"], e["sx2"], e["sy2"]
    in_box = Y.between(F.least(Y1, Y2), F.greatest(Y1, Y2)) & X.between(F.least(X1, X2), F.greatest(X1, X2))
    cross = (X2 - X1) * (Y - Y1) - (Y2 - Y1) * (X - X1)
    return in_box & (cross == 0)


def odd_crossings(edges: Column, x: Column, y: Column) -> Column:
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != crosses(e, x, y))


def on_boundary(edges: Column, x: Column, y: Column) -> Column:
    X, Y = snap(x), snap(y)
    return F.exists(edges, lambda e: on_edge(e, X, Y))


def in_or_on_ring(edges, x, y) -> Column:
    """Point inside the ring or on its boundary."""
    edges, x, y = col(edges), col(x), col(y)
    return on_boundary(edges, x, y) | odd_crossings(edges, x, y)


def haversine_m(lng1, lat1, lng2, lat2) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2) - col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _nearest_on_edge(e: Column, x: Column, y: Column, kx: Column) -> Column:
    """Nearest point struct<x, y> of edge e to (x, y) in a frame around it where longitude is scaled by kx."""
    ax, ay = (e["x1"] - x) * kx, e["y1"] - y
    bx, by = (e["x2"] - x) * kx, e["y2"] - y

    def nearest(line: Column) -> Column:
        ax, ay, dx, dy = (line[name] for name in ("ax", "ay", "dx", "dy"))
        t = once(dx * dx + dy * dy, lambda length2: F.when(length2 > 0, -(ax * dx + ay * dy) / length2).otherwise(F.lit(0.0)))
        t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), t))
        return once(t, lambda t: F.struct((ax + t * dx).alias("x"), (ay + t * dy).alias("y")))

    return once(F.struct(ax.alias("ax"), ay.alias("ay"), (bx - ax).alias("dx"), (by - ay).alias("dy")), nearest)


def ring_distance_m(edges, x, y) -> Column:
    """Metres from (x, y) to the ring: 0 inside or on it, else the great-circle
    distance to the nearest boundary point.

    Each edge is projected in a local frame around the point with longitude
    scaled by cos(latitude); the nearest point found there is measured with
    the haversine formula. A city-scale approximation (well under a metre at
    ten kilometres); poles and the antimeridian are out of scope.
    """
    edges, x, y = col(edges), col(x), col(y)
    kx = F.cos(F.radians(y))

    def edge_distance(e):
        return once(_nearest_on_edge(e, x, y, kx), lambda q: haversine_m(x, y, x + q["x"] / kx, y + q["y"]))

    outside = F.array_min(F.transform(edges, edge_distance))
    return F.when(in_or_on_ring(edges, x, y), F.lit(0.0)).otherwise(outside)


def closest_point(edges, x, y) -> Column:
    """Point of the polygon nearest (x, y) in plain degree coordinates.

    The point itself when inside or on the ring.
    """
    edges, x, y = col(edges), col(x), col(y)
    one = F.lit(1.0)

    def candidate(e):
        return once(_nearest_on_edge(e, x, y, one), lambda q: F.struct(
            (q["x"] * q["x"] + q["y"] * q["y"]).alias("d2"), (x + q["x"]).alias("lng"), (y + q["y"]).alias("lat")))

    best = once(F.array_min(F.transform(edges, candidate)), lambda b: F.struct(b["lng"].alias("lng"), b["lat"].alias("lat")))
    return F.when(in_or_on_ring(edges, x, y), F.struct(x.alias("lng"), y.alias("lat"))).otherwise(best)


def pairs_to_ring(vertices) -> Column:
    """array<array<double>> [lng, lat] pairs to array<struct<lng, lat>>."""
    return F.transform(col(vertices), lambda p: F.struct(F.get(p, F.lit(0)).alias("lng"), F.get(p, F.lit(1)).alias("lat")))


def close_ring(ring) -> Column:
    """Append the first vertex when the last one differs from it; an empty ring stays empty."""
    return once(col(ring), lambda r: F.when(
        F.get(r, F.lit(0)) == F.get(r, F.size(r) - 1), r
    ).otherwise(F.concat(r, F.slice(r, 1, 1))))


def polygon_wkt(ring) -> Column:
    """'POLYGON((lng lat, lng lat, ...))' with doubles written in shortest form."""
    parts = F.transform(
        col(ring), lambda p: F.concat_ws(" ", p["lng"].cast("string"), p["lat"].cast("string"))
    )
    return F.concat(F.lit("POLYGON(("), F.array_join(parts, ", "), F.lit("))"))


def distinct_points(ring) -> Column:
    return F.array_distinct(
        F.transform(col(ring), lambda p: F.struct(snap(p["lng"]).alias("x"), snap(p["lat"]).alias("y")))
    )


def is_degenerate(ring) -> Column:
    """Fewer than three distinct points, or all of them collinear."""
    def degenerate(pts: Column) -> Column:
        a = F.get(pts, F.lit(0))
        b = F.get(pts, F.lit(1))
        bent = F.exists(
            pts,
            lambda c: (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"]) != 0,
        )
        return (F.size(pts) < 3) | ~F.coalesce(bent, F.lit(False))

    return once(distinct_points(ring), degenerate)


def ring_bounds(ring) -> list[Column]:
    r = col(ring)
    return [
        F.array_min(F.transform(r, lambda p: p["lng"])).alias("min_lng"),
        F.array_min(F.transform(r, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(r, lambda p: p["lng"])).alias("max_lng"),
        F.array_max(F.transform(r, lambda p: p["lat"])).alias("max_lat"),
    ]


# Spatial reference of every coordinate: WGS 84 longitude and latitude.
SRID = 4326


def point(lng, lat) -> Column:
    """A point struct<lng, lat>."""
    return F.struct(col(lng).alias("lng"), col(lat).alias("lat"))


def point_wkt(p) -> Column:
    """'SRID=4326;POINT(lng lat)' with doubles in shortest form."""
    p = col(p)
    return F.concat(F.lit(f"SRID={SRID};POINT("), p["lng"].cast("string"), F.lit(" "),
                    p["lat"].cast("string"), F.lit(")"))


def point_from_wkt(text) -> Column:
    """Parse '[SRID=n;]POINT(lng lat)' back into struct<lng, lat> (null when malformed)."""
    pattern = r"^\s*(?:SRID=\d+;)?\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    t = col(text)
    ok = t.rlike(pattern)
    lng = F.regexp_extract(t, pattern, 1).try_cast("double")
    lat = F.regexp_extract(t, pattern, 2).try_cast("double")
    return F.when(ok, F.struct(lng.alias("lng"), lat.alias("lat")))
