"""How far convex outlines overlap."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import ship_package

Point = tuple[float, float]


def _turn(o: Point, a: Point, b: Point) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def convex_outline(points: list[Point]) -> list[Point]:
    """Corners of the convex hull, counter-clockwise."""
    distinct = sorted(set(points))

    def half(ordered: list[Point]) -> list[Point]:
        chain: list[Point] = []
        for point in ordered:
            while len(chain) > 1 and _turn(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        return chain[:-1]

    return half(distinct) + half(distinct[::-1])


def area(corners: list[Point]) -> float:
    """Area of a counter-clockwise polygon, measured from its first corner to keep small outlines exact."""
    return sum(_turn(corners[0], a, b) for a, b in zip(corners[1:], corners[2:])) / 2


def shared_part(one: list[Point], other: list[Point]) -> list[Point]:
    """The polygon that two convex outlines share: ``one``, cut along each side of ``other``."""
    for start, end in zip(other, other[1:] + other[:1]):
        cut: list[Point] = []
        for a, b in zip(one, one[1:] + one[:1]):
            side_a, side_b = _turn(start, end, a), _turn(start, end, b)
            if side_a >= 0:
                cut.append(a)
            if side_a * side_b < 0:
                part = side_a / (side_a - side_b)
                cut.append((a[0] + part * (b[0] - a[0]), a[1] + part * (b[1] - a[1])))
        one = cut
        if len(one) < 3:
            return []
    return one


def overlap_share(one: list[Point], other: list[Point]) -> float:
    """Shared area divided by the area that both convex outlines cover together."""
    # Coordinates relative to a corner keep products of small differences exact.
    x, y = one[0]
    one, other = ([(a - x, b - y) for a, b in corners] for corners in (one, other))
    part = shared_part(one, other)
    shared = area(part) if part else 0.0
    covered = area(one) + area(other) - shared
    return min(max(shared / covered, 0.0), 1.0) if covered > 0 else 0.0


def with_hulls(outlines: DataFrame, vertices: str, out: str = "hull") -> DataFrame:
    """Add the convex hull of ``vertices`` (``[lng, lat]`` pairs) as a list of such pairs."""
    ship_package(outlines.sparkSession)

    def hulls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{out: [[list(p) for p in convex_outline([tuple(map(float, p)) for p in row])] for row in frame[vertices]]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outlines.schema.fields)
    return outlines.mapInPandas(hulls, f"{schema}, {out} array<array<double>>")


def _overlaps(pairs: DataFrame) -> DataFrame:
    """(left_id, right_id, overlap) of pairs with ``left_hull`` and ``right_hull``."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hulls = [[[tuple(p) for p in hull] for hull in frame[side]] for side in ("left_hull", "right_hull")]
            yield pd.DataFrame({"left_id": frame["left_id"], "right_id": frame["right_id"], "overlap": [overlap_share(a, b) for a, b in zip(*hulls)]})

    return pairs.mapInPandas(measure, "left_id long, right_id long, overlap double")


def overlapping_pairs(left: DataFrame, right: DataFrame, keys: list[str], cells_across: int = 32) -> DataFrame:
    """(left_id, right_id, overlap) of convex outlines with the same ``keys`` whose bounds meet.

    Both sides have the keys, ``id`` and ``hull``. They meet in the cells of a grid that spans all outlines of the keys,
    ``cells_across`` cells each way, so an outline is copied into a bounded number of cells. A pair is formed only in the cell
    that holds the lower left corner of what the bounds share.
    """
    lowest = lambda axis: F.array_min(F.transform("hull", lambda p: p[axis]))
    highest = lambda axis: F.array_max(F.transform("hull", lambda p: p[axis]))

    def bounded(side: DataFrame) -> DataFrame:
        return side.select(*keys, "id", "hull", lowest(0).alias("x0"), lowest(1).alias("y0"), highest(0).alias("x1"), highest(1).alias("y1"))

    left, right = bounded(left), bounded(right)
    grids = left.unionByName(right).groupBy(*keys).agg(
        F.min("x0").alias("gx"), F.min("y0").alias("gy"),
        (F.greatest(F.max("x1") - F.min("x0"), F.lit(1e-9)) / cells_across).alias("width"),
        (F.greatest(F.max("y1") - F.min("y0"), F.lit(1e-9)) / cells_across).alias("height"))

    column = lambda x: F.floor((x - F.col("gx")) / F.col("width"))
    row = lambda y: F.floor((y - F.col("gy")) / F.col("height"))

    def celled(side: DataFrame, name: str) -> DataFrame:
        placed = side.join(grids, keys).select("*", F.explode(F.sequence(column(F.col("x0")), column(F.col("x1")))).alias("cx"))
        placed = placed.select("*", F.explode(F.sequence(row(F.col("y0")), row(F.col("y1")))).alias("cy"))
        own = [F.col(c).alias(f"{name}_{c}") for c in ("id", "hull", "x0", "y0", "x1", "y1")]
        return placed.select(*keys, "cx", "cy", *own, *(["gx", "gy", "width", "height"] if name == "left" else []))

    pairs = celled(left, "left").join(celled(right, "right"), [*keys, "cx", "cy"])
    x, y = F.greatest("left_x0", "right_x0"), F.greatest("left_y0", "right_y0")
    meet = (x <= F.least("left_x1", "right_x1")) & (y <= F.least("left_y1", "right_y1"))
    pairs = pairs.where(meet & (column(x) == F.col("cx")) & (row(y) == F.col("cy")))
    return _overlaps(pairs.select("left_id", "left_hull", "right_id", "right_hull"))
