"""Which service regions contain a point.

Regions are indexed by latitude strips: every ring edge is keyed by each
strip of height ``strip_deg`` that its latitude range touches, and each strip
row carries, per (region, part, ring), just the edges that touch it. A point
equi-joins its own strip (a broadcast hash join when the index is small, a
shuffle join otherwise) and runs the even-odd test against those edges only,
so the cost per point stays flat however detailed the coastline.

A point is in a region when it lies inside or on one of the region's outer
rings and not strictly inside a hole of that part. A point on an edge shared
by two regions is in both.

Most points never need the edge test: the regions' bounding box is cut into
grid cells, and every cell that no edge touches (with a safety margin) is
classified once, at its centre. A point in such a cell takes the cell's
answer from an equi-join lookup; only points in cells crossed by an edge run
the exact test. The cell table is bounded by ``max_cells`` (the cell size
grows to respect it) and broadcast only below ``max_broadcast_rows``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.geometry import edges_from_pairs, on_boundary, odd_crossings
from curbside.functions.numeric import finite
from curbside.operators.joins import broadcast_if_small
from curbside.sources.regions import valid_regions

DEFAULT_STRIP_DEG = 0.01
DEFAULT_CELL_DEG = 0.001
DEFAULT_MAX_CELLS = 1_000_000
# Margin around each cell when deciding whether an edge touches it (degrees).
CELL_MARGIN_DEG = 1e-9


class RegionIndex:
    """Latitude-strip index of region rings plus a pre-classified cell grid."""

    def __init__(self, region_shapes: DataFrame, strip_deg: float = DEFAULT_STRIP_DEG,
                 max_broadcast_rows: int = 4_000_000, cell_deg: float | None = DEFAULT_CELL_DEG,
                 max_cells: int = DEFAULT_MAX_CELLS):
        self.strip_deg = strip_deg
        self.regions = valid_regions(region_shapes)
        # The indexes are small and reused by every query of a job: keep them cached.
        index = build_strip_index(self.regions, strip_deg).persist()
        self.table = broadcast_if_small(index, max_broadcast_rows)
        self.cells = None
        self.cell_deg = None
        if cell_deg:
            built = build_cell_index(self.regions, self, cell_deg, max_cells)
            if built is not None:
                cells, self.cell_deg = built
                self.cells = broadcast_if_small(cells.persist(), max_broadcast_rows)

    @property
    def region_count(self) -> int:
        """Number of regions (a count over the small region table)."""
        if not hasattr(self, "_region_count"):
            self._region_count = self.regions.select("region_code").distinct().count()
        return self._region_count

    def strip_of(self, lat: Column) -> Column:
        return F.floor(lat / F.lit(self.strip_deg))

    def exact(self, points: DataFrame, x: Column, y: Column, out: str) -> DataFrame:
        keyed = points.withColumn("_strip", self.strip_of(y))
        joined = keyed.join(self.table, keyed["_strip"] == self.table["strip"], "left")
        codes = regions_containing(F.col("rings"), x, y)
        return joined.withColumn(out, F.coalesce(codes, F.array().cast("array<int>"))).drop(
            "_strip", "strip", "rings")

    def locate(self, points: DataFrame, lng: str, lat: str, out: str = "region_codes") -> DataFrame:
        """Add ``out``: sorted distinct region codes containing (lng, lat).

        Null and NaN positions get an empty array.
        """
        x, y = finite(F.col(lng)), finite(F.col(lat))
        if self.cells is None:
            return self.exact(points, x, y, out)
        c = F.lit(self.cell_deg)
        keyed = (points.withColumn("_cx", F.floor(x / c)).withColumn("_cy", F.floor(y / c))
                 .withColumn("_strip", self.strip_of(y)))
        cells = self.cells
        with_cell = keyed.join(cells, (keyed["_cx"] == cells["cx"]) & (keyed["_cy"] == cells["cy"]), "left")
        joined = with_cell.join(self.table, with_cell["_strip"] == self.table["strip"], "left")
        # The exact test runs only where the cell lookup has no answer.
        codes = F.when(F.col("cell_codes").isNotNull(), F.col("cell_codes")).otherwise(
            F.coalesce(regions_containing(F.col("rings"), x, y), F.array().cast("array<int>")))
        return joined.withColumn(out, codes).drop("_cx", "_cy", "cx", "cy", "cell_codes", "_strip", "strip", "rings")


def build_strip_index(regions: DataFrame, strip_deg: float) -> DataFrame:
    """strip bigint, rings array<struct<region_code, part, ring, edges>>."""
    parts = regions.select("region_code", F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("region_code", "part", F.posexplode("rings").alias("ring", "pts"))
    edges = rings.select("region_code", "part", "ring", F.explode(edges_from_pairs("pts")).alias("e"))
    h = F.lit(strip_deg)
    keyed = edges.withColumn(
        "strip",
        F.explode(
            F.sequence(
                F.floor(F.least("e.y1", "e.y2") / h), F.floor(F.greatest("e.y1", "e.y2") / h)
            )
        ),
    )
    per_ring = keyed.groupBy("strip", "region_code", "part", "ring").agg(
        F.collect_list("e").alias("edges")
    )
    return per_ring.groupBy("strip").agg(
        F.collect_list(F.struct("region_code", "part", "ring", "edges")).alias("rings")
    )


def box_touches(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Might edge e meet the box [x0, x1] x [y0, y1]? Never false when it does."""
    in_x = (F.least(e["x1"], e["x2"]) <= x1) & (F.greatest(e["x1"], e["x2"]) >= x0)
    in_y = (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0)
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]

    def side(px, py):
        return dx * (py - e["y1"]) - dy * (px - e["x1"])

    corners = [side(x0, y0), side(x1, y0), side(x0, y1), side(x1, y1)]
    tol = F.lit(1e-12) * (F.abs(dx) + F.abs(dy))
    all_left = corners[0] > tol
    all_right = corners[0] < -tol
    for cr in corners[1:]:
        all_left = all_left & (cr > tol)
        all_right = all_right & (cr < -tol)
    return in_x & in_y & ~all_left & ~all_right


def build_cell_index(regions: DataFrame, index: "RegionIndex", cell_deg: float, max_cells: int):
    """Cells of the regions' bounding box that no edge touches, with their codes.

    Returns (cells DataFrame: cx, cy, cell_codes; cell size) or None when the
    regions are empty. Cells crossed by an edge are absent: points there take
    the exact test.
    """
    parts = regions.select("region_code", F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("region_code", F.explode("rings").alias("pts"))
    edges = rings.select(F.explode(edges_from_pairs("pts")).alias("e")).select("e")
    bounds = edges.agg(
        F.min(F.least("e.x1", "e.x2")).alias("x0"), F.max(F.greatest("e.x1", "e.x2")).alias("x1"),
        F.min(F.least("e.y1", "e.y2")).alias("y0"), F.max(F.greatest("e.y1", "e.y2")).alias("y1"),
    ).first()
    if bounds is None or bounds["x0"] is None:
        return None
    # Grow the cells until the grid over the bounds holds at most max_cells.
    width, height = bounds["x1"] - bounds["x0"], bounds["y1"] - bounds["y0"]
    c = cell_deg
    while (math.floor(width / c) + 2) * (math.floor(height / c) + 2) > max_cells:
        c *= 2
    cx0, cy0 = math.floor(bounds["x0"] / c), math.floor(bounds["y0"] / c)
    nx, ny = math.floor(bounds["x1"] / c) - cx0 + 1, math.floor(bounds["y1"] / c) - cy0 + 1
    cl, m = F.lit(c), F.lit(CELL_MARGIN_DEG)
    touched = edges.select(
        "e",
        F.explode(F.sequence(F.floor(F.least("e.x1", "e.x2") / cl), F.floor(F.greatest("e.x1", "e.x2") / cl)))
        .alias("cx"),
    ).select(
        "e", "cx",
        F.explode(F.sequence(F.floor(F.least("e.y1", "e.y2") / cl), F.floor(F.greatest("e.y1", "e.y2") / cl)))
        .alias("cy"),
    )
    # Neighbours too: an edge on a cell border touches the cells on both sides.
    touched = touched.select("e", F.explode(F.array(*[
        F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy"))
        for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("k")).select("e", "k.cx", "k.cy")
    box = [F.col("cx") * cl - m, F.col("cy") * cl - m, (F.col("cx") + 1) * cl + m, (F.col("cy") + 1) * cl + m]
    boundary = touched.where(box_touches(F.col("e"), *box)).select("cx", "cy").distinct()
    grid = regions.sparkSession.range(nx * ny).select(
        (F.col("id") % nx + cx0).alias("cx"), (F.floor(F.col("id") / nx) + cy0).alias("cy"))
    clear = grid.join(boundary, ["cx", "cy"], "left_anti")
    centres = clear.select("cx", "cy", ((F.col("cx") + 0.5) * cl).alias("_x"), ((F.col("cy") + 0.5) * cl).alias("_y"))
    located = index.exact(centres, F.col("_x"), F.col("_y"), "cell_codes")
    return located.select("cx", "cy", "cell_codes"), c


def regions_containing(rings: Column, x: Column, y: Column) -> Column:
    """Region codes whose outline contains (x, y), from the strip's rings."""
    status = F.transform(
        rings,
        lambda r: F.struct(
            r["region_code"].alias("region_code"),
            r["part"].alias("part"),
            r["ring"].alias("ring"),
            odd_crossings(r["edges"], x, y).alias("odd"),
            on_boundary(r["edges"], x, y).alias("on"),
        ),
    )

    def in_part(s):
        in_hole = F.exists(
            status,
            lambda h: (h["region_code"] == s["region_code"])
            & (h["part"] == s["part"])
            & (h["ring"] > 0)
            & h["odd"]
            & ~h["on"],
        )
        return (s["ring"] == 0) & (s["on"] | s["odd"]) & ~in_hole

    hits = F.filter(status, in_part)
    return F.array_sort(F.array_distinct(F.transform(hits, lambda s: s["region_code"])))
