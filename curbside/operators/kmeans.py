"""Nearest-centre labelling and Lloyd's k-means per group, on Spark.

Labelling is a single projection: the squared Euclidean distance (raw
degrees) to every centre is computed with array functions and the smallest
(d2, index) wins, so ties go to the smaller index.

Lloyd iterations run distributed: in each pass every partition compares its
points with the current centres of their group (a broadcast of groups x k rows,
bounded by the parameters, not the data) with NumPy and emits count, coordinate
sums and squared distances per (group, cluster), so a hot group never lands
whole in one task. Only the groups x k summary comes back to the driver to move
the centres.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.session import ship_package

_SUMS = ["n", "sx", "sy", "cost", "changed"]
# Points compared with a centre at once, so that they stay in the processor's cache.
_BLOCK_ROWS = 10_000


def nearest_of(centres: Column, x: Column, y: Column) -> Column:
    """struct<d2, cluster> of the nearest centre in an array<struct<cx, cy>> column."""
    cand = F.transform(
        centres,
        lambda c, i: F.struct(
            ((x - c["cx"]) * (x - c["cx"]) + (y - c["cy"]) * (y - c["cy"])).alias("d2"),
            i.alias("cluster"),
        ),
    )
    return F.array_min(cand)


def nearest_fixed(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Nearest of a fixed list of (lng, lat) centres."""
    arr = F.array(*[F.struct(F.lit(float(cx)).alias("cx"), F.lit(float(cy)).alias("cy")) for cx, cy in centres])
    return nearest_of(arr, x, y)


@dataclass
class KMeansResult:
    centres: dict          # group key tuple -> array (k, 2)
    counts: dict           # group -> array (k,)
    costs: dict            # group -> array (k,)
    iterations: dict       # group -> moves made


def _nearest(xy: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centre, of equally near ones the smallest, and the squared distance to it."""
    x, y = np.ascontiguousarray(xy.T)
    number, least = np.zeros(len(x), dtype=np.int32), np.full(len(x), np.inf)
    for begin in range(0, len(x), _BLOCK_ROWS):
        part = slice(begin, begin + _BLOCK_ROWS)
        for j, (cx, cy) in enumerate(centres):
            dx, dy = x[part] - cx, y[part] - cy
            d2 = dx * dx + dy * dy
            number[part][d2 < least[part]] = j
            np.minimum(least[part], d2, out=least[part])
    return number, least


def _groups(pdf: pd.DataFrame, group_cols: list[str], centres: dict):
    """(group, rows) of each group that has centres."""
    for group, rows in pdf.groupby(group_cols, sort=False):
        if group in centres:
            yield group, rows


def with_nearest(points: DataFrame, group_cols: list[str], centres: dict) -> DataFrame:
    """``group_cols``, x and y of the points whose group has centres, with ``cluster`` and ``d2`` of the nearest one."""
    ship_package(points.sparkSession)
    rows = points.select(*group_cols, "x", "y")

    def label(batches):
        for pdf in batches:
            for group, part in _groups(pdf, group_cols, centres):
                number, d2 = _nearest(part[["x", "y"]].to_numpy(dtype=float), centres[group])
                yield part.assign(cluster=number, d2=d2)

    return rows.mapInPandas(label, T.StructType([*rows.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("d2", T.DoubleType())]))


def _round_sums(points: DataFrame, group_cols: list[str], current: dict, previous: dict) -> DataFrame:
    """Per (group, cluster): n, sx, sy and cost of the points nearest to it, and how many were nearest to another of the ``previous`` centres."""

    def sums(batches):
        found = {}
        for pdf in batches:
            for group, part in _groups(pdf, group_cols, current):
                xy, k = part[["x", "y"]].to_numpy(dtype=float), len(current[group])
                number, d2 = _nearest(xy, current[group])
                changed = _nearest(xy, previous[group])[0] != number if group in previous else np.ones(len(xy))
                found[group] = found.get(group, 0.0) + np.stack(
                    [np.bincount(number, weights=w, minlength=k) for w in (np.ones(len(xy)), xy[:, 0], xy[:, 1], d2, changed)])
        for group, values in found.items():
            out = pd.DataFrame(values.T, columns=_SUMS)
            for place, name in enumerate(group_cols):
                out.insert(place, name, group[place])
            out.insert(len(group_cols), "cluster", np.arange(len(out), dtype=np.int32))
            yield out[out["n"] > 0]

    schema = T.StructType([*[points.schema[c] for c in group_cols], T.StructField("cluster", T.IntegerType()), *[T.StructField(name, T.DoubleType()) for name in _SUMS]])
    return points.mapInPandas(sums, schema).groupBy(*group_cols, "cluster").agg(*[F.sum(name).alias(name) for name in _SUMS])


def lloyd(points: DataFrame, group_cols: list[str], start: dict, max_moves: int = 20,
          x: str = "x", y: str = "y") -> KMeansResult:
    """Lloyd's algorithm per group from given starting centres.

    Each round assigns points to their nearest centre (ties to the smaller
    index) and moves each centre to the mean of its points; a centre without
    points stays. A group stops after a move that changes no assignment, or
    after ``max_moves`` moves. Counts and costs are those of the final
    centres.
    """
    spark = points.sparkSession
    ship_package(spark)
    pts = points.select(*group_cols, F.col(x).alias("x"), F.col(y).alias("y"))
    cores = spark.sparkContext.defaultParallelism
    if pts.rdd.getNumPartitions() < cores:
        # Every round is a pass over these rows: spread a narrow input over the cores first.
        pts = pts.repartition(cores)
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    current = {g: np.asarray(c, dtype=float) for g, c in start.items()}
    previous: dict = {}
    moves = {g: 0 for g in current}
    result = KMeansResult({}, {}, {}, {})
    try:
        while current:
            stats = _round_sums(pts, group_cols, current, previous).collect()
            per_group: dict = {}
            for r in stats:
                g = tuple(r[c] for c in group_cols)
                per_group.setdefault(g, []).append(r)
            nxt, nxt_prev = {}, {}
            for g, c in current.items():
                k = len(c)
                n = np.zeros(k)
                sx = np.zeros(k)
                sy = np.zeros(k)
                cost = np.zeros(k)
                changes = 0
                for r in per_group.get(g, []):
                    n[r["cluster"]] = r["n"]
                    sx[r["cluster"]] = r["sx"]
                    sy[r["cluster"]] = r["sy"]
                    cost[r["cluster"]] = r["cost"]
                    changes += r["changed"]
                converged = g in previous and changes == 0
                if converged or moves[g] >= max_moves or n.sum() == 0:
                    result.centres[g] = c
                    result.counts[g] = n
                    result.costs[g] = cost
                    result.iterations[g] = moves[g]
                    continue
                moved = c.copy()
                has = n > 0
                moved[has, 0] = sx[has] / n[has]
                moved[has, 1] = sy[has] / n[has]
                nxt[g] = moved
                nxt_prev[g] = c
                moves[g] += 1
            current, previous = nxt, nxt_prev
    finally:
        pts.unpersist()
    return result


def hashed_starts(points: DataFrame, group_cols: list[str], k: int, seed: int,
                  x: str = "x", y: str = "y") -> dict:
    """Up to k distinct points per group, those with the smallest seeded hash.

    The per-group top-k is planned with a partial limit before the shuffle,
    so each task forwards at most k candidates per group.
    """
    from pyspark.sql import Window

    pts = points.select(*group_cols, F.col(x).alias("x"), F.col(y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = pts.withColumn("h", F.xxhash64(F.lit(seed), "x", "y"))
    # Copies of a point share a dense rank, so k ranks are k distinct points.
    w = Window.partitionBy(*group_cols).orderBy("h", "x", "y")
    top = (ranked.withColumn("rn", F.dense_rank().over(w)).where(F.col("rn") <= k)
           .dropDuplicates([*group_cols, "rn"]))
    starts: dict = {}
    for r in top.orderBy(*group_cols, "rn").collect():
        starts.setdefault(tuple(r[c] for c in group_cols), []).append((r["x"], r["y"]))
    return {g: np.asarray(v, dtype=float) for g, v in starts.items()}


def lloyd_one(xy: np.ndarray, start: np.ndarray, max_moves: int = 20):
    """All Lloyd rounds for one group held in memory, with the rules of ``lloyd``.

    Returns (centres, counts, costs, moves).
    """
    c = np.asarray(start, dtype=float).copy()
    prev = None
    moves = 0

    while True:
        a, d2 = _nearest(xy, c)
        k = len(c)
        n = np.bincount(a, minlength=k).astype(float)
        cost = np.bincount(a, weights=d2, minlength=k)
        converged = prev is not None and (_nearest(xy, prev)[0] == a).all()
        if converged or moves >= max_moves or n.sum() == 0:
            return c, n, cost, moves
        sx = np.bincount(a, weights=xy[:, 0], minlength=k)
        sy = np.bincount(a, weights=xy[:, 1], minlength=k)
        moved = c.copy()
        has = n > 0
        moved[has, 0] = sx[has] / n[has]
        moved[has, 1] = sy[has] / n[has]
        prev, c = c, moved
        moves += 1


# Groups with at most this many rows run all rounds inside one task.
DEFAULT_MAX_LOCAL_ROWS = 2_000_000


def fit_kmeans(points: DataFrame, group_cols: list[str], start: dict, max_moves: int = 20,
               x: str = "x", y: str = "y", max_local_rows: int = DEFAULT_MAX_LOCAL_ROWS) -> KMeansResult:
    """Lloyd per group: bounded groups whole in one task each, larger groups with
    distributed rounds (``lloyd``). Both follow the same rules."""
    spark = points.sparkSession
    ship_package(spark)
    pts = points.select(*group_cols, F.col(x).alias("x"), F.col(y).alias("y"))
    sizes = {tuple(r[c] for c in group_cols): r["n"]
             for r in pts.groupBy(*group_cols).agg(F.count("*").alias("n")).collect()}
    small = {g: c for g, c in start.items() if 0 < sizes.get(g, 0) <= max_local_rows}
    large = {g: c for g, c in start.items() if sizes.get(g, 0) > max_local_rows}
    result = KMeansResult({}, {}, {}, {})
    for g, c in start.items():
        if sizes.get(g, 0) == 0:
            result.centres[g] = np.asarray(c, dtype=float)
            result.counts[g] = np.zeros(len(c))
            result.costs[g] = np.zeros(len(c))
            result.iterations[g] = 0
    if small:
        bc = spark.sparkContext.broadcast(small)
        key_fields = [pts.schema[c] for c in group_cols]
        schema = T.StructType(key_fields + [
            T.StructField("cluster", T.IntegerType()), T.StructField("cx", T.DoubleType()),
            T.StructField("cy", T.DoubleType()), T.StructField("n", T.LongType()),
            T.StructField("cost", T.DoubleType()), T.StructField("moves", T.IntegerType())])

        def fit(pdf: pd.DataFrame) -> pd.DataFrame:
            g = tuple(pdf[c].iloc[0].item() if hasattr(pdf[c].iloc[0], "item") else pdf[c].iloc[0]
                      for c in group_cols)
            xy = pdf.sort_values(["x", "y"])[["x", "y"]].to_numpy(dtype=float)
            c, n, cost, moves = lloyd_one(xy, bc.value[g], max_moves)
            out = {col: [g[i]] * len(c) for i, col in enumerate(group_cols)}
            out.update({"cluster": np.arange(len(c), dtype=np.int32), "cx": c[:, 0], "cy": c[:, 1],
                        "n": n.astype(np.int64), "cost": cost, "moves": np.full(len(c), moves, dtype=np.int32)})
            return pd.DataFrame(out)

        try:
            keys = [F.col(c).isin([g[i] for g in small]) for i, c in enumerate(group_cols)]
            cond = keys[0]
            for k in keys[1:]:
                cond = cond & k
            # One partition per group (up to a few per core): adaptive execution
            # would otherwise coalesce these small inputs into one task.
            parts = max(1, min(len(small), 4 * spark.sparkContext.defaultParallelism))
            rows = (pts.where(cond).repartition(parts, *group_cols)
                    .groupBy(*group_cols).applyInPandas(fit, schema).collect())
        finally:
            bc.unpersist()
        by_g: dict = {}
        for r in rows:
            by_g.setdefault(tuple(r[c] for c in group_cols), []).append(r)
        for g, rs in by_g.items():
            if g not in small:
                continue
            rs.sort(key=lambda r: r["cluster"])
            result.centres[g] = np.array([[r["cx"], r["cy"]] for r in rs])
            result.counts[g] = np.array([r["n"] for r in rs], dtype=float)
            result.costs[g] = np.array([r["cost"] for r in rs])
            result.iterations[g] = rs[0]["moves"]
    if large:
        big = lloyd(pts, group_cols, large, max_moves)
        for attr in ("centres", "counts", "costs", "iterations"):
            getattr(result, attr).update(getattr(big, attr))
    return result


def fit_until_settled(points: DataFrame, group_cols: list[str], start: dict, gain: float = 0.01, moves: int = 10) -> KMeansResult:
    """K-means per group, until ``moves`` further moves lower no group's summed squared distance by the share ``gain``."""
    result = fit_kmeans(points, group_cols, start, moves)
    while True:
        further = fit_kmeans(points, group_cols, result.centres, moves)
        settled = all(further.costs[g].sum() >= (1 - gain) * result.costs[g].sum() for g in result.centres)
        result = further
        if settled:
            return result


def _chosen_starts(places: np.ndarray, weights: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """``k`` of the weighted places, each drawn by its squared distance to those before."""
    if len(places) <= k:
        return places
    chosen = [int(draw.choice(len(places), p=weights / weights.sum()))]
    d2 = ((places - places[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        share = weights * d2
        chosen.append(int(draw.choice(len(places), p=share / share.sum())))
        d2 = np.minimum(d2, ((places - places[chosen[-1]]) ** 2).sum(axis=1))
    return places[np.sort(chosen)]


def spread_starts(points: DataFrame, group_cols: list[str], k: int, seed: int, rounds: int = 4) -> dict:
    """Up to ``k`` starting centres per group that lie apart from each other; all distinct points if they are fewer.

    Each round draws about 2k points of a group at once, the likelier the farther they are from those drawn before (by
    squared distance), so a few passes replace k. The driver holds only what was drawn, weighs it by how many points are
    nearest to it, and picks k by the same rule. ``points`` has columns x and y without nulls.
    """
    spark = points.sparkSession
    # k + 1 distinct points tell a small group, whose points are all taken.
    few = {g: found for g, found in hashed_starts(points, group_cols, k + 1, seed).items()}
    drawn = {g: {tuple(map(float, found[0]))} for g, found in few.items() if len(found) > k}
    result = {g: found for g, found in few.items() if len(found) <= k}

    def near() -> DataFrame:
        return with_nearest(points, group_cols, {g: np.array(sorted(places)) for g, places in drawn.items()})

    for turn in range(rounds if drawn else 0):
        judged = near()
        costs = judged.groupBy(*group_cols).agg(F.sum("d2").alias("cost"))
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), "x", "y"), F.lit(1 << 40)) / float(1 << 40)
        picked = judged.join(F.broadcast(costs), group_cols).where(chance * F.col("cost") < 2 * k * F.col("d2")).select(*group_cols, "x", "y").distinct()
        for row in picked.collect():
            drawn[tuple(row[c] for c in group_cols)].add((row["x"], row["y"]))
    if drawn:
        weights = {(*(row[c] for c in group_cols), row["cluster"]): row["n"]
                   for row in near().groupBy(*group_cols, "cluster").agg(F.count("*").alias("n")).collect()}
        for g, places in drawn.items():
            found = np.array(sorted(places))
            weight = np.array([weights.get((*g, number), 0) for number in range(len(found))], dtype=float)
            result[g] = _chosen_starts(found, weight, k, np.random.default_rng(seed))
    return result
