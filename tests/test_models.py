"""K-means, mixtures, ids and sampling against brute-force versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside.operators import kmeans
from curbside.operators.ids import stable_ids
from curbside.operators.kmeans import lloyd, nearest_fixed


def _points(seed=3, n=300):
    rnd = np.random.default_rng(seed)
    centres = np.array([[-74.0, 40.70], [-73.9, 40.76], [-73.8, 40.70]])
    rows = []
    for i in range(n):
        g = i % 2
        c = centres[i % 3]
        x, y = c + rnd.normal(0, 0.01, 2)
        rows.append((g, float(round(x, 6)), float(round(y, 6))))
    rows.append((0, rows[0][1], rows[0][2]))  # a repeated point
    return rows


def _brute_lloyd(xy, start, max_moves=20):
    c = np.array(start, dtype=float)
    assign = None
    moves = 0
    while True:
        d2 = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d2.argmin(axis=1)
        if assign is not None and (a == assign).all():
            break
        if moves >= max_moves:
            break
        assign = a
        for j in range(len(c)):
            if (a == j).any():
                c[j] = xy[a == j].mean(axis=0)
        moves += 1
    d2 = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    a = d2.argmin(axis=1)
    return c, np.bincount(a, minlength=len(c)), moves


def test_lloyd_matches_brute_force(spark):
    rows = _points()
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(4)
    start = [(-74.01, 40.69), (-73.95, 40.75), (-73.85, 40.71), (-70.0, 30.0)]  # last centre gets no points
    res = lloyd(df, ["g"], {(0,): np.array(start), (1,): np.array(start)})
    for g in (0, 1):
        xy = np.array([(x, y) for gg, x, y in rows if gg == g])
        c, n, moves = _brute_lloyd(xy, start)
        np.testing.assert_allclose(res.centres[(g,)], c, rtol=0, atol=1e-9)
        assert list(res.counts[(g,)]) == list(n)
        assert res.iterations[(g,)] == moves
        assert tuple(res.centres[(g,)][3]) == (-70.0, 30.0)


def test_nearest_fixed_ties_go_to_smaller_index(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    near = df.select(nearest_fixed([(1.0, 0.0), (-1.0, 0.0)], F.col("x"), F.col("y")).alias("n")).first()["n"]
    assert (near["cluster"], near["d2"]) == (0, 1.0)


def _brute_em(xy, p, rounds, reg=1e-10):
    w, mu, cov = p.weight.copy(), p.mean.copy(), p.cov.copy()

    def logdens(w, mu, cov):
        out = np.empty((len(xy), len(w)))
        for j in range(len(w)):
            inv = np.linalg.inv(cov[j])
            d = xy - mu[j]
            q = np.einsum("ni,ij,nj->n", d, inv, d)
            out[:, j] = np.log(w[j]) - np.log(2 * np.pi) - 0.5 * np.log(np.linalg.det(cov[j])) - 0.5 * q
        return out

    for _ in range(rounds):
        lp = logdens(w, mu, cov)
        m = lp.max(axis=1, keepdims=True)
        r = np.exp(lp - m)
        r /= r.sum(axis=1, keepdims=True)
        for j in range(len(w)):
            nk = r[:, j].sum()
            if nk <= 0:
                continue
            w[j] = nk / len(xy)
            mu[j] = (r[:, j:j + 1] * xy).sum(axis=0) / nk
            d = xy - mu[j]
            cov[j] = (r[:, j, None, None] * np.einsum("ni,nj->nij", d, d)).sum(axis=0) / nk + reg * np.eye(2)
    lp = logdens(w, mu, cov)
    m = lp.max(axis=1, keepdims=True)
    ll = float((m[:, 0] + np.log(np.exp(lp - m).sum(axis=1))).sum())
    return w, mu, cov, ll


def test_stable_ids_unique_and_partition_independent(spark):
    rows = [(g, float(i), f"v{i}") for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, s double, v string")
    a = stable_ids(df.repartition(7), F.col("g"), ["s", "v"]).select("g", "s", "v", "id").collect()
    b = stable_ids(df.repartition(2), F.col("g"), ["s", "v"]).select("g", "s", "v", "id").collect()
    assert sorted(a) == sorted(b)
    ids = [r["id"] for r in a]
    assert len(set(ids)) == len(ids)
    assert {r["id"] >> 32 for r in a} == {0, 1, 2}


def test_every_slot_gets_the_same_number_of_components(spark):
    from curbside.plans.hotspots import fit_group_mixtures

    rng = np.random.default_rng(4)
    sizes = {0: 12, 1: 400, 2: 3}
    rows = [(g, float(x), float(y)) for g, n in sizes.items() for x, y in rng.normal(size=(n, 2))]
    _fit, params = fit_group_mixtures(spark.createDataFrame(rows, "gid long, x double, y double"), 5, seed=1, max_rounds=2)
    assert {r["gid"]: r["count"] for r in params.groupBy("gid").count().collect()} == {0: 5, 1: 5, 2: 3}


def test_nearest_centre_of_equally_near_ones_is_the_smallest():
    number, d2 = kmeans._nearest(np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 0.0]]), np.array([[1.0, 0.0], [-1.0, 0.0], [3.0, 0.0]]))
    assert number.tolist() == [0, 0, 2] and d2.tolist() == [1.0, 1.0, 4.0]


def test_points_get_the_nearest_centre_of_their_group(spark):
    points = spark.createDataFrame([(0, 0.0, 0.0), (0, 4.0, 0.0), (1, 4.0, 0.0), (2, 0.0, 0.0)], "band int, x double, y double")
    found = kmeans.with_nearest(points, ["band"], {(0,): np.array([[0.0, 1.0], [4.0, 2.0]]), (1,): np.array([[4.0, 0.0]])})
    assert sorted(map(tuple, found.collect())) == [(0, 0.0, 0.0, 0, 1.0), (0, 4.0, 0.0, 1, 4.0), (1, 4.0, 0.0, 0, 0.0)]
