"""Comparison of mining runs and backtests, with outlines and trips made up for each test."""

import random
from datetime import datetime, timedelta

import pytest

from curbside.operators.polygons import convex_outline, overlap_share
from curbside.plans.evaluation import backtest, compare_runs
from curbside.schema import MINED_HOTSPOT_SCHEMA

RUNS = [datetime(2016, month, 1) for month in (1, 2, 3)]


def _square(x, y, size=1.0):
    return [[float(x), float(y)], [x + size, float(y)], [x + size, y + size], [float(x), y + size]]


def test_overlap_of_outlines():
    hull = lambda points: convex_outline([tuple(p) for p in points])
    assert overlap_share(hull(_square(0, 0)), hull(_square(0.5, 0))) == pytest.approx(1 / 3)
    assert overlap_share(hull(_square(0, 0)), hull(_square(1, 0))) == 0
    assert overlap_share(hull(_square(0, 0)), hull(_square(0.25, 0.25, 0.5))) == pytest.approx(0.25)
    small = [(-73.98 + 1e-3 * x, 40.75 + 1e-3 * y) for x, y in [(0, 0), (2, 0), (3, 1), (1, 3), (0, 2)]]
    assert overlap_share(hull(small), hull(small[::-1] + small[:1])) == pytest.approx(1, abs=1e-9)


def test_overlap_equals_a_count_of_grid_points():
    draw = random.Random(8)
    for _ in range(10):
        one, other = ([(draw.random(), draw.random()) for _ in range(7)] for _ in range(2))
        hulls = [convex_outline(one), convex_outline(other)]
        inside = lambda hull, p: all((b[0] - a[0]) * (p[1] - a[1]) >= (b[1] - a[1]) * (p[0] - a[0]) for a, b in zip(hull, hull[1:] + hull[:1]))
        grid = [[inside(hull, (x / 200, y / 200)) for hull in hulls] for x in range(200) for y in range(200)]
        assert overlap_share(*hulls) == pytest.approx(sum(map(all, grid)) / sum(map(any, grid)), abs=0.02)


def test_only_the_last_two_runs_of_a_slot_are_compared(spark):
    rows = [
        (RUNS[0], 0, 1, 9.0, _square(0, 0)),  # older than the last two
        (RUNS[1], 0, 1, 5.0, _square(0, 0)), (RUNS[1], 0, 1, 4.0, _square(7, 7)),
        (RUNS[2], 0, 1, 6.0, _square(0.5, 0)), (RUNS[2], 0, 1, 6.0, _square(0.5, 0)),  # a repeated row
        (RUNS[2], 0, 1, 3.0, _square(0.9, 0)), (RUNS[2], 0, 1, None, _square(0, 0)), (RUNS[2], 0, 1, 1.0, [[0.0, 0.0], [1.0, 1.0]]),
        (RUNS[2], 0, 2, 2.0, _square(0, 0)),  # a slot with a single run
        (RUNS[0], 3, 3, 2.0, _square(0, 0)), (RUNS[1], 3, 3, None, _square(0, 0)),  # nothing usable in the new run
    ]
    found = compare_runs(spark.createDataFrame(rows, MINED_HOTSPOT_SCHEMA))
    assert found.columns == ["weekday", "hour", "run", "run_at", "score", "vertices", "overlap"]
    result = {(r.weekday, r.run, r.score): round(r.overlap, 6) for r in found.collect()}
    assert result == {
        (0, "old", 5.0): round(1 / 3, 6), (0, "old", 4.0): 0.0, (0, "new", 6.0): round(1 / 3, 6),
        (0, "new", 3.0): round(0.1 / 1.9, 6), (3, "old", 2.0): 0.0}


def test_all_overlapping_pairs_meet(spark):
    draw = random.Random(3)
    rows = [(run, 1, 1, float(i), _square(draw.uniform(-74.2, -73.7), draw.uniform(40.5, 40.9), draw.choice([0.001, 0.02, 0.2])))
            for run in RUNS[1:] for i in range(60)]
    found = {(r.run_at, r.score): r.overlap for r in compare_runs(spark.createDataFrame(rows, MINED_HOTSPOT_SCHEMA)).collect()}
    hulls = {(run, score): convex_outline([tuple(p) for p in v]) for run, _, _, score, v in rows}
    for (run, score), hull in hulls.items():
        expected = max(overlap_share(hull, other) for (other_run, _), other in hulls.items() if other_run != run)
        assert found[run, score] == pytest.approx(expected, abs=1e-6)


def _trips(spark, later_shift):
    """Trips of one slot around two places, before and from July on, and one trip of another slot."""
    draw = random.Random(1)
    rows = []
    for i in range(120):
        x, y = draw.choice([(-74.0, 40.7), (-73.9, 40.8)])
        moment = datetime(2016, 6, 1, 8) + timedelta(weeks=draw.randrange(10))
        shift = later_shift if moment >= datetime(2016, 7, 1) else 0
        rows.append((i, moment, x + draw.gauss(0, 0.002) + shift, y + draw.gauss(0, 0.002), draw.random(), 2, 8))
    rows.append((900, datetime(2016, 8, 5, 9), -74.0, 40.7, 0.5, 4, 9))
    return spark.createDataFrame(rows, "trip_id long, tpep_pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double, score double, weekday int, hour int"), rows


def _inside(ring, x, y):
    turns = [(b.lng - a.lng) * (y - a.lat) - (b.lat - a.lat) * (x - a.lng) for a, b in zip(ring, ring[1:] + ring[:1])]
    return all(t >= -1e-12 for t in turns)


def test_backtest_counts_later_trips_once(spark):
    split = datetime(2016, 7, 1)
    frame, rows = _trips(spark, 0)
    found = {(r.weekday, r.hour): r for r in backtest(frame, split, k=4).collect()}
    slot = found[2, 8]
    earlier = [r for r in rows if r[6] == 8 and r[1] < split]
    later = [r for r in rows if r[6] == 8 and r[1] >= split]
    assert (slot.train_trips, slot.test_trips) == (len(earlier), len(later))
    assert {(p.lng, p.lat) for ring in slot.outlines for p in ring} <= {(r[2], r[3]) for r in earlier}
    hit = [r for r in later if any(_inside(ring, r[2], r[3]) for ring in slot.outlines)]
    assert slot.hits == len(hit) > 0
    assert slot.hit_score == pytest.approx(sum(r[4] for r in hit))
    assert slot.test_score == pytest.approx(sum(r[4] for r in later))
    assert tuple(found[4, 9])[2:] == (0, 1, 0.5, [], 0, 0.0)


def test_later_trips_do_not_change_outlines(spark):
    outlines = [backtest(_trips(spark, shift)[0], datetime(2016, 7, 1), k=4).where("hour = 8").first().outlines for shift in (0, 1)]
    assert outlines[0] == outlines[1]
