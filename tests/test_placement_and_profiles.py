"""Placed trips, exact percentiles, and hotspots ranked by new weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.functions.numeric import ScoreWeights
from curbside.operators.stats import exact_percentiles
from curbside.plans.context import Workload
from curbside.plans.hotspots import current_weights, fixed_centre_hotspots, rescored
from curbside.plans.placement import place_trips
from curbside.plans.revenue import binned_revenue_regression


def test_exact_percentiles(spark):
    draw = random.Random(6)
    groups = {g: [round(draw.expovariate(0.01), 1) for _ in range(size)] for g, size in enumerate([1, 2, 10, 100, 999])}
    frame = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double").repartition(4)
    found = {(r.g, r.percent): r.value for r in exact_percentiles(frame, ["g"], "v", [50, 90, 99], width=7.0).collect()}
    assert found == {(g, q): sorted(values)[-(-q * len(values) // 100) - 1] for g, values in groups.items() for q in (50, 90, 99)}


def test_new_ranks_reorder_the_old_ones(spark, small_dir):
    clean = Workload(spark, small_dir).clean().persist()
    weights = current_weights(clean)
    slopes = {r.feature: abs(r.slope) for r in binned_revenue_regression(spark, small_dir).collect()}
    assert weights == ScoreWeights(slopes["trip_time"], slopes["trip_distance"], slopes["passenger_count"])
    rows = rescored(clean, weights).collect()
    old = {(r.weekday, r.hour, r.cluster): (r.score, r["rank"]) for r in fixed_centre_hotspots(spark, small_dir).collect()}
    assert {(r.weekday, r.hour, r.cluster): (pytest.approx(r.score), r["rank"]) for r in rows} == old
    for slot in {(r.weekday, r.hour) for r in rows}:
        own = [r for r in rows if (r.weekday, r.hour) == slot]
        assert sorted(r.new_rank for r in own) == sorted(r["rank"] for r in own)
        assert [r.new_rank for r in sorted(own, key=lambda r: (-r.new_score, r.cluster))] == sorted(r.new_rank for r in own)


def test_trips_take_positions_of_their_zone(spark, small_dir):
    w = Workload(spark, small_dir)
    lost = F.coalesce(F.month("tpep_pickup_datetime") > 6, F.lit(True))
    trips = w.trips.withColumns({c: F.when(~lost, F.col(c)) for c in ("pickup_longitude", "pickup_latitude")})
    trips = trips.unionByName(trips.where(lost).limit(1).withColumn("pickup_location_id", F.lit(57)).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(600)))).drop("n")).persist()
    placed = place_trips(trips, w.regions)
    rows = placed.collect()
    again = place_trips(trips.repartition(7), w.regions).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert len(rows) == trips.count()
    donors = Counter((r.pickup_location_id, r.pickup_longitude, r.pickup_latitude) for r in w.clean_of(trips).collect())
    taken = [r for r in rows if r.placed]
    assert taken and all((r.pickup_location_id, r.pickup_longitude, r.pickup_latitude) in donors for r in taken)
    zones = {zone for zone, _, _ in donors}
    assert all(r.placed or r.pickup_location_id not in zones or r.pickup_location_id is None for r in rows if r.pickup_longitude is None)
    # Repeated rows draw for themselves: each donor gets about its share.
    of_zone = {key: n for key, n in donors.items() if key[0] == 57}
    drawn = Counter((57, r.pickup_longitude, r.pickup_latitude) for r in taken if r.pickup_location_id == 57)
    total = sum(drawn.values())
    for key, n in of_zone.items():
        share = n / sum(of_zone.values())
        assert abs(drawn[key] - total * share) <= 5 * math.sqrt(total * share * (1 - share)) + 2
