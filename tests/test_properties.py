"""Property tests: hull merging, funnel monotonicity, partition independence."""
from hypothesis import strategies as st
from pyspark.sql import functions as F

points = st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), min_size=0, max_size=60)


def _right_of_any_edge(hull, p):
    return any((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) < 0
               for a, b in zip(hull, hull[1:] + hull[:1]))


def test_region_profiles_add_up_to_region_slot_demand(spark, odd_dir):
    from curbside.plans import demand

    prof = {(r["region_code"], r["weekday"]): r for r in demand.region_weekday_profiles(spark, odd_dir).collect()}
    slots = demand.region_slot_demand(spark, odd_dir).collect()
    expect = {}
    for r in slots:
        expect.setdefault((r["region_code"], r["weekday"]), [0] * 24)[r["hour"]] = r["trips"]
    assert {k: list(v["counts"]) for k, v in prof.items()} == expect
    assert all(v["total"] == sum(v["counts"]) for v in prof.values())


def test_revenue_lift_agrees_with_coverage(spark, odd_dir):
    from curbside.plans import serving

    lift = {r["id"]: r for r in serving.hotspot_revenue_lift(spark, odd_dir).collect()}
    cover = {r["id"]: r for r in serving.hotspot_trip_coverage(spark, odd_dir).collect()}
    assert lift.keys() == cover.keys()
    for i, r in lift.items():
        assert r["trips_inside"] == cover[i]["trips_inside"]
        if r["trips_inside"]:
            assert abs(r["mean_score_inside"] * r["trips_inside"] - cover[i]["score_inside"]) < 1e-6
            assert r["lift"] == r["mean_amount_inside"] / r["slot_mean_amount"]
        else:
            assert r["lift"] is None


def test_coverage_grid_join_matches_slot_join(spark, odd_dir):
    """Trips inside each hotspot: the grid-keyed join against a plain slot join."""
    from curbside.functions.geometry import edges_from_ring, in_or_on_ring
    from curbside.plans.context import Workload
    from curbside.plans.serving import hotspot_coverage, published_frame

    w = Workload(spark, odd_dir)
    pub = published_frame(w.tables.mined_hotspots())
    clean = w.clean()
    fast = {r["id"]: r["trips_inside"] for r in hotspot_coverage(pub, clean).collect()}
    brute = (clean.join(pub.select("id", "weekday", "hour", "ring"), ["weekday", "hour"])
             .where(in_or_on_ring(edges_from_ring("ring"), F.col("pickup_longitude"), F.col("pickup_latitude")))
             .groupBy("id").count().collect())
    slow = {r["id"]: r["count"] for r in brute}
    assert {i: n for i, n in fast.items() if n} == slow
