"""Command-line jobs: ``python -m curbside <job> [options]``.

Every job takes its input and output paths as options and runs on the
SparkSession of the process (``spark-submit`` supplies the cluster settings).
Stored tables are written with overwrite semantics, so a rerun replaces its
own output instead of appending to it.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("curbside").getOrCreate()


def _workload(spark, args):
    from curbside.plans.context import Workload
    paths = {}
    for opt, name in [("trips", "taxi_trips"), ("regions", "region_shapes"),
                      ("requests", "ride_requests"), ("hotspots", "mined_hotspots")]:
        value = getattr(args, opt, None)
        if value:
            paths[name] = value
    return Workload(spark, getattr(args, "data", None), paths=paths,
                    clean_table=getattr(args, "clean_table", None))


def _inputs(p: argparse.ArgumentParser, *names: str) -> None:
    p.add_argument("--data", help="folder holding <table>.parquet inputs")
    helps = {"trips": "trip records", "regions": "region GeoJSON table", "requests": "request table",
             "hotspots": "mined hotspot file"}
    for n in names:
        p.add_argument(f"--{n}", help=f"path of the {helps[n]} (overrides --data)")


def cmd_ingest(spark, args):
    from curbside.plans.ingest import ingest
    from curbside.sources.tables import read_trips
    from curbside.plans.context import spread
    w = _workload(spark, args)
    trips = spread(read_trips(spark, w.tables.path("taxi_trips"), args.format))
    ingest(spark, trips, w.regions, args.output)


def cmd_ingest_incremental(spark, args):
    from curbside.plans.ingest import incremental_ingest
    w = _workload(spark, args)
    incremental_ingest(spark, w.trips, w.regions, args.store, args.batch, args.max_batches)


def cmd_ingest_months(spark, args):
    from curbside.plans.ingest import ingest_month_files
    ingest_month_files(spark, args.files, _workload(spark, args).regions, args.output)


def cmd_ingest_zones(spark, args):
    from curbside.plans.placement import ingest_zone_trips
    w = _workload(spark, args)
    ingest_zone_trips(w.trips, w.regions, args.output, args.seed)


def cmd_backtest(spark, args):
    from curbside.plans.evaluation import backtest
    found = backtest(_workload(spark, args).clean(), args.split, k=args.k)
    found.write.mode("overwrite").parquet(args.output)


def cmd_rescore(spark, args):
    from dataclasses import asdict
    from curbside.plans.hotspots import current_weights, rescored
    from curbside.session import stored
    clean = stored(_workload(spark, args).clean(), "clean-trips")
    weights = current_weights(clean)
    names = ["per_minute", "per_mile", "per_passenger"]
    rows = [(name, asdict(weights)[name]) for name in names]
    spark.createDataFrame(rows, "weight string, value double").coalesce(1).write.mode("overwrite").parquet(f"{args.output}/weights")
    rescored(clean, weights).write.mode("overwrite").parquet(f"{args.output}/hotspots")


def cmd_export_band_layers(spark, args):
    from curbside.plans.band_layers import outline_layer, segment_bands, write_band_layers
    from curbside.plans.hotspots import band_hotspots
    w = _workload(spark, args)
    layers, fit = segment_bands(w.clean(), k=args.k)
    write_band_layers(layers.unionByName(outline_layer(band_hotspots(w))), f"{args.output}/layers", args.files)
    costs = [(int(band), float(cost.sum())) for (band,), cost in sorted(fit.costs.items())]
    spark.createDataFrame(costs, "band int, cost double").coalesce(1).write.mode("overwrite").json(f"{args.output}/costs")


def cmd_quarantine(spark, args):
    from curbside.plans.cleaning import rejected_trips, write_quarantine
    write_quarantine(rejected_trips(_workload(spark, args)), args.output)


def cmd_revenue_study(spark, args):
    from curbside.plans.revenue import run_revenue_study
    run_revenue_study(spark, _workload(spark, args), args.output)


def cmd_mine(spark, args):
    from curbside.plans.hotspots import mine_hotspots_from_clean
    from curbside.plans.recommend import mined_rows
    from pyspark.sql import functions as F
    from curbside.functions.temporal import wall_clock
    w = _workload(spark, args)
    clean = w.clean()
    as_of = clean.agg(F.max("received_at")).first()[0]
    mined = mine_hotspots_from_clean(clean, k=args.k)
    mined_rows(mined, wall_clock(as_of)).write.mode("overwrite").parquet(args.output)


def cmd_publish(spark, args):
    from curbside.plans.serving import publish_to
    w = _workload(spark, args)
    publish_to(spark, w.tables.mined_hotspots(), f"{args.output}/table", f"{args.output}/quarantine")


def cmd_upsert(spark, args):
    from curbside.plans.serving import upsert
    upsert(spark, _workload(spark, args).tables.mined_hotspots(), args.store, args.max_runs)


def cmd_export_layers(spark, args):
    from curbside.plans.serving import map_layers_frame, published_frame, write_map_layers
    w = _workload(spark, args)
    layers = map_layers_frame(w.tables.region_shapes(), published_frame(w.tables.mined_hotspots()))
    write_map_layers(layers, args.output)


def cmd_recommend(spark, args):
    from curbside.plans.recommend import answer_json_frame, prepare, recommend_frame, write_answers
    from curbside.plans.serving import published_frame
    w = _workload(spark, args)
    valid = prepare(w.tables.requests()).where("valid")
    answered = recommend_frame(valid, published_frame(w.tables.mined_hotspots()), base=args.base)
    answered.write.mode("overwrite").parquet(f"{args.output}/answers")
    write_answers(answer_json_frame(spark.read.parquet(f"{args.output}/answers")), f"{args.output}/answer_json")


def cmd_stream(spark, args):
    from curbside.schema import REQUEST_SCHEMA, TRIP_SCHEMA
    from curbside.streaming import jobs
    w = _workload(spark, args)
    once = not args.continuous
    if args.job == "recommend":
        from curbside.plans.serving import published_frame
        reqs = jobs.read_stream(spark, w.tables.path("ride_requests"), REQUEST_SCHEMA, args.max_files)
        published = published_frame(w.tables.mined_hotspots()).persist()
        q = jobs.recommend_stream_job(reqs, published, args.output, args.checkpoint, once)
    else:
        trips = jobs.read_stream(spark, w.tables.path("taxi_trips"), TRIP_SCHEMA, args.max_files)
        if args.job == "clean":
            q = jobs.clean_stream_job(trips, w.regions, args.output, args.checkpoint, once)
        elif args.job == "slots":
            q = jobs.slot_demand_stream_job(trips, w.regions, args.output, args.checkpoint, once)
        elif args.job == "funnel":
            q = jobs.funnel_stream_job(trips, w.regions, args.output, args.checkpoint, once)
        elif args.job == "late":
            q = jobs.late_records_stream_job(trips, args.output, args.checkpoint, once)
        else:
            q = jobs.hourly_pickups_stream_job(trips, w.regions, args.output, args.checkpoint, once)
    q.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="latest valid version of every trip, partitioned by pickup month")
    _inputs(p, "trips", "regions")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_ingest)

    p = sub.add_parser("ingest-incremental", help="apply trip records batch by batch, resumable")
    _inputs(p, "trips", "regions")
    p.add_argument("--store", required=True)
    p.add_argument("--batch", default="day", choices=["day", "month"])
    p.add_argument("--max-batches", type=int, default=None)
    p.set_defaults(fn=cmd_ingest_incremental)

    p = sub.add_parser("ingest-months", help="clean published monthly CSV files into a store, partitioned by pickup month")
    _inputs(p, "regions")
    p.add_argument("--files", required=True, help="folder holding the CSV files, or a pattern")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_ingest_months)

    p = sub.add_parser("ingest-zones", help="give trips without positions one from their pickup zone, and clean all into a store")
    _inputs(p, "trips", "regions")
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=1)
    p.set_defaults(fn=cmd_ingest_zones)

    p = sub.add_parser("backtest", help="mine hotspots on earlier trips and count what they capture of later ones")
    _inputs(p, "trips", "regions")
    p.add_argument("--clean-table", help="stored clean table (ingest output table/) to use instead of raw trips")
    p.add_argument("--split", type=datetime.fromisoformat, default=datetime(2016, 7, 1), help="first moment of the later trips")
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=1000)
    p.set_defaults(fn=cmd_backtest)

    p = sub.add_parser("rescore", help="score weights from the current trips, and hotspots ranked by them")
    _inputs(p, "trips", "regions")
    p.add_argument("--clean-table", help="stored clean table (ingest output table/) to use instead of raw trips")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_rescore)

    p = sub.add_parser("export-band-layers", help="centres, labelled pickups and hotspot outlines per four-hour band")
    _inputs(p, "trips", "regions")
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=30)
    p.add_argument("--files", type=int, default=1, help="text files for each layer and band")
    p.set_defaults(fn=cmd_export_band_layers)

    p = sub.add_parser("quarantine", help="rejected trip rows with their first failed rule")
    _inputs(p, "trips", "regions")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_quarantine)

    p = sub.add_parser("revenue-study", help="fits, binned revenue, correlations and captions")
    _inputs(p, "trips", "regions")
    p.add_argument("--clean-table", help="stored clean table (ingest output table/) to use instead of raw trips")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_revenue_study)

    p = sub.add_parser("mine", help="mine scored hotspot outlines per slot into a hotspot file")
    _inputs(p, "trips", "regions")
    p.add_argument("--clean-table", help="stored clean table (ingest output table/) to use instead of raw trips")
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=1000)
    p.set_defaults(fn=cmd_mine)

    p = sub.add_parser("publish", help="import a hotspot file into the serving table")
    _inputs(p, "hotspots")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_publish)

    p = sub.add_parser("upsert", help="merge mining runs into the serving table one run at a time")
    _inputs(p, "hotspots")
    p.add_argument("--store", required=True)
    p.add_argument("--max-runs", type=int, default=None)
    p.set_defaults(fn=cmd_upsert)

    p = sub.add_parser("export-layers", help="region and hotspot map layers as GeoJSON lines")
    _inputs(p, "regions", "hotspots")
    p.add_argument("--output", required=True)
    p.set_defaults(fn=cmd_export_layers)

    p = sub.add_parser("recommend", help="answer a request table")
    _inputs(p, "requests", "hotspots")
    p.add_argument("--output", required=True)
    p.add_argument("--base", default="https://maps.example/dir/")
    p.set_defaults(fn=cmd_recommend)

    p = sub.add_parser("stream", help="run a streaming job")
    p.add_argument("job", choices=["clean", "slots", "funnel", "late", "hourly", "recommend"])
    _inputs(p, "trips", "regions", "requests", "hotspots")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    p.set_defaults(fn=cmd_stream)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv if argv is not None else sys.argv[1:])
    spark = _session()
    args.fn(spark, args)
