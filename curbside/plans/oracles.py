"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside the job code computes the same result
independently over views named after the input tables (taxi_trips,
region_shapes, ride_requests, mined_hotspots); the tests compare the jobs
with them. A file may include another with a ``/*@name*/`` marker.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))
_INCLUDE = re.compile(r"/\*@(?!wrap\*/)([a-z_]+)\*/")
_WRAP_FROM = "trunc(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) /*@wrap*/"
_WRAP_TO = ("((trunc(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6)"
            " % 86400 + 86400) % 86400)")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql")) as fh:
        return fh.read()


def reference_sql(name: str) -> str:
    """The reference SQL for ``name`` with includes expanded."""
    if name == "clean_trips_day_wrapped":
        return reference_sql("clean_trips").replace(_WRAP_FROM, _WRAP_TO)
    if name == "ingest_trips":
        latest = ("(SELECT * FROM taxi_trips QUALIFY row_number() OVER "
                  "(PARTITION BY trip_id ORDER BY received_at DESC) = 1) latest")
        return reference_sql("clean_trips").replace("FROM taxi_trips", f"FROM {latest}")
    text = _read(name)
    while (m := _INCLUDE.search(text)) is not None:
        text = text[:m.start()] + _read(m.group(1)) + text[m.end():]
    return text
