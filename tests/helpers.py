"""Comparison helpers for the tests: DuckDB views over a data folder, tolerant row equality."""

import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for t in ["taxi_trips", "region_shapes", "ride_requests", "mined_hotspots"]:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) and not math.isnan(v)
                 else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    """Multiset equality with float tolerance; rows are tuples in column order."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    for a, b in zip(left, right):
        assert _close(list(a), list(b), rel), f"{a} != {b}"
