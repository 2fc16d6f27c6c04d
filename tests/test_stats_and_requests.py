"""Regression statistics, caption text, request parsing and answer ranking."""

import datetime as dt

import numpy as np
import pytest

from curbside.functions.numeric import coordinate_text, short_decimal
from curbside.operators.stats import simple_fits


def test_simple_fit_known_values(spark):
    pts = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
                                + [("c", 3.0, float(y)) for y in [1, 2, 3]]
                                + [("n", 1.0, 2.0), ("n", 2.0, None)], "f string, x double, y double")
    got = {r["f"]: r for r in simple_fits(pts, ["f"]).collect()}
    a = got["a"]
    assert (a["n"], a["slope"], a["intercept"]) == (5, pytest.approx(0.6), pytest.approx(2.2))
    assert a["r"] == pytest.approx(0.774597, abs=1e-6)
    assert a["std_err"] == pytest.approx(0.282843, abs=1e-6)
    assert a["p_value"] == pytest.approx(0.124027, abs=1e-6)
    c = got["c"]
    assert [c[k] for k in ["slope", "intercept", "r", "p_value", "std_err"]] == [None] * 5
    assert got["n"]["n"] == 1 and got["n"]["slope"] is None


def test_short_decimal_and_coordinate_text(spark):
    df = spark.createDataFrame([(0.6,), (-1.0,), (2728.12,), (0.004,), (-0.004,), (12.3456,)], "x double")
    got = [r[0] for r in df.select(short_decimal("x")).collect()]
    assert got == ["0.6", "-1.0", "2728.12", "0.0", "-0.0", "12.35"]
    df = spark.createDataFrame([(40.0,), (-73.9900001,), (40.7123456,)], "x double")
    assert [r[0] for r in df.select(coordinate_text("x")).collect()] == ["40", "-73.99", "40.712346"]


def _square(cx, cy, h=0.001):
    return [[cx - h, cy - h], [cx + h, cy - h], [cx + h, cy + h], [cx - h, cy + h]]
