"""Scores, bins and number formatting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.temporal import col


def finite(c) -> Column:
    """NaN becomes null, so that comparisons treat it as missing.

    Spark orders NaN above every number, so ``NaN > 0`` would otherwise pass.
    """
    c = col(c)
    return F.when(~F.isnan(c), c)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the trip attractiveness score, per minute, mile and passenger."""

    per_minute: float = 422.52
    per_mile: float = 2728.12
    per_passenger: float = 171616.23
    scale: float = 100000.0


DEFAULT_WEIGHTS = ScoreWeights()


def trip_score(minutes, miles, passengers, weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """(w_min * minutes + w_mile * miles + w_pass * passengers) / scale.

    Null when any input is null or NaN.
    """
    total = (
        F.lit(weights.per_minute) * finite(minutes)
        + F.lit(weights.per_mile) * finite(miles)
        + F.lit(weights.per_passenger) * col(passengers).cast("double")
    )
    return total / F.lit(weights.scale)


def integer_bin(x) -> Column:
    """Truncate toward zero to an integer (null when out of int range)."""
    return col(x).try_cast("int")


def unit_value(amount, x) -> Column:
    """amount / x, null when x is 0 or null."""
    return F.try_divide(col(amount), col(x).cast("double"))


def short_decimal(x, places: int = 2) -> Column:
    """Round half-to-even and write in shortest form with at least one decimal.

    0.6 -> '0.6', -1 -> '-1.0', 2728.12 -> '2728.12'.
    """
    rounded = F.bround(col(x), places)
    text = rounded.cast(f"decimal(38,{places})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
    # A negative value that rounds to zero keeps its sign: '-0.0'.
    return F.when((rounded == 0) & (col(x) < 0), F.lit("-0.0")).otherwise(trimmed)


def coordinate_text(x, places: int = 6) -> Column:
    """Fixed ``places`` decimals with trailing zeros (and a bare point) dropped."""
    text = F.format_string(f"%.{places}f", col(x))
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
