"""Trip enrichment and the seven validity rules.

Enrichment adds ``inside``, ``trip_time``, ``weekday``, ``hour`` and
``score`` and keeps every input column unchanged. The rules, in order, all
strict, each failing on null or NaN input:

1. inside          pickup point in some service region
2. has_passengers  passenger_count > 0
3. min_distance    trip_distance > 0
4. max_distance    trip_distance < max_miles (100)
5. positive_amount total_amount > 0
6. time_order      pickup before drop-off
7. max_duration    trip_time < max_minutes (180)

Cleaning is one projection plus one filter, so Catalyst pushes the cheap
column rules into the scan and evaluates the region test only on survivors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.numeric import DEFAULT_WEIGHTS, ScoreWeights, finite, trip_score
from curbside.functions.temporal import pickup_hour, pickup_weekday, trip_minutes
from curbside.operators.containment import RegionIndex
from curbside.schema import DERIVED_COLUMNS

# Rule names in the order they are applied.
RULES = [
    "inside",
    "has_passengers",
    "min_distance",
    "max_distance",
    "positive_amount",
    "time_order",
    "max_duration",
]
# Funnel stages: the raw input, then one stage per rule.
STAGES = ["input"] + RULES


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning parameters.

    ``region_mode`` "any" keeps pickups inside some region; "all" requires
    every region to contain the pickup (which keeps nothing when regions do
    not overlap).
    """

    wrap_days: bool = False
    region_mode: str = "any"
    max_miles: float = 100.0
    max_minutes: float = 180.0
    weights: ScoreWeights = DEFAULT_WEIGHTS


DEFAULT_CONFIG = CleaningConfig()


def enrich(trips: DataFrame, regions: RegionIndex, config: CleaningConfig = DEFAULT_CONFIG,
           keep_region_codes: bool = False) -> DataFrame:
    """Add the five derived columns to every trip, without filtering."""
    cols = trips.columns
    located = regions.locate(trips, "pickup_longitude", "pickup_latitude", "_region_codes")
    minutes = trip_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime", config.wrap_days)
    if config.region_mode == "any":
        inside = F.size("_region_codes") > 0
    elif config.region_mode == "all":
        inside = (F.size("_region_codes") == F.lit(regions.region_count)) & (F.size("_region_codes") > 0)
    else:
        raise ValueError("region_mode must be 'any' or 'all'")
    out = located.select(
        *cols,
        inside.alias("inside"),
        minutes.alias("trip_time"),
        pickup_weekday("tpep_pickup_datetime").alias("weekday"),
        pickup_hour("tpep_pickup_datetime").alias("hour"),
        trip_score(minutes, "trip_distance", "passenger_count", config.weights).alias("score"),
        *(["_region_codes"] if keep_region_codes else []),
    )
    if keep_region_codes:
        out = out.withColumnRenamed("_region_codes", "region_codes")
    return out


def rule_columns(config: CleaningConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Each rule as a non-null boolean over an enriched frame."""
    dist = finite(F.col("trip_distance"))
    exprs = {
        "inside": F.col("inside"),
        "has_passengers": F.col("passenger_count") > 0,
        "min_distance": dist > 0,
        "max_distance": dist < F.lit(config.max_miles),
        "positive_amount": finite(F.col("total_amount")) > 0,
        "time_order": F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime"),
        "max_duration": finite(F.col("trip_time")) < F.lit(config.max_minutes),
    }
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in exprs.items()}


def rule_predicates(config: CleaningConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Each rule as a plain predicate (null when an input is null).

    In a filter, null drops the row just as false does, and plain
    comparisons on input columns can be pushed into the Parquet scan.
    """
    dist = F.col("trip_distance")
    amount = F.col("total_amount")
    return {
        "inside": F.col("inside"),
        "has_passengers": F.col("passenger_count") > 0,
        "min_distance": (dist > 0) & ~F.isnan(dist),
        "max_distance": (dist < F.lit(config.max_miles)) & ~F.isnan(dist),
        "positive_amount": (amount > 0) & ~F.isnan(amount),
        "time_order": F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime"),
        "max_duration": (F.col("trip_time") < F.lit(config.max_minutes)) & ~F.isnan("trip_time"),
    }


def passes_all(config: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """Conjunction of the seven rules, for use in a filter."""
    rules = rule_predicates(config)
    cond = rules[RULES[0]]
    for name in RULES[1:]:
        cond = cond & rules[name]
    return cond


def cumulative_rules(config: CleaningConfig = DEFAULT_CONFIG) -> list[Column]:
    """Conditions for funnel positions 0..7: no rule, then rules 1..k together."""
    rules = rule_columns(config)
    conds, acc = [F.lit(True)], F.lit(True)
    for name in RULES:
        acc = acc & rules[name]
        conds.append(acc)
    return conds


def first_failed_rule(config: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """Name of the first rule that is not true, null when all pass."""
    rules = rule_columns(config)
    expr = None
    for name in RULES:
        expr = (F.when(~rules[name], F.lit(name)) if expr is None
                else expr.when(~rules[name], F.lit(name)))
    return expr


def clean(trips: DataFrame, regions: RegionIndex, config: CleaningConfig = DEFAULT_CONFIG,
          keep_region_codes: bool = False) -> DataFrame:
    """Trips passing every rule, with the derived columns."""
    return enrich(trips, regions, config, keep_region_codes).where(passes_all(config))


def split_by_rules(enriched: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enriched rows with ``failed_rule`` (null for rows that pass)."""
    return enriched.withColumn("failed_rule", first_failed_rule(config))


def funnel_counts(enriched: DataFrame, config: CleaningConfig = DEFAULT_CONFIG,
                  keys: list[str] | None = None) -> DataFrame:
    """Rows left after each rule, applied cumulatively: one scan, one aggregate.

    Returns ``keys..., position, stage, rows`` with eight positions per key.
    """
    keys = keys or []
    conds = cumulative_rules(config)
    aggs = [F.count_if(c).alias(f"n{i}") for i, c in enumerate(conds)]
    wide = enriched.groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(STAGES[i]).alias("stage"), F.col(f"n{i}").alias("rows"))
        for i in range(len(STAGES))
    ])
    return wide.select(*keys, F.inline(entries))


def violation_counts(enriched: DataFrame, config: CleaningConfig = DEFAULT_CONFIG,
                     keys: list[str] | None = None) -> DataFrame:
    """Rows failing each rule on its own, plus all rows: one aggregate.

    Returns ``keys..., rows, position, rule, failing``.
    """
    keys = keys or []
    rules = rule_columns(config)
    aggs = [F.count("*").alias("rows")] + [
        F.count_if(~rules[name]).alias(f"f{i}") for i, name in enumerate(RULES, start=1)
    ]
    wide = enriched.groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("rule"), F.col(f"f{i}").alias("failing"))
        for i, name in enumerate(RULES, start=1)
    ])
    return wide.select(*keys, "rows", F.inline(entries))


__all__ = [
    "RULES", "STAGES", "CleaningConfig", "DEFAULT_CONFIG", "DERIVED_COLUMNS", "enrich", "clean",
    "rule_columns", "passes_all", "first_failed_rule", "funnel_counts", "violation_counts",
    "split_by_rules",
]
