"""Least-squares fits and correlations as one aggregate per group.

Spark's ``regr_*`` aggregates keep centred running sums (numerically stable
and mergeable across partitions), so a fit over any number of rows is one
partial aggregate per task plus a tiny final merge. Degenerate inputs
(constant x or y) give null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.temporal import col

FIT_COLUMNS = ["n", "slope", "intercept", "r", "p_value", "std_err"]


def pearson(x, y) -> Column:
    """Pearson r; null when either input is constant (an aggregate)."""
    sxy = F.regr_sxy(col(y), col(x))
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def student_t_two_sided_p(one_minus_r2: Column, df: Column) -> Column:
    """Two-sided p-value of t = r sqrt(df / (1 - r^2)) with df degrees of freedom.

    Equals the regularised incomplete beta I(1 - r^2; df/2, 1/2), taken from
    the Commons Math library that ships with Spark.
    """
    x = F.least(F.lit(1.0), F.greatest(F.lit(0.0), one_minus_r2))
    return F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, (df / F.lit(2.0)).cast("double"), F.lit(0.5),
    ).cast("double")


def simple_fits(points: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Per group: n, slope, intercept, r, p_value, std_err of y on x.

    Only pairs with both values non-null count. All five statistics are null
    when Sxx or Syy is 0; std_err and p_value are null when n < 3.
    """
    X, Y = F.col(x), F.col(y)
    agg = points.groupBy(*keys).agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_avgx(Y, X).alias("mx"),
        F.regr_avgy(Y, X).alias("my"),
    )
    ok = (F.col("sxx") > 0) & (F.col("syy") > 0)
    slope = F.col("sxy") / F.col("sxx")
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    one_minus_r2 = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    dof = F.col("n") - 2
    has_dof = ok & (F.col("n") >= 3)
    std_err = F.sqrt(one_minus_r2 * F.col("syy") / F.col("sxx") / dof.cast("double"))
    return agg.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, r).alias("r"),
        F.when(has_dof, student_t_two_sided_p(one_minus_r2, dof)).alias("p_value"),
        F.when(has_dof, std_err).alias("std_err"),
    )


def exact_percentiles(values: DataFrame, keys: list[str], value: str, percents: list[int], width: float) -> DataFrame:
    """keys, ``percent`` and ``value``: the value whose rank among a group's n sorted ones is ``percent`` * n / 100, rounded up.

    Values are counted in bins of ``width`` first; only the bins that hold a wanted rank are sorted, so a group with a large
    share of all rows isn't sorted in one task. ``values`` is read twice and has no nulls in ``value``.
    """
    binned = values.select(*keys, F.col(value).alias("value"), F.floor(F.col(value) / width).alias("bin"))
    up_to = Window.partitionBy(*keys).orderBy("bin")
    counts = binned.groupBy(*keys, "bin").agg(F.count("*").alias("own")).select(
        *keys, "bin", F.sum("own").over(up_to).alias("last"), F.col("own"), F.sum("own").over(Window.partitionBy(*keys)).alias("n"))
    wanted = counts.select("*", F.explode(F.array(*map(F.lit, percents))).alias("percent"))
    place = F.floor((F.col("percent") * F.col("n") + 99) / 100)
    wanted = wanted.withColumn("place", place - (F.col("last") - F.col("own"))).where(F.col("place").between(1, F.col("own")))
    sorted_bins = binned.join(wanted.select(*keys, "bin").distinct(), [*keys, "bin"], "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys, "bin").orderBy("value")))
    return wanted.join(sorted_bins, [*keys, "bin", "place"]).select(*keys, "percent", "value")
