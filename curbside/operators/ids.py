"""Stable, unique row ids without a global sort.

A global ``row_number`` sorts everything in one task, and
``monotonically_increasing_id`` changes with partitioning. Here rows are
numbered within (group, bucket), where the bucket is a hash of the ordering
columns; bucket sizes are counted (a groups x buckets table) and turned into
offsets. The id depends only on the rows of the group, so it is the same on
every run over the same input, and a hot group is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def stable_ids(df: DataFrame, group_code, order_cols: list[str], out: str = "id",
               buckets: int = DEFAULT_BUCKETS, group_bits: int = 32) -> DataFrame:
    """Add ``out`` = group_code << group_bits | position within the group.

    ``group_code`` is a non-negative integer column identifying the group;
    ``order_cols`` must order the rows of a group totally.
    """
    g = "_id_group"
    b = "_id_bucket"
    keyed = df.withColumn(g, group_code.cast("bigint")).withColumn(
        b, F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)))
    w = Window.partitionBy(g, b).orderBy(*order_cols)
    numbered = keyed.withColumn("_id_rn", F.row_number().over(w))
    sizes = keyed.groupBy(g, b).agg(F.count("*").alias("_id_n"))
    # groups x buckets rows: small, so a window over each group's buckets is cheap.
    offsets = sizes.withColumn(
        "_id_off", F.sum("_id_n").over(Window.partitionBy(g).orderBy(b)) - F.col("_id_n")
    ).drop("_id_n")
    joined = numbered.join(offsets, [g, b])
    ident = F.shiftleft(F.col(g), group_bits) + F.col("_id_off") + F.col("_id_rn") - 1
    return joined.withColumn(out, ident.cast("bigint")).drop(g, b, "_id_rn", "_id_off")
