"""Pack groups of rows that belong together into shards by best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store

#: Small groups are packed in this many bundles; a larger number evens shards out further.
BUNDLES = 8192
#: A group of more than this share of a shard is packed by itself.
LARGE_SHARE = 1 / 256


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, with as few bins of ``capacity`` as the rule finds.

    Items enter by falling size, each into the bin with the least room that still holds it;
    bins are kept in order of their room. An item larger than ``capacity`` gets a bin of its own.
    """
    bins: list[int] = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    opened = 0
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number, opened = max(capacity, sizes[item]), opened, opened + 1
        insort(room, (left - sizes[item], number))
        bins[item] = number
    return bins


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """Best-fit decreasing with the smallest capacity at which ``bins`` bins are enough."""
    largest = max(sizes, default=0)
    low = max(-(-sum(sizes) // bins), largest)
    high = low + largest  # here some bin always has room for the next item
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, low)


def shard_by_size(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every row a shard such that shards have nearly equal bytes and equal texts stay together.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (place in the shard, from 0, without gaps).

    Groups larger than 1/256 of a shard are packed one by one, of which there can't be many;
    the others are packed in a fixed number of bundles. So the packed list
    stays small for any number of rows. If a group outweighs a shard, it has a shard
    to itself and the others share the rest. Null and empty texts are equal texts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = store(documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content")), "text-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("content", F.lit(BUNDLES)).cast("int")
    groups = rows.groupBy("content").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") > total / shards * LARGE_SHARE).select("content", "size").collect()
    alone = [row.content for row in large]
    small = rows.where(~F.col("content").isin(alone)) if alone else rows
    bundles = small.groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()

    found = pack_evenly([row.size for row in (*large, *bundles)], shards)
    spark = documents.sparkSession
    of_large = spark.createDataFrame([*zip(alone, found)], "content long, own int")
    of_bundle = spark.createDataFrame([*zip((row.bundle for row in bundles), found[len(large):])], "bundle int, shared int")
    placed = rows.withColumn("bundle", bundle).join(F.broadcast(of_large), "content", "left").join(F.broadcast(of_bundle), "bundle", "left")
    # Slots: number the rows within small parts of a shard, then shift each part by the rows before it.
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(BUNDLES // 8)).cast("int")
    placed = placed.select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), part.alias("part"))
    before = placed.groupBy("shard", "part").count().selectExpr("shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS before")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY id, text_crc32) - 1 AS place")
    return numbered.join(F.broadcast(before), ["shard", "part"]).select("id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
