"""Similarity join of word-shingle sets: which texts share nearly all their n-grams.

Two sets of a and b shingles whose Jaccard similarity reaches a threshold
differ in a bounded number of shingles, H. Every shingle belongs, by its hash,
to one of the segments into which a size band divides the universe. With
enough segments some segment must then hold (almost) equal subsets in both
sets, by the pigeonhole principle:

* an *equal* segment is indexed by the hash of its subset and absorbs no
  difference; ``H + 1`` of them are enough alone;
* a *one-deletion* segment is indexed by its subset and by every subset
  that lacks one shingle. It matches across one difference, so it counts twice,
  but costs a key per shingle.

``allocate`` picks the mixture with the least expected cost for each size
band. It adds some *spare* segments, so that linked sets share one key more
than there are spare ones. Every set can then leave out that many of its most
frequent keys, which stand for empty segments and for passages that many
texts quote. Sets that share one of the other keys are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.llm.storage import store
from curbside.llm.words import NON_SPACE, Texts, list_array, mix, slices, span_hashes, window_hashes
from curbside.session import ship_package

#: Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.25
#: Assumed chance that an unrelated text of the band holds a given shingle too.
SHARED_SHINGLE = 0.001
#: Assumed part of a text's shingles that come from passages which many texts quote.
QUOTED = 0.1
#: Rows of two integers that may be sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class JoinConfig:
    """``width`` words make a shingle; sets link when
    100 * intersection >= ``percent`` * union. ``pair_cost`` is the cost of
    comparing a set with the centre of a bucket, in keys written."""

    width: int = 5
    percent: int = 80
    pair_cost: float = 20.0


@lru_cache(maxsize=None)
def allocate(largest: int, smallest: int, texts: int, config: JoinConfig) -> tuple[int, int, int]:
    """Numbers of one-deletion, of equal and of spare segments for sets of up to ``largest`` shingles.

    However the differences fall, one segment more agrees than there are spare
    ones. The cost of a set is its keys, plus ``pair_cost`` for each that an
    unrelated set is expected to share, and for each frequent key that it can't
    leave out.
    """
    partner = largest * 100 // config.percent
    differ = (largest + partner) * (100 - config.percent) // (100 + config.percent)

    def equal(deletion: int, spare: int) -> int:
        # Differences do most harm in equal segments first, then two by two in the others.
        return max(differ + spare + 1 - deletion if deletion <= spare else differ + 2 * spare + 1 - 2 * deletion, 0)

    def cost(choice: tuple[int, int]) -> float:
        deletion, spare = choice
        whole = equal(deletion, spare)
        held = smallest / (deletion + whole)
        shared = [min(texts * SHARED_SHINGLE**count, 1.0) for count in (held, max(held - 1, 0))]
        frequent = whole * math.exp(-(1 - QUOTED) * held)
        left = max(frequent + 2 * math.sqrt(frequent) - spare, 0)
        return whole * (1 + config.pair_cost * shared[0]) + deletion * (1 + held) * (1 + config.pair_cost * shared[1]) + config.pair_cost * left

    # More one-deletion segments than a few never pay for large sets.
    spares = sorted({1, *(differ * part // 16 for part in range(1, 9))} - {0})
    deletion, spare = min(((d, s) for s in spares for d in range(min((differ + 2) // 2 + s, 64) + 1)), key=cost)
    return deletion, equal(deletion, spare), spare


def _band(size: int) -> int:
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


@lru_cache(maxsize=None)
def _limits(band: int) -> tuple[int, int]:
    """Smallest and largest set size of a band."""
    edges = []
    for number in (band, band + 1):
        size = max(int(BAND_RATIO**number) - 1, 1)
        while _band(size) < number:
            size += 1
        edges.append(size)
    return edges[0], edges[1] - 1


def _keys_in_band(shingles: np.ndarray, band: int, texts: int, config: JoinConfig) -> tuple[int, np.ndarray]:
    """How many of its most frequent keys a set may leave out, and its keys."""
    smallest, largest = _limits(band)
    deletion, equal, spare = allocate(largest, smallest, texts, config)
    segment = ((shingles >> np.uint64(32)) % np.uint64(deletion + equal)).astype(np.int64)
    part = mix(shingles + np.uint64(0x2545F4914F6CDD1D))
    subset = np.zeros(deletion + equal, dtype=np.uint64)
    np.add.at(subset, segment, part)
    place = mix(np.arange(deletion + equal, dtype=np.uint64) + np.uint64(band << 32))
    empty = np.bincount(segment, minlength=deletion + equal) == 0
    empty[:deletion] = False
    keys = mix(subset + place)
    # Empty segments count as the most frequent ones. A set with more of them than it may leave out keeps all its keys.
    if empty.sum() <= spare:
        keys, spare = keys[~empty], spare - int(empty.sum())
    else:
        spare = 0
    inner = segment < deletion
    fewer = mix(subset[segment[inner]] - part[inner] + place[segment[inner]])
    return spare, np.unique(np.concatenate([keys, fewer]))


def segment_keys(shingles: np.ndarray, texts: int, config: JoinConfig) -> list[tuple[int, np.ndarray]]:
    """Index keys of one set: those of its band, and those of the bands below where a partner can be."""
    size = len(shingles)
    if 100 * size < config.percent * (size + 1):  # only an equal set is similar enough
        return []
    least_partner = -(-size * config.percent // 100)
    return [_keys_in_band(shingles, band, texts, config) for band in range(_band(least_partner), _band(size) + 1)]


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    Words are runs of anything but white space, with A-Z in lower case. A text
    of fewer than ``width`` words has its whole word sequence as one shingle.
    """
    starts, ends, first = texts.runs(NON_SPACE[texts.data])
    words = span_hashes(texts.lower, starts, ends)
    windows = window_hashes(words, width)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            yield np.unique(windows[begin : end - width + 1])
        elif end > begin:
            yield mix(window_hashes(words[begin:end], end - begin) + np.uint64(end - begin))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    """Identity of a set: equal for equal sets only, but for a chance of one in 2**64."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _profile(texts: DataFrame, width: int) -> DataFrame:
    """Per row: id, content (hash of the text), number of shingles and set key."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, names = [], []
            for shingles in shingle_sets(Texts.of(batch["text"]), width):
                sizes.append(len(shingles))
                names.append(_set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["content"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["id", "content", "n_shingles", "key"])

    return texts.mapInArrow(profile, "id long, content long, n_shingles long, key long")


def _index(texts: DataFrame, total: int, config: JoinConfig) -> DataFrame:
    """Per text with words: set key and, for each band, spare and index keys.

    The keys take more room than the texts, so they are never stored: they go straight into the search for shared ones.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingles for shingles in shingle_sets(Texts.of(batch["text"]), config.width) if len(shingles)]
            bands = [segment_keys(shingles, total, config) for shingles in found]
            spares, keys = [spare for of_text in bands for spare, _ in of_text], [k for of_text in bands for _, k in of_text]
            keys = list_array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64), [len(k) for k in keys], pa.int64())
            parts = pa.StructArray.from_arrays([pa.array(spares, pa.int32()), keys], ["spare", "keys"])
            parts = list_array(parts, [len(of_text) for of_text in bands], parts.type)
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(shingles) for shingles in found], pa.int64()), parts], ["key", "index"])

    return texts.mapInArrow(index, "key long, index array<struct<spare: int, keys: array<long>>>")


def _shared_buckets(index: DataFrame) -> DataFrame:
    """Index keys that several sets have, without those that a set may leave out: (bucket, key, held)."""
    bands = index.select("key", F.posexplode("index").alias("band", "part"))
    entries = bands.select("key", "band", "part.spare", F.explode("part.keys").alias("bucket"))
    shared = entries.selectExpr("*", "count(*) OVER (PARTITION BY bucket) AS held").where("held > 1")
    ranked = shared.selectExpr("*", "row_number() OVER (PARTITION BY key, band ORDER BY held DESC, bucket) AS place")
    return ranked.where("place > spare").selectExpr("bucket", "key", "count(*) OVER (PARTITION BY bucket) AS held").where("held > 1")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(shingle_sets(Texts.of(batch["text"]), width))
            values = list_array(np.concatenate(found).view(np.int64), [len(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], values], ["key", "shingles"])

    return texts.mapInArrow(sets, "key long, shingles array<long>")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(right, "b").join(left, "a")


def _similar(percent: int) -> Column:
    """Whether the sets ``of_a`` and ``of_b`` reach the threshold; sizes are tried first."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    near_size = 100 * F.least(F.size("of_a"), F.size("of_b")) >= percent * F.greatest(F.size("of_a"), F.size("of_b"))
    return near_size & (100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))


def _centres(shared: DataFrame, met: DataFrame) -> DataFrame:
    """The set with which the sets of each bucket are compared: (bucket, centre).

    Of the sets in a bucket, the one that meets most others is closest to the middle of its family. It may have
    left out its key in other buckets of the family, so each bucket takes the centre that most of its sets have as their best.
    """
    first = shared.join(met, "key").groupBy("bucket").agg(F.max(F.struct("met", "key")).alias("centre"))
    best = shared.join(first, "bucket").groupBy("key").agg(F.max("centre").alias("centre"))
    votes = shared.join(best, "key").groupBy("bucket", "centre").agg(F.count("*").alias("votes"))
    return votes.groupBy("bucket").agg(F.max(F.struct("votes", "centre")).alias("most")).select("bucket", F.col("most.centre.key").alias("centre"))


def _compare_with_centres(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare every set b with its centre a, and index how it differs from it.

    Let u not be linked with the centre a, and v be any other set compared with it. If u and v are linked, then either

    * they share a shingle that a lacks. Each of them lacks few shingles of the other, so by the prefix
      principle they share one of the first that they have ``gained``; or
    * all they share is in a. Then they lack some of the same shingles of a, as u is closer to v than to a. Again
      one is among the first of u (``far``) and of v (``near``). There is none in v unless v is smaller than a.

    Gained shingles tell the members of a family apart; lost ones are common in it, and so are rarely needed.
    """
    compared = _with_sets(pairs, sets).select(
        "a", "b", _similar(percent).alias("linked"), F.array_except("of_b", "of_a").alias("gained"), F.array_except("of_a", "of_b").alias("lost"),
        F.size("of_a").alias("size_a"), F.size("of_b").alias("size"))
    other = 100 - percent
    bound = f"size * {other}L div {percent} + 1 - size(gained)"
    overlap = f"((size(gained) + size(lost)) * {100 + percent}L - (size - size_a) * {other}L) div {2 * (100 + percent)} + 1"
    return compared.selectExpr(
        "a", "b", "linked", "size", "size(gained) AS n_gained", f"slice(gained, 1, CAST(size * {other}L div 100 + 1 AS INT)) AS gained",
        f"CASE WHEN NOT linked THEN slice(lost, 1, CAST(greatest({bound}, 0) AS INT)) END AS far",
        f"slice(lost, 1, CAST(greatest(least({bound}, size(lost) + 1 - ({overlap})), 0) AS INT)) AS near")


def _partners(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with the same centre that may be linked though one of them is not linked with the centre."""

    def entries(name: str, lost: str) -> DataFrame:
        gained = F.transform("gained", lambda s: F.struct(s.alias("shingle"), F.col("n_gained").alias("more")))
        lacked = F.transform(lost, lambda s: F.struct(s.alias("shingle"), F.lit(0).alias("more")))
        rows = compared.where("NOT linked") if lost == "far" else compared
        of = F.struct(F.col("b").alias("key"), "size", (F.col("size") - F.col("n_gained")).alias("kept"))
        return rows.select("a", of.alias(name), F.explode(F.concat(gained, lacked)).alias("e")).select("a", name, "e.shingle", F.col("e.more").alias(f"{name}_more"))

    met = entries("u", "far").join(entries("v", "near"), ["a", "shingle"]).where("u.key <> v.key")
    # What they can have in common at most: shingles of the centre, and gained ones if they share any.
    common = "(least(u.kept, v.kept) + least(u_more, v_more))"
    return met.where(f"100L * {common} >= {percent}L * (u.size + v.size - {common})").select(
        F.least("u.key", "v.key").alias("a"), F.greatest("u.key", "v.key").alias("b")).distinct()


def similar_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", config: JoinConfig = JoinConfig()) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingle sets.

    Returns one row for each input row: ``id``, ``content`` (xxhash64 of the
    text), ``n_shingles``, ``key`` (identity of the set) and ``component_id``,
    the smallest id of the group.

    Texts that are null, empty or white space have no shingles, link with
    nothing and are their own group. Rows with equal sets are one group, also
    if they repeat an id. A null id never names a group that has another one.

    Equal sets are merged first. In each bucket of the index every set is
    compared with one centre, the set that meets most others. Sets that are
    not linked with their centre are compared with those that differ from
    the centre in the same shingles. So a family of near copies costs work in
    proportion to its size, and no link between different groups is missed.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("content"), F.col(text_column).alias("text"))
    profile = store(_profile(texts, config.width), "shingle-profile")

    # Of equal sets only the first row is indexed.
    named = profile.select("key", F.struct("id", "content").alias("row")).where("key IS NOT NULL")
    copied = named.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    repeats = named.join(copied, "key").where("row <> first").select("row.id", "row.content").distinct()
    repeats = store(repeats, "equal-sets")
    if repeats.count() <= BROADCAST_ROWS:
        repeats = F.broadcast(repeats)
    distinct = texts.alias("t").join(repeats.alias("r"), F.expr("t.id <=> r.id AND t.content = r.content"), "left_anti")
    shared = store(_shared_buckets(_index(distinct, profile.count(), config)), "shared-buckets").distinct()

    met = shared.groupBy("key").agg(F.sum("held").alias("met"))
    pairs = shared.join(_centres(shared, met), "bucket").select(F.col("centre").alias("a"), F.col("key").alias("b")).where("a <> b").distinct()

    chosen = profile.join(met, "key").groupBy(F.col("key").alias("set_key")).agg(F.min(F.struct("id", "content")).alias("row"))
    found = texts.join(chosen, (texts.content == F.col("row.content")) & texts.id.eqNullSafe(F.col("row.id")))
    sets = store(_sets(found.select(F.col("set_key").alias("key"), "text"), config.width).dropDuplicates(["key"]), "shingle-sets")

    compared = store(_compare_with_centres(pairs, sets, config.percent), "compared")
    others = _partners(compared, config.percent)
    links = compared.where("linked").select("a", "b").unionByName(_with_sets(others, sets).where(_similar(config.percent)).select("a", "b"))
    groups = connected_components(links)

    member = profile.join(groups, profile.key == groups.node, "left").withColumn("component", F.coalesce("component", "key")).drop("node")
    smallest = member.where("key IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return member.join(smallest, "component", "left").select(
        "id", "content", "n_shingles", "key", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def drop_similar_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", config: JoinConfig = JoinConfig()) -> DataFrame:
    """Keep one row of each group of ``similar_texts``: the one with the smallest id.

    Of rows with that id, the smallest content hash decides, and of exact
    repeats of the row's id and text any one stays. Rows without words are
    their own groups and all stay. Columns are unchanged.
    """
    groups = similar_texts(documents, id_column, text_column, config)
    groups = groups.withColumn("row", F.struct(F.col("id").isNull().alias("last"), "id", "content"))
    kept = groups.where("key IS NOT NULL").groupBy(F.struct(F.col("component_id").isNull(), "component_id", F.when(F.col("component_id").isNull(), F.col("key"))).alias("group"))
    kept = kept.agg(F.min("row").alias("row"), F.count("*").alias("rows"))
    repeated = groups.groupBy("row").agg(F.count("*").alias("copies"))
    kept = kept.join(repeated, "row").select(F.col("row.id").alias("_kept_id"), F.col("row.content").alias("_kept_content"), F.col("copies").alias("_copies"))
    words = F.coalesce(F.col(text_column), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    match = F.col(id_column).cast("long").eqNullSafe(F.col("_kept_id")) & (F.xxhash64(text_column) == F.col("_kept_content"))
    chosen = documents.where(words).join(kept, match)
    single = chosen.where("_copies = 1").select(*[documents[c] for c in documents.columns])
    several = chosen.where("_copies > 1").dropDuplicates(["_kept_id", "_kept_content"]).select(*[documents[c] for c in documents.columns])
    return single.unionByName(several).unionByName(documents.where(~words))
