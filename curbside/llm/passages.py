"""Near-duplicate passages across texts, found with compact windows.

For one hash function, the smallest shingle hash of a passage is its signature.
A Cartesian tree over the shingle hashes groups all passages of a text that have
the same signature into *compact windows*: every passage within positions l to r
that includes the smallest hash in between has that signature. A text of n
shingles has about 2 n / w windows that hold a passage of w shingles or
more. Passages of two texts that share signatures under enough hash functions
are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store
from curbside.llm.words import NON_SPACE, Texts, list_array, mix, slices, span_hashes, window_hashes
from curbside.session import ship_package


#: Each time around, unmatched texts are compared with so many times more of the texts that share a signature.
SOURCE_GROWTH = 32


@dataclass(frozen=True)
class PassageConfig:
    """Passages have ``least_words`` words or more; shingles have ``width`` words.
    Windows of ``functions`` hash functions are compared, of which ``agree``
    two texts must share. Passages are reported at a Jaccard similarity of ``similarity``.

    With eight functions, two of which must agree, about 0.01% of the pairs of passages with a similarity of 0.8 share too
    few signatures to be compared, and fewer than one in a million with 0.9."""

    least_words: int = 50
    width: int = 5
    similarity: float = 0.8
    functions: int = 8
    agree: int = 2

    @property
    def least(self) -> int:
        """Shingles in the shortest passage."""
        return self.least_words - self.width + 1


def compact_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """All (l, c, r) of ``least`` positions or more: c holds the first smallest hash of l to r, and l and r
    can't be moved out. These are the subtrees of the Cartesian tree, where equal smallest hashes make one node:
    a passage within l to r has the window's signature if it includes any of them."""
    repeats = len(np.unique(hashes)) < len(hashes)
    found, open_spans = [], [(0, len(hashes) - 1)] if len(hashes) >= least else []
    while open_spans:
        left, right = open_spans.pop()
        span = hashes[left : right + 1]
        lowest = left + int(span.argmin())
        found.append((left, lowest, right))
        for split in (left + np.flatnonzero(span == hashes[lowest])).tolist() if repeats else (lowest,):
            if split - left >= least:
                open_spans.append((left, split - 1))
            left = split + 1
        if right - left + 1 >= least:
            open_spans.append((left, right))
    return found


def _sequences(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in order. A-Z counts as lower case."""
    starts, ends, first = texts.runs(NON_SPACE[texts.data])
    shingles = window_hashes(span_hashes(texts.lower, starts, ends), width)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        yield shingles[begin : max(end - width + 1, begin)]


def _windows(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Compact windows: bucket (signature and function), row, size of the text, extent, the first
    and last place of the signature, and ``near``, a hash of what follows it, which tells contexts apart."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [[np.zeros(0, kind)] for kind in (np.int64, np.int64, *[np.int32] * 6)]
            for row, shingles in zip(batch["row"].to_pylist(), _sequences(Texts.of(batch["text"]), config.width)):
                repeats = len(np.unique(shingles)) < len(shingles)
                for function in range(config.functions):
                    values = mix(shingles + np.uint64(function + 1))
                    spans = compact_windows(values, config.least)
                    if not spans:
                        break
                    left, lowest, right = np.array(spans).T
                    bucket = values[lowest] - values[lowest] % np.uint64(config.functions) + np.uint64(function)
                    near = shingles[np.minimum(lowest + config.width, len(shingles) - 1)] >> np.uint64(33)
                    last = np.array([a + np.flatnonzero(values[a : b + 1] == values[a])[-1] for a, b in zip(lowest, right)]) if repeats else lowest
                    for column, values_of in zip(columns, (bucket.view(np.int64), np.full(len(left), row), np.full(len(left), len(shingles)), left, right, lowest, last, near)):
                        column.append(values_of)
            arrays = [pa.array(np.concatenate(c).astype(c[0].dtype)) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "row", "size", "l", "r", "first", "last", "near"])

    return texts.mapInArrow(windows, "bucket long, row long, size int, l int, r int, first int, last int, near int")


def _pairs(met: DataFrame, config: PassageConfig) -> DataFrame:
    """Pairs of texts that share signatures under enough functions, from the windows ``one`` and ``other`` that share one.
    The shorter text is the source."""
    shorter = "(one.size, one.row) < (other.size, other.row)"
    function = F.pmod("bucket", F.lit(config.functions))
    met = met.where("one.row <> other.row").select(
        F.expr(f"if({shorter}, other.row, one.row)").alias("row"), F.expr(f"if({shorter}, one.row, other.row)").alias("source"), function.alias("function"))
    return met.groupBy("row", "source").agg(F.count_distinct("function").alias("agree")).where(F.col("agree") >= config.agree).drop("agree")


def _unmatched(shared: DataFrame, matches: DataFrame, config: PassageConfig) -> DataFrame:
    """Windows whose signature lies in no match yet, and those that share a passage's length with such a window."""
    more = config.width - 1
    extents = matches.selectExpr("row", "start AS a", f"end - {more} AS b").unionByName(
        matches.selectExpr("source AS row", "source_start AS a", f"source_end - {more} AS b"))
    extents = extents.groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("extents"))
    met = " AND ".join(f"exists(extents, e -> e.a <= {place} AND {place} < e.b)" for place in ("first", "last"))
    unmatched = shared.join(extents, "row", "left").where(f"extents IS NULL OR NOT ({met})")
    free = unmatched.groupBy("row").agg(F.collect_set(F.struct("l", "r")).alias("free"))
    return shared.join(free, "row").where(f"exists(free, w -> least(w.r, r) - greatest(w.l, l) + 1 >= {config.least})").drop("free")


def _similar_parts(one: np.ndarray, other: np.ndarray, common: np.ndarray, where: np.ndarray, config: PassageConfig) -> Iterator[tuple[int, int, int, int, float]]:
    """Similar extents among the shingles ``common`` of ``one``, which are at ``where`` in ``other``.

    Starts with all of them; as long as the extents aren't similar enough, they are split at the widest gap.
    """
    parts = [(0, len(common))]
    while parts:
        begin, end = parts.pop()
        if end - begin < config.least * config.similarity:
            continue
        mine, theirs = common[begin:end], where[begin:end]
        a, b, c, d = int(mine[0]), int(mine[-1]) + 1, int(theirs.min()), int(theirs.max()) + 1
        left, right = np.unique(one[a:b]), np.unique(other[c:d])
        both = len(np.intersect1d(left, right, assume_unique=True))
        similarity = both / (len(left) + len(right) - both)
        if similarity >= config.similarity:
            if max(b - a, d - c) >= config.least:
                yield a, b, c, d, similarity
            continue
        gaps = np.maximum(np.diff(mine), np.abs(np.diff(theirs)))
        split = begin + 1 + int(gaps.argmax())
        parts += [(begin, split), (split, end)]


def match_passages(one: np.ndarray, other: np.ndarray, config: PassageConfig) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages of ``one`` that nearly repeat in ``other``: both extents in shingles, and the similarity.

    A shingle can have several places in ``other``. The one whose offset most shingles share counts, so
    another copy of a line doesn't break up a passage. What is not matched so is looked for again
    among the shingles of near offsets, and of equal ones.
    """
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    first = np.searchsorted(ranked, one)
    counts = np.searchsorted(ranked, one, "right") - first
    free, least = counts > 0, config.least * config.similarity

    def places() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every free shingle with each of its places, in slices of bounded size."""
        left = np.flatnonzero(free)
        slice_of = np.cumsum(counts[left]) >> 20
        for part in np.split(left, np.flatnonzero(np.diff(slice_of)) + 1):
            many = counts[part]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            yield np.repeat(part, many), order[np.repeat(first[part], many) + step]

    def shared_offsets() -> np.ndarray:
        return sum(np.bincount(place - at + len(one), minlength=len(one) + len(other)) for at, place in places())

    def matches(low: int, high: int) -> list[tuple[int, int, int, int, float]]:
        common, where = [], []
        for at, place in places():
            offset = place - at + len(one)
            near = (low <= offset) & (offset < high)
            at, place, offset = at[near], place[near], offset[near]
            best = np.lexsort((-support[offset], at))
            at, chosen = np.unique(at[best], return_index=True)
            common.append(at)
            where.append(place[best][chosen])
        return list(_similar_parts(one, other, np.concatenate(common), np.concatenate(where), config))

    for width in (len(one) + len(other), config.least, 1):
        if free.sum() < least:
            return
        support = shared_offsets()
        total = np.concatenate([[0], np.cumsum(support)])
        lows = np.arange(0, len(support), max(width // 2, 1)) if width <= config.least else np.zeros(1, dtype=np.int64)
        highs = np.minimum(lows + width, len(support))
        for k in np.flatnonzero(total[highs] - total[lows] >= least).tolist():
            if free.sum() < least:
                return
            for match in matches(int(lows[k]), int(highs[k])):
                free[match[0] : match[1]] = False
                yield match


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", config: PassageConfig = PassageConfig()) -> DataFrame:
    """Passages that nearly repeat in another text.

    Returns ``id``, ``start`` and ``end`` (words from 0, end exclusive) of a passage, and
    ``source_id``, ``source_start``, ``source_end`` of where it repeats, with the Jaccard
    ``similarity`` of the shingles. The shorter text is the source. Of the texts that share a signature,
    each is first compared with the shortest, and with the shortest in which the signature goes on alike.
    Texts whose passage around the signature was not matched are then compared with more and more
    of the others, at last with all. So a passage that many texts share gives a few rows for each of them, and
    a text that quotes only part of it keeps no others apart.

    Null, empty and short texts have no passages. Rows with the same id and text
    are one text; equal texts with different ids repeat each other. Passages
    that repeat only within a text aren't reported.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    held = _windows(texts.select("row", "text"), config).selectExpr(
        "*", "max(row) OVER (PARTITION BY bucket) <> min(row) OVER (PARTITION BY bucket) AS held")
    shared = store(held.where("held").drop("held"), "shared-windows")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(_sequences(Texts.of(batch["text"]), config.width))
            values = list_array(np.concatenate(found).view(np.int64), [len(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], values], ["row", "id", "shingles"])

    involved = shared.select("row").distinct()
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.join(involved, "row").select("row", "id", "text").mapInArrow(sequences, f"row long, id {kind}, shingles array<long>")
    found = store(found.dropDuplicates(["row"]), "passage-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(len(batch)):
                one, other = (np.asarray(batch[c][at].values).view(np.uint64) for c in ("shingles", "other"))
                for a, b, c, d, similarity in match_passages(one, other, config):
                    rows.append((at, a, b + config.width - 1, c, d + config.width - 1, similarity))
            at, *values = zip(*rows) if rows else [()] * 6
            at = pa.array(at, pa.int64())
            numbers = [pa.array(v, pa.int64()) for v in values[:4]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(at), *numbers[:2], batch["source"].take(at), *numbers[2:], pa.array(values[4], pa.float64())],
                ["row", "start", "end", "source", "source_start", "source_end", "similarity"])

    def compare(pairs: DataFrame) -> DataFrame:
        source = found.select(F.col("row").alias("source"), F.col("shingles").alias("other"))
        matches = pairs.join(source, "source").join(found, "row").select("row", "shingles", "source", "other").mapInArrow(
            verify, "row long, start long, end long, source long, source_start long, source_end long, similarity double")
        return store(matches, "passage-matches")

    text = F.struct("size", "row")
    members = shared.select("bucket", "near", text.alias("one"))
    shortest = members.groupBy("bucket").agg(F.min("one").alias("other"))
    alike = members.groupBy("bucket", "near").agg(F.min("one").alias("other"))
    met = members.join(shortest, "bucket").select("bucket", "one", "other").unionByName(members.join(alike, ["bucket", "near"]).select("bucket", "one", "other"))
    pairs = store(_pairs(met, config), "passage-pairs")
    done, matches = pairs, compare(pairs)

    ranked = shared.selectExpr("*", "dense_rank() OVER (PARTITION BY bucket ORDER BY size, row) AS rank")
    sources, most = 1, None
    while most is None or sources < most:
        sources *= SOURCE_GROWTH
        unmatched = store(_unmatched(shared, matches, config), "unmatched-windows")
        ranked = store(ranked.join(unmatched.select("bucket").distinct(), "bucket", "left_semi"), "ranked-windows")
        most = ranked.agg(F.max("rank")).first()[0] or 0
        others = ranked.where(F.col("rank") <= sources).select("bucket", text.alias("other"))
        met = unmatched.select("bucket", text.alias("one")).join(others, "bucket")
        pairs = store(_pairs(met, config).join(done, ["row", "source"], "left_anti"), "passage-pairs")
        done, matches = done.unionByName(pairs), matches.unionByName(compare(pairs))

    ids = found.select("row", "id")
    named = matches.join(ids, "row").join(ids.select(F.col("row").alias("source"), F.col("id").alias("source_id")), "source")
    return named.select("id", "start", "end", "source_id", "source_start", "source_end", "similarity").distinct()
