"""Benchmark decontamination with suffix arrays over the training texts.

Every slice of the documents gets a suffix array over its words: the places
where a benchmark passage could begin, sorted by the words that follow. Each
benchmark suffix is looked up in it by binary search, which yields every place
where its window occurs; windows that follow one another make up the longest
verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store
from curbside.llm.words import ALPHANUMERIC, Texts, list_array, mix, slices, span_hashes
from curbside.session import ship_package

#: Consecutive benchmark words that count as contamination.
WINDOW = 10
#: Benchmark text that is sent to the executors at once; more is handled in further passes.
BLOCK_BYTES = 16 << 20
#: Stands for the id of an item without one.
UNNAMED = -(1 << 63)


@dataclass
class Suffixes:
    """Benchmark suffixes as rows of ``window`` word hashes, padded with zeros."""

    rows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, items: list[int], texts: list[str | None], window: int) -> Suffixes:
        found = Texts.of(pa.array(texts, pa.string()))
        starts, ends, first = found.runs(ALPHANUMERIC[found.data])
        words = span_hashes(found.lower, starts, ends)
        counts = np.diff(first)
        # A suffix begins a window if enough words follow; a short item is one window.
        begins = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, a + max(n - window, 0) + 1) for a, n in zip(first[:-1], counts) if n)])
        owner = np.searchsorted(first, begins, side="right") - 1
        lengths = np.minimum(counts[owner], window)
        padded = np.concatenate([words, np.zeros(window, np.uint64)])
        rows = padded[begins[:, None] + np.arange(window)]
        rows[np.arange(window) >= lengths[:, None]] = 0
        named = np.array([UNNAMED if item is None else item for item in items], dtype=np.int64)
        return cls(rows, lengths, named[owner], np.unique(words))


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word hashes as byte strings that sort and compare as a whole."""
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * rows.shape[1]}").ravel()


def _known(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return np.zeros(len(words), dtype=bool)
    # A bit table rules out most words before the exact search.
    table = np.zeros(1 << 20, dtype=bool)
    table[vocabulary >> np.uint64(44)] = True
    maybe = table[words >> np.uint64(44)]
    at = np.flatnonzero(maybe)
    place = np.minimum(np.searchsorted(vocabulary, words[at]), len(vocabulary) - 1)
    maybe[at] = vocabulary[place] == words[at]
    return maybe


def find_passages(texts: Texts, suffixes: Suffixes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where benchmark windows occur in the texts.

    Returns the number of each text's first word (one more closes), and for each
    occurrence its first word, its length and the benchmark item.
    """
    starts, ends, first = texts.runs(ALPHANUMERIC[texts.data])
    words = span_hashes(texts.lower, starts, ends)
    known = _known(words, suffixes.words)
    # Number of benchmark words in a row from each word on, within its text.
    stops = np.union1d(np.flatnonzero(~known), first[1:])
    stops = np.append(stops, len(words))
    places = np.flatnonzero(known)
    limit = stops[np.searchsorted(stops, places, side="right")]
    hits = []
    padded = np.concatenate([words, np.zeros(window, np.uint64)])
    for length in np.unique(suffixes.lengths):
        begins = places[limit - places >= length]
        if not len(begins):
            continue
        keys = _as_keys(padded[begins[:, None] + np.arange(length)])
        order = np.argsort(keys, kind="stable")
        array = keys[order]
        own = suffixes.lengths == length
        wanted = _as_keys(suffixes.rows[own][:, :length])
        low, high = np.searchsorted(array, wanted, side="left"), np.searchsorted(array, wanted, side="right")
        count = high - low
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        hits.append((begins[order[which]], np.full(count.sum(), length), np.repeat(suffixes.items[own], count)))
    if not hits:
        nothing = np.zeros(0, np.int64)
        return first, nothing, nothing, nothing
    return first, *(np.concatenate(part) for part in zip(*hits))


def _scan(frame: DataFrame, suffixes: Suffixes, window: int, last: bool) -> DataFrame:
    """Add the hit words and items of one benchmark block to the lists of each row; the last pass drops the text."""
    result = frame.drop("text") if last else frame
    shared = frame.sparkSession.sparkContext.broadcast(suffixes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, begins, lengths, items = find_passages(Texts.of(batch["text"]), shared.value, window)
            covered = np.zeros(first[-1] + 1, dtype=np.int64)
            np.add.at(covered, begins, 1)
            np.add.at(covered, begins + lengths, -1)
            hit = np.flatnonzero(np.cumsum(covered)[:-1] > 0)
            text = np.searchsorted(first, hit, side="right") - 1
            pairs = np.unique(np.stack([np.searchsorted(first, begins, side="right") - 1, items], axis=1), axis=0)
            words, passages = batch["hit_words"].to_pylist(), batch["items"].to_pylist()
            for k in np.unique(text).tolist():
                words[k] = sorted({*words[k], *(hit[text == k] - first[k]).tolist()})
                passages[k] = sorted({*passages[k], *pairs[pairs[:, 0] == k, 1].tolist()} - {UNNAMED})
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"n_words": pa.array(np.diff(first), pa.int64()), "hit_words": pa.array(words, pa.list_(pa.int32())), "items": pa.array(passages, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    names = result.columns
    return frame.mapInArrow(scan, result.schema)


def find_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each text that lie in a benchmark passage.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. A passage is ``window`` consecutive words of an item; an item with
    fewer words is one passage, an item without words none. ``benchmark`` has
    item_id and text.

    Returns one row for each document row: the columns ``keep`` in a struct
    ``row``, ``n_words``, ``hit_words`` (numbers of the words, from 0) and
    ``items`` (ids of the items found, sorted; items without an id mark words
    but aren't listed). Null and empty texts have no words.

    A benchmark of more than ``block_bytes`` is cut into blocks of about half
    that size, and each block is one pass over the documents.
    """
    ship_package(documents.sparkSession)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // block_bytes if total > block_bytes else 1
    frame = documents.select(
        F.struct(*keep).alias("row"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<bigint>").alias("items"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").collect()
        if block:
            frame = store(frame, "decontamination-pass")
        suffixes = Suffixes.of([r[0] for r in part], [r[1] for r in part], window)
        frame = _scan(frame, suffixes, window, last=block == blocks - 1)
    return frame
