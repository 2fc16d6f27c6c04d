"""Ranked search: the best texts for each of many queries, by a score of the words they share.

Texts become vectors of the words that queries use. Vectors of texts of like length share a trie whose paths run from
rare to frequent words. Each query descends it depth first, best branches first, and leaves out those whose largest
possible score is below the best scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.storage import store
from curbside.llm.words import ALPHANUMERIC, Texts, list_array, slices, span_hashes
from curbside.session import ship_package

#: Bytes of queries that are searched in one pass over the texts.
BLOCK_BYTES = 1 << 20
#: Entries of the vectors that share tries in a task.
_ENTRIES = 4_000_000
#: Nodes that are expanded in one step, and texts that are scored at once instead of descending further.
_WIDTH, _FEW = 4096, 512


def _saturated(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences add for each unit of a word's weight: ever less for more of them, and less in a long text."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


@dataclass
class Queries:
    """The queries of a block; query i has the words ``words[bounds[i]:bounds[i + 1]]``, numbers in the sorted hashes ``vocabulary``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Queries:
        column = Texts.of(pa.array(texts, pa.string()))
        starts, ends, first = column.runs(ALPHANUMERIC[column.data])
        vocabulary, number = np.unique(span_hashes(column.lower, starts, ends), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        pairs = np.unique(owner * np.int64(len(vocabulary) + 1) + number)
        owner, words = np.divmod(pairs, len(vocabulary) + 1)
        return cls(ids, vocabulary, words, np.searchsorted(owner, np.arange(len(ids) + 1)))


def term_vectors(documents: DataFrame, vocabulary: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n`` (words of the whole text, with repeats) and, for the words in ``vocabulary``, ``terms`` and ``counts``. Texts without a word are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            texts = Texts.of(batch["text"])
            starts, ends, first = texts.runs(ALPHANUMERIC[texts.data])
            hashes = span_hashes(texts.lower, starts, ends)
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            held = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
            owner = np.searchsorted(first, held, side="right") - 1
            pairs, counts = np.unique(owner * np.int64(len(known) + 1) + place[held], return_counts=True)
            owner, terms = np.divmod(pairs, len(known) + 1)
            sizes = np.bincount(owner, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(first), pa.int64()), list_array(terms.astype(np.int32), sizes, pa.int32()), list_array(counts.astype(np.int32), sizes, pa.int32())],
                ["id", "n", "terms", "counts"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(read, "id long, n long, terms array<int>, counts array<int>").where("n > 0")


@dataclass
class Level:
    """The nodes at one depth of a trie: their word, its most occurrences, the least length of a text below,
    the texts below (``begin`` to ``end`` in the trie's order; the first ``done`` of them end here) and the first child (one more closes)."""

    word: np.ndarray
    most: np.ndarray
    least: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    done: np.ndarray
    child: np.ndarray


class Trie:
    """Term vectors, each sorted from rare to frequent words, that share their common beginnings.

    ``bounds``, ``words`` and ``counts`` hold the vectors one after another, ``length`` the relative length of each text.
    """

    def __init__(self, bounds: np.ndarray, words: np.ndarray, counts: np.ndarray, length: np.ndarray, vocabulary: int):
        self.bounds, self.words, self.counts, self.length = bounds, words, counts, length
        self.highest = np.zeros(vocabulary, dtype=np.int64)
        np.maximum.at(self.highest, words, counts)
        self.shortest = int(length.min())
        self.order = np.zeros(len(length), dtype=np.int64)
        self.levels: list[Level] = []
        going, node, sizes = np.arange(len(length)), np.zeros(len(length), dtype=np.int64), np.diff(bounds)
        free = np.zeros(1, dtype=np.int64)  # where the texts below each node of the level above begin
        depth = 0
        while len(going):
            at = bounds[going] + depth
            key = node * vocabulary + words[at]
            order = np.argsort(key, kind="stable")
            going, key, count = going[order], key[order], counts[at[order]]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            size = np.diff(np.append(first, len(key)))
            node = np.repeat(np.arange(len(first)), size)
            parent, word = np.divmod(key[first], vocabulary)
            before = first - first[np.searchsorted(parent, parent)]
            begin = free[parent] + before
            ended = sizes[going] == depth + 1
            done = np.bincount(node[ended], minlength=len(first))
            places = np.cumsum(done) - done
            self.order[np.repeat(begin - places, done) + np.arange(int(done.sum()))] = going[ended]
            if self.levels:
                self.levels[-1].child = np.searchsorted(parent, np.arange(len(self.levels[-1].word) + 1))
            self.levels.append(Level(word, np.maximum.reduceat(count, first), np.minimum.reduceat(length[going], first), begin, begin + size, done, np.zeros(len(first) + 1, np.int64)))
            free = begin + done
            going, node = going[~ended], node[~ended]
            depth += 1

    def scores(self, texts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some texts; ``weights`` has the weight of every word, 0 for those not in the query."""
        sizes = self.bounds[texts + 1] - self.bounds[texts]
        ends = np.cumsum(sizes)
        at = np.repeat(self.bounds[texts] - ends + sizes, sizes) + np.arange(int(ends[-1]))
        owner = np.repeat(np.arange(len(texts)), sizes)
        own = np.flatnonzero(weights[self.words[at]])
        at, owner = at[own], owner[own]
        total = np.zeros(len(texts), dtype=np.int64)
        np.add.at(total, owner, weights[self.words[at]] * _saturated(self.counts[at], self.length[texts[owner]]))
        return total

    def search(self, query: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` all texts that may belong to it. ``query`` has the query's words in order."""
        ceiling = weights[query] * np.where(self.highest[query] > 0, _saturated(np.maximum(self.highest[query], 1), self.shortest), 0)
        rest = np.append(np.cumsum(ceiling[::-1])[::-1], 0)
        stack = [self._rated(0, np.arange(len(self.levels[0].word)), 0, query, weights, rest)] if self.levels else []
        while stack:
            depth, nodes, so_far, bound = stack.pop()
            hopeful = np.flatnonzero(bound >= max(best.least, 1))
            if len(hopeful) > _WIDTH:
                hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
                later, hopeful = hopeful[_WIDTH:], hopeful[:_WIDTH]
                stack.append((depth, nodes[later], so_far[later], bound[later]))
            if not len(hopeful):
                continue
            nodes, so_far, level = nodes[hopeful], so_far[hopeful], self.levels[depth]
            below = level.end[nodes] - level.begin[nodes]
            few = int(below.sum()) <= _FEW
            size = below if few else level.done[nodes]
            ends = np.cumsum(size)
            if ends[-1]:
                texts = self.order[np.repeat(level.begin[nodes] - ends + size, size) + np.arange(int(ends[-1]))]
                best.offer(texts, self.scores(texts, weights))
            if not few:
                count = level.child[nodes + 1] - level.child[nodes]
                ends = np.cumsum(count)
                children = np.repeat(level.child[nodes] - ends + count, count) + np.arange(int(ends[-1]))
                if len(children):
                    stack.append(self._rated(depth + 1, children, np.repeat(so_far, count), query, weights, rest))

    def _rated(self, depth: int, nodes: np.ndarray, so_far: np.ndarray | int, query: np.ndarray, weights: np.ndarray, rest: np.ndarray) -> tuple:
        """Nodes with the most that their paths can add to a score, and the most that any text below them can have."""
        level = self.levels[depth]
        word = level.word[nodes]
        so_far = so_far + weights[word] * _saturated(level.most[nodes], level.least[nodes])
        return depth, nodes, so_far, so_far + rest[np.searchsorted(query, word, side="right")]


class Best:
    """The ``size`` best texts of a query so far; of equal scores the smallest ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 0
        self.ids, self.scores, self.names = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, texts: np.ndarray, scores: np.ndarray) -> None:
        chosen = np.flatnonzero(scores >= max(self.least, 1))
        ids, scores = np.concatenate([self.ids, self.names[texts[chosen]]]), np.concatenate([self.scores, scores[chosen]])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


_UNNAMED = np.iinfo(np.int64).max  # stands for a null id: last among equal scores


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until their vectors have _ENTRIES entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch["terms"].flatten())
        if entries >= _ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _best_in_task(vectors: DataFrame, queries: Queries, found_in: np.ndarray, weights: np.ndarray, top: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score`` of the ``top`` best texts of each task."""
    rank = np.argsort(np.argsort(found_in, kind="stable"), kind="stable")
    by_rank = np.zeros(len(rank), dtype=np.int64)
    by_rank[rank] = weights
    sorted_queries = [np.sort(rank[queries.words[a:b]]) for a, b in zip(queries.bounds[:-1], queries.bounds[1:])]
    shared = vectors.sparkSession.sparkContext.broadcast((rank, by_rank, sorted_queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, weights, asked = shared.value
        best = [Best(top) for _ in asked]
        own = np.zeros(len(rank), dtype=np.int64)
        for table in _gathered(batches):
            table = table.combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            names = table["id"].fill_null(_UNNAMED).to_numpy()
            length = table["m"].to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            words = rank[table["terms"].combine_chunks().flatten().to_numpy()]
            order = np.argsort(owner * np.int64(len(rank)) + words)
            words, counts = words[order], table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)[order]
            # Texts of like length share a trie, so that its most occurrences and least length go together.
            kind = np.where(sizes > 0, np.log2(length).astype(np.int64), -1)
            for like in np.unique(kind[kind >= 0]):
                chosen = np.flatnonzero(kind == like)
                entries = kind[owner] == like
                trie = Trie(np.concatenate([[0], np.cumsum(sizes[chosen])]), words[entries], counts[entries], length[chosen], len(rank))
                for query, found in zip(asked, best):
                    own[query] = weights[query]
                    found.names = names[chosen]
                    trie.search(query, own, found)
                    own[query] = 0
        query = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
        ids = np.concatenate([found.ids for found in best]) if best else np.zeros(0, np.int64)
        scores = np.concatenate([found.scores for found in best]) if best else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids, mask=ids == _UNNAMED), pa.array(scores)], ["query", "id", "score"])

    return vectors.mapInArrow(search, "query long, id long, score long")


def _search_block(documents: DataFrame, queries: Queries, top: int, id_column: str, text_column: str) -> DataFrame:
    vectors = store(term_vectors(documents, queries.vocabulary, id_column, text_column), "term-vectors")
    texts, words = vectors.agg(F.count("*"), F.sum("n")).first()
    found_in = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in found_in], dtype=np.int64)
    relative = F.expr(f"CAST(50 + (50 * n * CAST({texts} AS DECIMAL(20, 0))) DIV {words or 1} AS BIGINT)")
    best = _best_in_task(vectors.withColumn("m", relative), queries, found_in, weights, top)
    # Parts of a query's texts are ranked first, so that no task gets what all tasks found.
    by_score = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    parts = best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("place", F.row_number().over(Window.partitionBy("query", "part").orderBy(*by_score)))
    ranked = parts.where(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("rank") <= top)
    names = documents.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "id", "score")


def search_texts(documents: DataFrame, queries: DataFrame, top: int = 50, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` best texts for each row of ``queries`` (``item_id``, ``text``).

    Words are runs of digits, Latin letters and non-ASCII characters, A-Z in lower case. A word weighs more the fewer texts
    hold it; more occurrences in a text add ever less, and less in a text that is longer than the mean. Scores are integers,
    so they are the same on every cluster. Returns ``item_id``, ``rank`` (from 1), ``id`` and ``score`` of texts with a score
    above 0; of equal scores the smaller id comes first, a null id last.

    Every row of ``documents`` is a text of its own. Rows of ``queries`` that repeat another row count once. Null texts hold no
    word and are never found; queries without a word find nothing. Queries of more than ``block_bytes`` are cut into
    blocks of about half that size, and each block is one pass over the texts.
    """
    ship_package(documents.sparkSession)
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // block_bytes if total > block_bytes else 1
    result = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").distinct().collect()
        found = _search_block(documents, Queries.of([row[0] for row in rows], [row[1] for row in rows]), top, id_column, text_column)
        result = found if result is None else result.unionByName(found)
    return result
