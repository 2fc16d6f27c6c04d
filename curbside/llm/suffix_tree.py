"""A language model of texts: a probabilistic suffix tree over the bytes of their words.

The tree holds contexts of up to DEPTH bytes. A context stays in it if what follows it differs enough from what
follows its longest kept suffix. The next byte is predicted from the longest kept context that ends here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from curbside.llm.storage import store
from curbside.llm.words import NON_SPACE, Texts, list_array, slices, span_hashes
from curbside.session import ship_package

#: Longest context in bytes; with the byte that follows it fits a 64-bit integer and leaves room for its length.
DEPTH = 6
#: Ends a text, and stands for what comes before its first word. White space isn't part of words.
END = 0x0A
#: A word is frequent if it makes up one of so many tokens, so there are never more frequent words than this.
FREQUENT = 1 << 20
#: Entries of the tree that are sent to the workers at once (12 bytes each). A larger tree takes several passes.
BLOCK_ENTRIES = 5_000_000

#: How much a context's suffix counts in its smoothed shares: as many occurrences for each distinct byte that followed the context.
SMOOTHING = 5

_GRAM, _WORD, _UNSEEN_WORD = 0, 1, 2
_CONTEXT = 1 << 59  # marks the entry of a context itself
#: Grams that a task counts together before it passes them on.
_HELD_GRAMS = 4 << 20
_CHUNK = 1 << 19


def _block_of(pair: Column | np.ndarray, blocks: int) -> Column | np.ndarray:
    """The block of all contexts that end in the same two bytes."""
    return pair * 40503 % 65521 % blocks


class Spelling:
    """Texts as sequences of symbols: the bytes of their words, one space between two words, and END after the last.

    ``grams`` gives each symbol together with the DEPTH symbols before it, the last one in the lowest byte.
    """

    def __init__(self, texts: Texts):
        inside = NON_SPACE[texts.data]
        self.starts, self.ends, self.first = texts.runs(inside)
        self.words = span_hashes(texts.lower, self.starts, self.ends)
        kept = inside.copy()
        leads = np.zeros(len(self.starts) + 1, dtype=bool)
        leads[self.first[:-1]] = True
        kept[self.starts[~leads[:-1]] - 1] = True
        closes = np.cumsum(texts.totals(kept) + DEPTH + 1) - 1
        self.texts_end = closes + 1
        opens = np.concatenate([[0], self.texts_end[:-1]])
        size = int(self.texts_end[-1]) if len(closes) else 0
        self.symbols = np.full(size, END, dtype=np.uint8)
        self.scored = np.ones(size, dtype=bool)
        for before in range(DEPTH):
            self.scored[opens + before] = False
        spelled = self.scored.copy()
        spelled[closes] = False
        self.symbols[spelled] = np.where(inside, texts.lower, 0x20)[kept]

    def grams(self) -> Iterator[tuple[int, np.ndarray]]:
        """The place of the first symbol of each chunk, and the grams that end at its symbols."""
        for start in range(0, len(self.symbols), _CHUNK):
            begin = max(start - DEPTH, 0)
            part = self.symbols[begin : start + _CHUNK].astype(np.uint64)
            grams = part.copy()
            for before in range(1, DEPTH + 1):
                grams[before:] |= part[:-before] << np.uint64(8 * before)
            yield start, grams[start - begin :]

    def sums(self, rate: Callable[[np.ndarray], np.ndarray], block: int, blocks: int) -> np.ndarray:
        """For each text, the sum of ``rate`` over its grams whose context is in ``block``."""
        total = np.zeros(len(self.texts_end))
        for at, grams in self.grams():
            places = np.flatnonzero(self.scored[at : at + len(grams)])
            grams = grams[places].view(np.int64)
            if blocks > 1:
                own = _block_of((grams >> 8) & 0xFFFF, blocks) == block
                places, grams = places[own], grams[own]
            owner = np.searchsorted(self.texts_end, places + at, side="right")
            total += np.bincount(owner, weights=rate(grams), minlength=len(total))
        return total


def _count(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    edges = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(sorted_values) else np.zeros(0, np.int64)
    return sorted_values[edges], np.diff(np.append(edges, len(sorted_values)))


def _count_all(documents: DataFrame, learn: Column, text_column: str) -> DataFrame:
    """``kind``, ``key`` and ``n``: grams of the texts to learn from, and the words of all, each text's end being the word 0."""

    def rows(kind: int, values: np.ndarray) -> pa.RecordBatch:
        values.sort()
        keys, counts = _count(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["kind", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held = [], 0
        for batch in slices(batches):
            learned = batch["learn"].to_numpy(zero_copy_only=False)
            for kind, chosen in ((_WORD, learned), (_UNSEEN_WORD, ~learned)):
                part = batch.filter(pa.array(chosen))
                if not len(part):
                    continue
                spelling = Spelling(Texts.of(part["text"]))
                yield rows(kind, np.append(spelling.words, np.zeros(len(part), np.uint64)))
                if kind == _WORD:
                    grams += [found[spelling.scored[at : at + len(found)]] for at, found in spelling.grams()]
                    held += len(spelling.symbols)
                    if held >= _HELD_GRAMS:
                        yield rows(_GRAM, np.concatenate(grams))
                        grams, held = [], 0
        if grams:
            yield rows(_GRAM, np.concatenate(grams))

    texts = documents.select(F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    counts = texts.mapInArrow(count, "kind tinyint, key long, n long")
    return store(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "text-counts")


def _grow(grams: DataFrame, nats: float) -> tuple[np.ndarray, DataFrame]:
    """The probabilities without a context (log10, by byte), and the entries (key, value) of the kept contexts.

    An entry's key is a context and the byte after it, with the context's length in the bits above; its value is the log10
    probability of the byte. A context's own entry has the weight of its suffix for bytes that never followed it.
    """
    levels = [grams]
    for length in range(DEPTH - 1, -1, -1):
        shorter = levels[0].groupBy(F.col("key").bitwiseAND((1 << 8 * (length + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
        levels.insert(0, store(shorter, f"contexts-{length}"))
    counts = np.full(256, 0.5)
    for row in levels[0].collect():
        counts[row.key] += row.n
    root = np.log10(counts / counts.sum())

    spark = grams.sparkSession
    above = spark.createDataFrame([(byte, float(10**value)) for byte, value in enumerate(root)], "suffix long, expected double")
    entries = None
    for length in range(1, DEPTH + 1):
        followed = levels[length].withColumn("suffix", F.col("key").bitwiseAND((1 << 8 * length) - 1)).join(above, "suffix")
        followed = followed.withColumn("context", F.shiftright("key", 8))
        of_context = Window.partitionBy("context")
        counted = followed.select(
            "key", "context", "n", "expected", F.sum("n").over(of_context).alias("total"), F.count("*").over(of_context).alias("kinds"),
            F.sum(F.col("n") * (F.log("n") - F.log("expected"))).over(of_context).alias("gain"))
        # How much better the context's own shares explain what followed it, in nats; each of them has to pay for itself.
        kept = F.col("gain") - F.col("total") * F.log("total") > nats * F.col("kinds")
        of_suffix = SMOOTHING * F.col("kinds")
        smoothed = (F.col("n") + of_suffix * F.col("expected")) / (F.col("total") + of_suffix)
        level = counted.select(
            "key", F.when(kept, smoothed).otherwise(F.col("expected")).cast("float").alias("expected"),
            F.when(kept, F.log10(of_suffix / (F.col("total") + of_suffix))).cast("float").alias("weight"))
        level = store(level if length < DEPTH else level.where("weight IS NOT NULL"), f"tree-{length}")
        above = level.select(F.col("key").alias("suffix"), "expected")
        kept = level.where("weight IS NOT NULL")
        own = kept.select((F.shiftright("key", 8) + _CONTEXT).alias("key"), F.col("weight").alias("value")).distinct()
        both = kept.select("key", F.log10("expected").cast("float").alias("value")).unionByName(own).withColumn("key", F.col("key") + (length << 56))
        entries = both if entries is None else entries.unionByName(both)
    return root, entries


@dataclass
class SuffixTreeModel:
    """``root`` and ``entries`` form the tree; ``words`` holds ``key``, ``n`` (occurrences in the texts learned from) and ``everywhere``."""

    root: np.ndarray
    entries: DataFrame
    words: DataFrame
    tokens: int
    vocabulary: int
    all_tokens: int

    def total(self) -> float:
        """All tokens, with half an occurrence added for each word and for an unknown one."""
        return self.tokens + 0.5 * (self.vocabulary + 1)


def fit_suffix_tree(documents: DataFrame, learn: Column | None = None, text_column: str = "text", nats: float = 1.5) -> SuffixTreeModel:
    """Learn from the whole texts of all rows for which ``learn`` is true (all by default).

    Words are what white space separates, A-Z in lower case; each text has an end as one more token. A context is
    kept if its own next bytes gain ``nats`` for each distinct one over those of its suffix. The model's
    tables grow with the data and stay distributed. Null texts count as empty ones.
    """
    ship_package(documents.sparkSession)
    counts = _count_all(documents, F.lit(True) if learn is None else learn, text_column)
    own = F.when(F.col("kind") == _WORD, F.col("n")).otherwise(0)
    words = store(counts.where(F.col("kind") != _GRAM).groupBy("key").agg(F.sum(own).alias("n"), F.sum("n").alias("everywhere")), "word-counts")
    tokens, vocabulary, everywhere = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("everywhere")).first()
    root, entries = _grow(counts.where(F.col("kind") == _GRAM).select("key", "n"), nats)
    return SuffixTreeModel(root, store(entries, "tree"), words, tokens or 0, vocabulary, everywhere or 0)


class Table:
    """Looks up the values of 64-bit keys; keys that are equal in their place go to the next free one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(int(1.6 * len(keys)).bit_length(), 4)
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << self.bits, dtype=np.float32)
        for start in range(0, len(keys), _CHUNK):
            self._add(keys[start : start + _CHUNK], values[start : start + _CHUNK])

    def _add(self, keys: np.ndarray, values: np.ndarray) -> None:
        places, rest = self._place(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[places[rest]] == -1]
            # Of several keys for one place the last one stays, with its value; the others go on.
            self.keys[places[free]] = keys[free]
            self.values[places[free]] = values[free]
            rest = rest[self.keys[places[rest]] != keys[rest]]
            places[rest] = (places[rest] + 1) & ((1 << self.bits) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value."""
        places = self._place(keys)
        held = self.keys[places]
        found = held == keys
        going = np.flatnonzero(~found & (held != -1))
        while len(going):
            places[going] = (places[going] + 1) & ((1 << self.bits) - 1)
            held = self.keys[places[going]]
            found[going] = held == keys[going]
            going = going[(held != keys[going]) & (held != -1)]
        return found, self.values[places]


def _predict(grams: np.ndarray, table: Table, root: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram after the bytes before it."""
    total = np.zeros(len(grams))
    going = np.arange(len(grams))
    for length in range(DEPTH, 0, -1):
        here = grams[going]
        found, value = table.find((here & ((1 << 8 * (length + 1)) - 1)) + (length << 56))
        total[going[found]] += value[found]
        going, here = going[~found], here[~found]
        kept, weight = table.find(((here >> 8) & ((1 << 8 * length) - 1)) + _CONTEXT + (length << 56))
        total[going] += np.where(kept, weight, 0)
    total[going] += root[grams[going] & 0xFF]
    return total


class SentTable:
    """Keys and values on their way to the workers. A worker builds the table once, and gives up both then."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, self._values, self._table = keys, values, None

    def table(self) -> Table:
        if self._table is None:
            self._table = Table(self._keys, self._values)
            self._keys = self._values = None
        return self._table


def _scan(frame: DataFrame, model: SuffixTreeModel, entries: DataFrame, block: int, blocks: int) -> DataFrame:
    """Add the log probabilities of all bytes whose context is in ``block``.

    The last block's pass also replaces the text by its number of tokens, the sums over its frequent words, and a list of the others.
    """
    last = block == blocks - 1
    context = frame.sparkSession.sparkContext
    tree = entries.toArrow()
    tree = context.broadcast(SentTable(tree["key"].to_numpy(), tree["value"].to_numpy()))
    words = model.words.where(F.col("everywhere") * FREQUENT >= model.all_tokens).select("key", "n").toArrow() if last else None
    frequent = context.broadcast((SentTable(words["key"].to_numpy(), np.arange(len(words))), words["n"].to_numpy())) if last else None
    root, total = model.root, model.total()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tree.value.table()
        if last:
            sent, counts = frequent.value
            known_words, weights = sent.table(), np.log10((counts + 0.5) / total)
        for batch in slices(batches):
            spelling = Spelling(Texts.of(batch["text"]))
            score = batch["score"].to_numpy() + spelling.sums(lambda grams: _predict(grams, table, root), block, blocks)
            columns = dict(zip(batch.schema.names, batch.columns)) | {"score": pa.array(score)}
            if last:
                sizes = np.diff(spelling.first) + 1
                tokens = np.insert(spelling.words, spelling.first[1:], 0).view(np.int64)
                owner = np.repeat(np.arange(len(batch)), sizes)
                frequently, place = known_words.find(tokens)
                place = place[frequently].astype(np.int64)
                add_up = lambda values: np.bincount(owner[frequently], weights=values[place], minlength=len(batch))
                columns["n_tokens"] = pa.array(sizes, pa.int64())
                columns["n_known"] = pa.array(add_up(counts > 0).astype(np.int64))
                columns["base_score"] = pa.array(add_up(weights), pa.float64())
                columns["rare"] = list_array(tokens[~frequently], np.bincount(owner[~frequently], minlength=len(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    schema = frame.schema
    if last:
        schema = frame.drop("text").schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("rare", ArrayType(LongType()))
    names = schema.names
    return frame.mapInArrow(scan, schema)


def score_texts(documents: DataFrame, model: SuffixTreeModel, keep: list[str], text_column: str = "text", block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """How likely the model finds each whole text.

    Returns one row for each document row: the columns ``keep`` in a struct ``row``, ``n_tokens`` (words and the end),
    ``n_known`` (those that occur in the texts learned from), ``base_score`` (log10 probability by the frequency of
    single words) and ``score`` (log10 probability by the suffix tree). Null texts count as empty: they have an end alone.

    The words that make up most of the texts are looked up where the texts are; only the others are shuffled. Trees of more
    than ``block_entries`` entries are cut by the last two bytes of their contexts, and each block is a pass over the texts.
    """
    ship_package(documents.sparkSession)
    frame = documents.select(F.monotonically_increasing_id().alias("number"), F.struct(*keep).alias("row"), F.col(text_column).alias("text"), F.lit(0.0).alias("score"))
    size = model.entries.count()
    blocks = max(-(-size // block_entries), 1)
    for block in range(blocks):
        # Contexts of one byte belong to every block.
        short = F.shiftright("key", 56).bitwiseAND(7) == 1
        pair = F.when(F.col("key") >= _CONTEXT, F.col("key")).otherwise(F.shiftright("key", 8)).bitwiseAND(0xFFFF)
        part = model.entries.where(short | (_block_of(pair, blocks) == block)) if blocks > 1 else model.entries
        if block:
            frame = store(frame, "scoring-pass")
        frame = _scan(frame, model, part, block, blocks)
    rated = store(frame, "rated-texts")
    rare = rated.select("number", F.explode("rare").alias("key")).join(model.words.where("n > 0").select("key", "n"), "key", "left")
    sums = rare.groupBy("number").agg(
        F.count("n").alias("known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(model.total()))).alias("base"))
    joined = rated.drop("rare").join(sums, "number", "left")
    return joined.select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), "score")
