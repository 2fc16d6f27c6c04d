"""Find personal data: fixed formats first, then what appears in the contexts that they appear in.

The matches of the fixed formats are seeds, and so are tokens that look like keys, such as
long hexadecimal numbers. The words around them form patterns, and tokens of unknown format
that fill the same patterns are candidates. Patterns and
candidates score each other in rounds: a pattern is as good as what fills
it, a candidate as good as the patterns it fills. Candidates in confident
patterns are personal data too. Those that fill mostly such patterns become seeds
for further patterns, and are personal data wherever they stand. What looks like a key may
as well be a checksum, so it is a secret only if a confident pattern holds it too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store
from curbside.llm.words import slices
from curbside.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Kind of the keys and tokens that contexts tell.
SECRET = "secret"

# Runs are matched from their first character only and never given back, so time stays linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A number that starts no network address is passed over as a whole.
_ADDRESS = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Candidates of unknown format have a digit and at least so many characters; shorter ones are mostly plain numbers.
_LEAST_CANDIDATE = 6
_NUMBER = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_KEY = re.compile(r"(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}")
_SPAN = "struct<kind:string,start:int,end:int>"
_FILL = "struct<pattern:string,filler:string,seed:boolean,kind:string,start:int,end:int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail and network addresses, card and phone numbers, in order.

    ``kind`` is a number in ``KINDS``. Of each kind the leftmost matches that don't overlap count. Network
    addresses have parts up to 255; cards 14 to 19 digits with a valid check digit; phones 10 to 15 digits.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _ADDRESS.finditer(text):
        if match[1] and all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


class _Words:
    """The words of a text, to look up what stands around a place."""

    def __init__(self, text: str):
        self.text = text
        spans = [match.span() for match in _WORD.finditer(text)]
        self.starts, self.ends = [start for start, _ in spans], [end for _, end in spans]

    def patterns(self, start: int, end: int) -> list[str]:
        """Contexts of a place: the two words before it, and the word before with the word behind.

        Letters in the place's own word count as a word of their own, other characters there as nothing.
        A context has a letter, and none of its words is a number.
        """
        first, last = bisect_right(self.ends, start), bisect_left(self.starts, end) - 1
        whole = lambda k: self.text[self.starts[k] : self.ends[k]]
        lettered = lambda word: any(map(str.isalpha, word))
        left = [whole(k) for k in range(max(first - 2, 0), first)] + [self.text[self.starts[first] : start]]
        left = (left if lettered(left[-1]) else left[:-1])[-2:]
        right = [self.text[end : self.ends[last]]]
        if not lettered(right[0]):
            right = [whole(last + 1)] if last + 1 < len(self.starts) else []
        contexts = [(left, [])] * (len(left) == 2) + [(left[-1:], right)] * bool(left and right)
        named = lambda words: any(map(lettered, words)) and all(lettered(word) or not _NUMBER.search(word) for word in words)
        return [" ".join([*before, "_", *behind]).lower() for before, behind in contexts if named(before + behind)]

    def candidates(self, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
        """Words with a digit that don't overlap any of the spans, which are sorted by start; without the punctuation around them."""
        at, waiting = 0, iter([*spans, (len(self.text) + 1, 0, len(self.text) + 1)])
        busy, _, until = next(waiting)
        while number := _NUMBER.search(self.text, at):
            word = bisect_right(self.ends, number.start())
            start, at = self.starts[word], self.ends[word]
            while until <= start:
                busy, _, until = next(waiting)
            if at <= busy:
                end = at
                while not self.text[start].isalnum():
                    start += 1
                while not self.text[end - 1].isalnum():
                    end -= 1
                if end - start >= _LEAST_CANDIDATE:
                    yield start, end


def _fills(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and candidates with the patterns that they fill; candidates without any have None."""
    if not spans and not _NUMBER.search(text):
        return []
    words = _Words(text)
    found = [dict(pattern=p, filler=text[a:b].lower(), seed=True, kind=KINDS[kind], start=a, end=b) for a, kind, b in spans for p in words.patterns(a, b)]
    for a, b in words.candidates(spans):
        key = _KEY.fullmatch(text, a, b) is not None
        found += [dict(pattern=p, filler=text[a:b].lower(), seed=key, kind=SECRET if key else None, start=a, end=b) for p in words.patterns(a, b) or [None]]
    return found


@dataclass(frozen=True)
class BootstrapConfig:
    """``rounds`` of scoring; a pattern needs ``fillers`` distinct fillers, ``seeds`` of them seeds, and a
    score of ``confidence`` to tell new personal data."""

    rounds: int = 3
    fillers: int = 5
    seeds: int = 3
    confidence: float = 0.6


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """(pattern, filler, seed, kind, score) of the patterns that enough seeds support, where ``kind`` and ``score`` are the pattern's."""
    support = edges.groupBy("pattern").agg(F.count("*").alias("fillers"), F.sum(F.col("seed").cast("int")).alias("seeds"), F.mode("kind", True).alias("kind"))
    # Patterns with too few fillers can't become confident and say nothing about their fillers.
    support = support.where((F.col("fillers") >= config.fillers) & (F.col("seeds") >= config.seeds))
    edges = store(edges.drop("kind").join(support.select("pattern", "kind"), "pattern"), "supported-patterns")
    scores = edges.groupBy("pattern").agg(F.avg(F.col("seed").cast("double")).alias("score"))
    for _ in range(config.rounds):
        worth = edges.join(scores, "pattern").groupBy("filler").agg(F.max("seed").alias("seed"), F.avg("score").alias("mean"))
        worth = worth.select("filler", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("worth"))
        scores = store(edges.join(worth, "filler").groupBy("pattern").agg(F.avg("worth").alias("score")), "pattern-scores")
    return edges.join(scores, "pattern")


def _bootstrap(fills: DataFrame, config: BootstrapConfig) -> tuple[DataFrame, DataFrame]:
    """(pattern, kind) of the patterns whose fillers are personal data, and (filler, kind) of what they reveal.

    What is revealed counts as a seed from then on and can support further patterns, until nothing new is found.
    """
    edges = fills.where("pattern IS NOT NULL").groupBy("pattern", "filler").agg(F.max("seed").alias("seed"), F.max("kind").alias("kind"))
    edges = store(edges, "pattern-fillers")
    patterns, revealed = [], []
    while True:
        scored = store(_score_patterns(edges, config), "scored-patterns")
        confident = F.col("score") >= config.confidence
        patterns.append(scored.where(confident).select("pattern", "kind").distinct())
        new = scored.where("NOT seed").groupBy("filler").agg(F.avg("score").alias("worth"), F.mode(F.when(confident, F.col("kind")), True).alias("kind"))
        new = store(new.where((F.col("worth") >= config.confidence) & F.col("kind").isNotNull()).select("filler", "kind"), "revealed-fillers")
        if new.isEmpty():
            break
        revealed.append(new)
        edges = edges.join(new.withColumnRenamed("kind", "found"), "filler", "left")
        edges = store(edges.select("pattern", "filler", (F.col("seed") | F.col("found").isNotNull()).alias("seed"), F.coalesce("kind", "found").alias("kind")), "pattern-fillers")
    none = edges.where("false").select("filler", "kind")
    # A pattern keeps the kind that it was first confident of.
    patterns = [found.withColumn("step", F.lit(step)) for step, found in enumerate(patterns)]
    first = reduce(DataFrame.unionByName, patterns).groupBy("pattern").agg(F.min_by("kind", "step").alias("kind"))
    secrets = edges.where(F.col("kind") == SECRET).select("pattern", "filler").join(first, "pattern").select("filler", "kind").distinct()
    return first, reduce(DataFrame.unionByName, revealed, none).unionByName(secrets)


def spans_text(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame, keep: list[str], text_column: str = "text", config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Spans of personal data in every row's whole text.

    Returns the columns ``keep`` in a struct ``row``, ``base`` (spans of the fixed formats) and ``spans`` (those and the
    ones that confident patterns add, there and wherever else they stand). A span has ``kind``, ``start`` and ``end`` in code points, end exclusive; they
    are sorted by start, then by kind as in ``KINDS``, secrets last. Added spans have the kind that is most frequent in their pattern,
    and don't overlap others. Null and empty texts have no spans.
    """
    ship_package(documents.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            base, fills = [], []
            for text in batch["text"].to_pylist():
                spans = fixed_formats(text or "")
                base.append([dict(kind=KINDS[kind], start=a, end=b) for a, kind, b in spans])
                fills.append(_fills(text or "", spans))
            kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            filled = pa.struct([("pattern", pa.string()), ("filler", pa.string()), ("seed", pa.bool_()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(base, pa.list_(kinds)), pa.array(fills, pa.list_(filled))], ["row", "base", "fills"])

    rows = documents.select(F.struct(*keep).alias("row"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, base array<{_SPAN}>, fills array<{_FILL}>")
    found = store(found.withColumn("number", F.monotonically_increasing_id()), "fixed-formats")
    fills = found.select("number", F.explode("fills").alias("f")).select("number", "f.*")
    patterns, revealed = _bootstrap(fills, config)
    candidates = fills.where(F.col("kind").isNull() | (F.col("kind") == SECRET)).drop("kind")
    added = candidates.join(patterns, "pattern").select("number", "start", "end", "kind").unionByName(
        candidates.join(revealed, "filler").select("number", "start", "end", "kind"))
    added = added.groupBy("number", "start", "end").agg(F.mode("kind", True).alias("kind"))
    added = added.groupBy("number").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    order = " ".join([*KINDS, SECRET])
    rank = f"locate(a.kind, '{order}') - locate(b.kind, '{order}')"
    merged = "array_sort(concat(base, coalesce(added, array())), (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE " + rank + " END)"
    return found.join(added, "number", "left").select("row", "base", F.expr(merged).alias("spans"))

