"""Text quality by weak supervision: rules vote, and their agreement tells how far to trust each.

Each rule looks at counts of a text and votes *good*, *bad* or abstains. No rule
is believed outright: expectation-maximisation estimates how far to trust each rule
from the way the votes agree over the whole corpus, and a text is kept by
its posterior probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store
from curbside.llm.words import NON_SPACE, Texts, mix, slices, span_hashes, window_hashes
from curbside.session import ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_plain_words", "n_closed_lines"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".!?:;\"')", dtype=np.uint8))
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with a hash in a text: whether the text has an equal item at all, and an earlier one."""
    key = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, any_ = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    earlier[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, earlier


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text, over its whole length.

    Words are runs of anything but white space; ``n_symbols`` counts #*$%&|<>;
    ``n_dup_lines`` lines that have a word and equal an earlier line;
    ``n_repeat_words`` words in three-word windows that the text holds twice
    or more, the first time included; ``n_plain_words`` words with a letter and at most one character that is
    neither letter nor digit, where all beyond ASCII count as letters; ``n_closed_lines`` lines whose last word ends in a punctuation mark that closes a sentence or quote.
    """
    total = len(texts)
    filled = NON_SPACE[texts.data]
    starts, ends, first = texts.runs(filled)
    owner = np.repeat(np.arange(total), np.diff(first))
    words = span_hashes(texts.data, starts, ends)
    _, seen = _repeats(owner, words)

    within = owner[2:] == owner[:-2]
    windows = window_hashes(words, 3)[within] if len(words) > 2 else np.zeros(0, np.uint64)
    begins = np.flatnonzero(within)
    again, _ = _repeats(owner[begins], windows)
    repeated = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeated[begins[again] + k] = True

    line_starts, line_ends, first_line = texts.runs(texts.data != 0x0A)
    sums = np.concatenate([[0], np.cumsum(filled)])
    worded = sums[line_ends] > sums[line_starts]
    line_owner = np.repeat(np.arange(total), np.diff(first_line))[worded]
    _, copied = _repeats(line_owner, span_hashes(texts.data, line_starts[worded], line_ends[worded]))
    letters, digits = (np.concatenate([[0], np.cumsum(kind[texts.data])]) for kind in (_LETTER, _DIGIT))
    lettered = letters[ends] - letters[starts]
    plain = (lettered > 0) & (ends - starts - lettered - (digits[ends] - digits[starts]) <= 1)
    # Other scripts have their marks from U+2000 and U+3000 on.
    last = ends[np.searchsorted(ends, line_ends[worded], side="right") - 1]
    lead, second = texts.data[np.maximum(last - 3, 0)], texts.data[np.maximum(last - 2, 0)]
    closed = _CLOSING[texts.data[last - 1]] | (((lead == 0xE2) | (lead == 0xE3)) & (second == 0x80))
    count = lambda owners: np.bincount(owners, minlength=total)
    return {
        "n_words": np.diff(first),
        "word_chars": texts.totals(filled & _CHARACTER[texts.data]),
        "n_symbols": texts.totals(_SYMBOL[texts.data]),
        "n_dup_lines": count(line_owner[copied]),
        "n_repeat_words": count(owner[repeated]),
        "n_lines": count(line_owner),
        "n_distinct_words": count(owner[~seen]),
        "n_plain_words": count(owner[plain]),
        "n_closed_lines": count(line_owner[closed]),
    }


@dataclass(frozen=True)
class Rule:
    """Votes good (1) where ``good`` holds, else bad (-1) where ``bad`` holds, else abstains (0)."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words BETWEEN 80 AND 50000", "n_words < 20"),
    Rule("word_length", "word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("copied_lines", "10 * n_dup_lines <= n_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_words", "10 * n_repeat_words <= 2 * n_words", "10 * n_repeat_words > 4 * n_words"),
    Rule("variety", "10 * n_distinct_words >= 4 * n_words OR n_words > 2000 AND 10 * n_distinct_words >= n_words", "20 * n_distinct_words < 3 * n_words AND n_words <= 2000"),
    Rule("plain_words", "10 * n_plain_words >= 9 * n_words", "10 * n_plain_words < 7 * n_words"),
    Rule("closed_lines", "10 * n_closed_lines >= 9 * n_lines", "10 * n_closed_lines < 5 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """Class 0 are good texts, class 1 texts that are bad in every way, and each rule has a class of those bad in its way.

    ``shares`` of the classes; ``chances`` of a (bad, no, good) vote for each class and rule.
    """

    shares: np.ndarray
    chances: np.ndarray

    @property
    def prior(self) -> float:
        """Share of good texts."""
        return float(self.shares[0])

    @property
    def on_good(self) -> np.ndarray:
        """For each rule, the shares of good and of bad among its votes on good texts."""
        voted = self.chances[0][:, [2, 0]]
        return voted / voted.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being good for each row of votes."""
        return self.classes(votes)[:, 0]

    def classes(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each class for each row of votes."""
        rules = np.arange(votes.shape[1])
        logs = np.log(self.shares) + np.log(self.chances)[:, rules, votes + 1].sum(axis=2).T
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _maximise(model: LabelModel, cast: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> LabelModel:
    """Expectation-maximisation from ``model``, whose numbers also serve as pseudo-counts that keep estimates off 0 and 1."""
    first = model
    for _ in range(rounds if len(votes) else 0):
        weights = model.classes(votes) * counts[:, None]
        chances = np.einsum("pc,prv->crv", weights, cast) + first.chances
        shares = weights.sum(axis=0) + first.shares
        before, model = model, LabelModel(shares / shares.sum(), chances / chances.sum(axis=2, keepdims=True))
        if np.abs(before.shares - model.shares).max() < 1e-5:
            break
    return model


def fit_label_model(votes: np.ndarray, counts: np.ndarray, accuracy: float = 0.9, good: float = 0.85, kind: float = 0.0005) -> LabelModel:
    """Estimate how reliable the rules are from how often each pattern of votes occurs.

    Starts with good and bad texts, on which rules are right with chance ``accuracy``. That fixes what *good* means.
    But texts can be bad in several ways that have little in common. So each rule then starts a class with a share of ``kind`` on
    which it votes bad, while the others vote as on good texts. Such a class grows if votes go together in it that
    the classes before don't explain; errors that a rule makes on its own don't feed it. Within a class, rules vote independently.
    """
    rules = votes.shape[1]
    right = np.array([(1 - accuracy) / 2, (1 - accuracy) / 2, accuracy])
    cast = np.stack([votes == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    start = np.stack([np.tile(right, (rules, 1)), np.tile(right[::-1], (rules, 1))])
    model = _maximise(LabelModel(np.array([good, 1 - good]), start), cast, votes, counts)
    kinds = np.tile(model.chances[0], (rules, 1, 1))
    kinds[np.arange(rules), np.arange(rules)] = right[::-1]
    shares = np.append(model.shares * (1 - kind * rules), np.full(rules, kind))
    return _maximise(LabelModel(shares, np.concatenate([model.chances, kinds])), cast, votes, counts)


def _votes(rules: tuple[Rule, ...]) -> Column:
    """All votes as one array of -1, 0 and 1."""
    return F.expr("array(" + ", ".join(f"CASE WHEN n_words = 0 THEN -1 WHEN {rule.good} THEN 1 WHEN {rule.bad} THEN -1 ELSE 0 END" for rule in rules) + ")")


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Score every text by the votes of ``rules``.

    Returns one row for each input row: ``id``, the ``COUNTS``, ``quality`` (posterior
    probability of being good) and ``good`` (``quality`` of ``threshold`` or more).
    Null and empty texts have zero counts; a text without words gets bad votes only.

    The votes of all texts are counted by pattern, of which there are at most
    3 ** len(rules) however large the corpus is; the model is fitted to that table.
    """
    ship_package(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(Texts.of(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["id", *COUNTS])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    measured = store(texts.mapInArrow(measure, schema).withColumn("votes", _votes(rules)), "text-counts")
    patterns = measured.groupBy("votes").count().collect()
    votes = np.array([row["votes"] for row in patterns], dtype=int).reshape(-1, len(rules))
    model = fit_label_model(votes, np.array([row["count"] for row in patterns], dtype=float))
    quality = [(row["votes"], good) for row, good in zip(patterns, model.posterior(votes).tolist())]
    judged = F.broadcast(documents.sparkSession.createDataFrame(quality, "votes array<int>, quality double"))
    return measured.join(judged, "votes").select("id", *COUNTS, "quality", (F.col("quality") >= threshold).alias("good"))
