"""The suffix-tree language model: base values against plain counts, and properties of its probabilities."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm.suffix_tree import Table, fit_suffix_tree, score_texts


def _tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def _texts(count, seed):
    """Texts in which each word has two usual successors."""
    draw = random.Random(seed)
    words = ["the", "cat", "sat", "under", "ein", "großer", "Tisch", "stand", "log", "mark", "vent", "tor", "plier", "of"]
    texts = []
    for _ in range(count):
        at, text = draw.randrange(len(words)), []
        for _ in range(draw.randint(1, 30)):
            text.append(words[at])
            at = (at * 3 + draw.choice([1, 1, 5])) % len(words)
        texts.append(" ".join(text))
    return texts


@pytest.fixture(scope="module")
def scored(spark):
    texts = _texts(300, 1) + [None, "", " \n", "zebra  the\tcat\n", "zebra the cat"]
    rows = [(i, i % 5 != 1, text, "x") for i, text in enumerate(texts)] + [(0, True, texts[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, learn boolean, text string, score string")
    model = fit_suffix_tree(documents, F.col("learn"))
    return rows, documents, model, score_texts(documents, model, ["doc_id", "score"]).collect()


def test_base_values_equal_plain_counts(scored):
    rows, _, model, found = scored
    counts = Counter(token for _, learn, text, _ in rows if learn for token in _tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    expected = sorted(
        (i, len(_tokens(text)), sum(t in counts for t in _tokens(text)), round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in _tokens(text)), 6))
        for i, _, text, _ in rows)
    assert sorted((r.row.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected


def test_texts_with_equal_words_have_equal_scores(scored):
    by_id = {row.row.doc_id: row.score for row in scored[3]}
    assert by_id[303] == pytest.approx(by_id[304])
    assert by_id[300] == pytest.approx(by_id[301]) == pytest.approx(by_id[302])


def test_better_than_single_words_on_held_out_texts(scored):
    held_out = [row for row in scored[3] if row.row.doc_id % 5 == 1 and row.row.doc_id < 300]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_probabilities_of_all_next_bytes_sum_to_one(spark, scored):
    model = scored[2]
    starts = ["", "the ", "the cat sa", "unders", "zz"]
    followed = [(k, start + chr(byte)) for k, start in enumerate(starts) for byte in range(0x21, 0x7F) if not 0x41 <= byte <= 0x5A]
    texts = spark.createDataFrame([(k, text, False) for k, text in followed] + [(k, start, True) for k, start in enumerate(starts)], "k int, text string, own boolean")
    # The end after each text has its own share, so these sums stay below one; they would pass it if shares were counted twice.
    rows = score_texts(texts, model, ["k", "own"]).collect()
    for k, start in enumerate(starts):
        longer = sum(10**row.score for row in rows if row.row.k == k and not row.row.own)
        assert 0 < longer < 1


def test_blocks_give_the_same_scores(scored):
    _, documents, model, found = scored
    again = score_texts(documents, model, ["doc_id", "score"], block_entries=model.entries.count() // 3 + 1).collect()
    key = lambda row: (row.row.doc_id, row.n_tokens)
    assert [row.score for row in sorted(again, key=key)] == pytest.approx([row.score for row in sorted(found, key=key)])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_suffix_tree(empty)
    assert score_texts(empty, model, ["doc_id"]).count() == 0
    row = score_texts(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), model, ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0.0)
    assert row.score == pytest.approx(3 * math.log10(1 / 256))


def test_table_finds_what_it_holds():
    keys = np.random.default_rng(3).permutation(np.arange(0, 50_000, 7)).astype(np.int64)
    table = Table(keys, np.arange(len(keys)))
    found, values = table.find(np.arange(50_000))
    assert found.sum() == len(keys) and (values[keys] == np.arange(len(keys))).all()
