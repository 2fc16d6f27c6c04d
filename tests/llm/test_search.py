"""Ranked search against a search of every text."""

import math
import random
import re
from collections import Counter

from curbside.llm.search import search_texts

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(documents, queries, top):
    counted = [(i, Counter(_terms(text))) for i, text in documents if _terms(text)]
    texts, words = len(counted), sum(sum(c.values()) for _, c in counted)
    rows = set()
    for item, text in set(queries):
        scores = []
        for i, counts in counted:
            relative = 50 + (50 * sum(counts.values()) * texts) // words
            score = 0
            for term in set(_terms(text)) & counts.keys():
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * relative))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        rows |= {(item, rank, None if unnamed else i, -score) for rank, (score, unnamed, i) in enumerate(sorted(scores)[:top], 1)}
    return rows


def _search(spark, documents, queries, **options):
    docs = spark.createDataFrame([(i, text, "other") for i, text in documents], "doc_id long, text string, item_id string")
    asked = spark.createDataFrame([(i, text, 0) for i, text in queries], "item_id long, text string, score int")
    rows = [tuple(row) for row in search_texts(docs.repartition(3), asked, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_search_of_every_text(spark):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(200)]
    weights = [1 / (k + 1) for k in range(200)]
    text = lambda size: " ".join(draw.choices(vocabulary, weights, k=size))
    documents = [(i, text(draw.choice([1, 5, 40, 400]))) for i in range(700)]
    documents += [(1000 + i, documents[i % 3][1]) for i in range(60)]  # ties
    queries = [(i, text(draw.choice([1, 8, 30]))) for i in range(25)]
    assert _search(spark, documents, queries, top=10) == _expected(documents, queries, 10)


def test_odd_rows_and_several_blocks(spark):
    documents = [(1, "Über den Wolken"), (1, "Über den Wolken"), (None, "wolken"), (3, None), (4, ""), (5, "... !"), (6, "WOLKEN wolken ÜBER")]
    queries = [(1, "wolken"), (1, "wolken"), (2, None), (3, ""), (4, "unheard"), (5, "ÜBER Wolken den"), (None, "den")]
    found = _search(spark, documents, queries, top=3, block_bytes=10)
    assert {(item, rank, i) for item, rank, i, _ in found} == {(item, rank, i) for item, rank, i, _ in _expected(documents, queries, 3)}
    assert found == _expected(documents, queries, 3)


def test_empty_tables(spark):
    assert _search(spark, [], [(1, "word")]) == set()
    assert _search(spark, [(1, "word")], []) == set()
