"""Spelling variants against a comparison of all pairs."""

import random

from curbside.llm.spelling import count_words, group_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def _expected(words, ratio=10):
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, words[word], len(near[word]), words.get(form[word])))
    return rows


def _found(spark, words):
    frame = spark.createDataFrame([(word, n, "x") for word, n in words.items()], "word string, n long, form string").select("word", "n")
    return {tuple(row) for row in group_variants(frame).collect()}


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    words = {}
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(7, 12)))
        words[word] = draw.choice([2, 30, 500, 9000])
        for _ in range(12):
            k, letter = draw.randrange(len(word)), draw.choice("abéz")
            other = draw.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])
            words.setdefault(other, draw.choice([2, 3, 40, 600]))
    assert _found(spark, words) == _expected(words)


def test_long_chains_of_forms_end_at_the_root(spark):
    words = {"a" * (7 + k): 2 * 10**k for k in range(9)}
    rows = _found(spark, words)
    assert rows == _expected(words)
    assert {row[2] for row in rows} == {"a" * 15}


def test_counts_whole_runs_of_letters(spark):
    texts = [("Straßen2straßen STRAßEN", 1), ("Été-célèbre célèbre, CÉLÈBRE", 2), (None, 3), ("", 4), ("short x", 5), ("once-only", None)]
    documents = spark.createDataFrame(texts, "text string, word int")
    assert {tuple(row) for row in count_words(documents).collect()} == {("straßen", 3), ("célèbre", 2)}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert group_variants(count_words(empty)).collect() == []
