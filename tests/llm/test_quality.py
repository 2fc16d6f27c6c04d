"""Quality votes: counts against plain Python, and texts that are bad in different ways."""

import random

import numpy as np
import pyarrow as pa

from curbside.llm.quality import fit_label_model, judge_quality, text_counts
from curbside.llm.words import Texts


def _prose(draw, words=120):
    text = [" ".join("".join(draw.choices(["lo", "mi", "ta", "re", "su"], k=draw.randrange(1, 4))) for _ in range(12)) + "." for _ in range(words // 12)]
    return "\n".join(text)


def test_plain_words_and_closed_lines():
    texts = ["Plain words, don't \"count\" a-b-c 12 | x.\nnext line\n \nlast one!", "« Voilà … »\nfini…\n終わり。", "", None]
    counts = text_counts(Texts.of(pa.array(texts)))
    assert counts["n_plain_words"].tolist() == [8, 6, 0, 0]
    assert counts["n_closed_lines"].tolist() == [2, 2, 0, 0]
    assert counts["n_lines"].tolist() == [3, 3, 0, 0]


def test_texts_that_are_bad_in_their_own_way_are_rejected(spark):
    draw = random.Random(8)
    good = [_prose(draw) for _ in range(300)]
    marked = ["\n".join(" ".join(word + "###" for word in line.split()) for line in _prose(draw).split("\n")) for _ in range(20)]
    copied = [_prose(draw, 24) + "\n" + "\n".join([_prose(draw, 12)] * 9) for _ in range(20)]
    rows = list(enumerate([*good, *marked, *copied, "", None]))
    judged = {r.id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(judged) == len(rows)
    assert [k for k in range(300) if not judged[k].good] == []
    assert [k for k in range(300, len(rows)) if judged[k].good] == []


def test_no_texts(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    model = fit_label_model(np.zeros((0, 3), int), np.zeros(0))
    assert model.classes(np.array([[1, 1, 1], [-1, 1, 1]])).shape == (2, 5)
