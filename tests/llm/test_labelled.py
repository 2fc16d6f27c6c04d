"""Samples of labelled texts, and language identification without anything to learn from."""

from curbside.llm.labelled import sample_rows
from curbside.llm.language import UNDETERMINED, fit_languages, identify_languages


def test_labels_may_be_in_their_own_table(spark):
    texts = [(i, f"text {i % 40}" if i % 7 else None) for i in range(200)]
    labels = [(i, int(i % 40 < 4)) for i in range(0, 260, 2)] + [(1, None)]
    documents = spark.createDataFrame([(*row, 9) for row in texts], "doc_id long, text string, label int")
    table = spark.createDataFrame(labels, "doc_id long, label int")
    known = {(text, dict(labels).get(i)) for i, text in texts if text and dict(labels).get(i) is not None}
    assert set(sample_rows(documents.drop("label"), 1000, table)) == known
    some = sample_rows(documents.drop("label"), 8, table)
    assert set(some) <= known and 0 < len(some) < len(known)


def test_long_texts_teach_whole(spark):
    long = "word " * 30_000 + "end"
    assert sample_rows(spark.createDataFrame([(long, "x")], "text string, label string"), 10) == [(long, "x")]


def test_without_languages_everything_is_undetermined(spark):
    documents = spark.createDataFrame([("some text", None), (None, None)], "text string, lang string")
    model = fit_languages(documents.selectExpr("text", "lang AS label"))
    for keep in (["lang"], ["text", "lang"]):
        rows = identify_languages(documents, model, keep).collect()
        assert [(row.language, row.score) for row in rows] == [(UNDETERMINED, 0.0)] * 2
        assert all(set(row.row.asDict()) == set(keep) for row in rows)
    assert identify_languages(documents.limit(0), fit_languages(documents.limit(0).selectExpr("text", "lang AS label")), ["text"]).count() == 0
