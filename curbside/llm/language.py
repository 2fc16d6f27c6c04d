"""Language of every word and text, also where a text switches languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import crf
from curbside.llm.labelled import sample_rows
from curbside.llm.words import Texts, slices, with_texts
from curbside.session import ship_package

#: What a text without a letter is written in.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    chain: crf.ChainModel | None


def fit_languages(labelled: DataFrame, rows: int = 1500) -> LanguageModel:
    """Learn from about ``rows`` rows with ``text`` and ``label``, the language.

    Every word of a text counts as one of its language. Words that are typical of a language form the lexicon.
    Without any usable row the model knows no language.
    """
    sample = sample_rows(labelled, rows)
    languages = sorted({label for _, label in sample})
    if not languages:
        return LanguageModel([], None)
    words = crf.Words.of_sample([text for text, _ in sample])
    labels = np.array([languages.index(label) for _, label in sample], dtype=np.int64)
    tags = np.repeat(labels, np.diff(words.first))
    lexicon = crf.Lexicon.learn(words, words.hashes, labels, len(languages))
    return LanguageModel(languages, crf.fit(words, tags, lexicon, len(languages)))


def identify_languages(documents: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """Returns the columns ``keep`` of every row in a struct ``row``, ``language`` and ``score``.

    The score is the mean probability of the language over the text's words, long words counting for more;
    of equal scores the first language in order wins. Null texts and texts without a letter are ``und``
    with score 0, as is everything if the model has seen no language.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, chain = shared.value.languages, shared.value.chain
        for batch in slices(with_texts(batches, text_column)):
            words = crf.Words.of(Texts.of(batch["text"]))
            weight = np.minimum(words.ends - words.starts, 12)
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))
            marginals = chain.marginals(words) if languages else np.zeros((len(owner), 1))
            sums = np.stack([np.bincount(owner, weights=column * weight, minlength=len(batch)) for column in marginals.T], axis=1)
            best = sums.argmax(axis=1)
            score = sums[np.arange(len(batch)), best] / np.maximum(np.bincount(owner, weights=weight, minlength=len(batch)), 1)
            known = batch["lettered"].to_numpy(zero_copy_only=False) & bool(languages) & (np.diff(words.first) > 0)
            named = [languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(named, pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0.0))], ["row", "language", "score"])

    text = F.col(text_column)
    apart = [] if text_column in keep else [text.alias("text")]
    rows = documents.select(F.struct(*keep).alias("row"), *apart, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(identify, f"row {rows.schema['row'].dataType.simpleString()}, language string, score double")
