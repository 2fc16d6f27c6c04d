"""Toxic words and texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import crf
from curbside.llm.labelled import sample_rows
from curbside.llm.words import Texts, list_array, slices
from curbside.session import ship_package


@dataclass
class ToxicityModel:
    """``chain`` tags words; ``weights`` turn a text's summary of the tags into a score."""

    chain: crf.ChainModel
    weights: np.ndarray


def _summary(toxic: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text: 1, the chance that any word is toxic, and the expected number of toxic words (its logarithm)."""
    none = np.bincount(owner, weights=np.log1p(-np.minimum(toxic, 1 - 1e-9)), minlength=texts)
    count = np.bincount(owner, weights=np.where(toxic > 0.05, toxic, 0), minlength=texts)
    return np.stack([np.ones(texts), 1 - np.exp(none), np.log1p(count)], axis=1)


def _logistic(values: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(values.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-values @ weights))
        slope = values.T @ (labels - chance) - ridge * weights
        curve = (values * (chance * (1 - chance))[:, None]).T @ values + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(labelled: DataFrame, rows: int = 5000, labels: DataFrame | None = None) -> ToxicityModel:
    """Learn from about ``rows`` rows with ``text`` and ``label`` (1 toxic, 0 not). ``labels`` may hold the labels, by ``doc_id``.

    Labels are known for texts only. Words that are typical of toxic texts, or begin like words that are,
    are tagged there as toxic, all others as harmless; the field learns these tags from the words' forms and neighbours. A regression
    on the tags' summary then learns how toxic words make a toxic text.
    """
    sample = sample_rows(labelled, rows, labels)
    words = crf.Words.of_sample([text for text, _ in sample])
    labels = np.array([int(label) for _, label in sample], dtype=np.int64)
    owner = np.repeat(np.arange(len(labels)), np.diff(words.first))
    toxic = np.zeros(len(words.hashes), dtype=bool)
    for keys in words.stems:
        toxic |= crf.Lexicon.learn(words, keys, labels, 2, least_texts=8, share=0.85).look_up(keys, 0) == 1
    lexicon = crf.Lexicon(words.hashes[toxic], np.ones(int(toxic.sum()), dtype=np.int64))
    tags = (toxic[words.form] & (labels[owner] == 1)).astype(np.int64)
    chain = crf.fit(words, tags, lexicon, 2, epochs=1)
    return ToxicityModel(chain, _logistic(_summary(chain.marginals(words)[:, 1], owner, len(labels)), labels))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """Returns the columns ``keep`` of every row in a struct ``row``, ``score`` (0 to 1) and ``toxic_words``.

    ``toxic_words`` lists the extents (UTF-8 bytes, end exclusive) of words that are toxic more likely than not. Null
    and empty texts get the score of a text without toxic words.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts.of(batch["text"])
            words = crf.Words.of(texts)
            owner = np.repeat(np.arange(len(batch)), np.diff(words.first))
            toxic = shared.value.chain.marginals(words)[:, 1]
            scores = 1 / (1 + np.exp(-_summary(toxic, owner, len(batch)) @ shared.value.weights))
            found = np.flatnonzero(toxic >= 0.5)
            extents = np.stack([words.starts[found], words.ends[found]], axis=1) - texts.offsets[owner[found]][:, None]
            spans = pa.StructArray.from_arrays([pa.array(extents[:, 0], pa.int32()), pa.array(extents[:, 1], pa.int32())], ["start", "end"])
            lists = list_array(spans, np.bincount(owner[found], minlength=len(batch)), spans.type)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores), lists], ["row", "score", "toxic_words"])

    rows = documents.select(F.struct(*keep).alias("row"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double, toxic_words array<struct<start:int,end:int>>")
