"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _shares(counts: dict[object, int], rows: int) -> dict[object, int]:
    """``rows`` divided evenly among the labels; what rare labels can't use goes to the others."""
    shares = {}
    for done, (label, count) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        shares[label] = min(count, max((rows - sum(shares.values())) // (len(counts) - done), 1))
    return shares


def _chosen(hashed: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the rows of ``hashed`` with different ``hash`` and ``label``, every label with an equal share."""
    counts = {row.label: row.texts for row in hashed.groupBy("label").agg(F.count_distinct("hash").alias("texts")).collect()}
    scale = 1 << 40
    shares = [(label, scale * share // counts[label]) for label, share in _shares(counts, rows).items()]
    limits = hashed.sparkSession.createDataFrame(shares, f"label {hashed.schema['label'].dataType.simpleString()}, below long")
    return hashed.join(F.broadcast(limits), "label").where(F.pmod("hash", F.lit(scale)) < F.col("below")).drop("below").dropDuplicates(["hash", "label"])


def sample_rows(texts: DataFrame, rows: int, labels: DataFrame | None = None, key: str = "doc_id") -> list[tuple[str, object]]:
    """About ``rows`` (text, label) pairs, all if there are fewer, chosen by a hash of the text.

    ``texts`` has ``text`` and ``label``; or the labels are in a table of their own, and ``key`` ties both. Then only keys
    and hashes are shuffled to find the sample, not texts.

    Every label has an equal share, or all its texts if they are fewer, so rare labels stay in the sample however large
    the data are. Equal texts of a label count once. Rows without a text or label are no candidates.
    """
    texts = texts.where(F.col("text").isNotNull())
    if labels is None:
        found = _chosen(texts.where(F.col("label").isNotNull()).select("text", "label", F.xxhash64("text").alias("hash")), rows)
    else:
        keyed = texts.select(key, F.xxhash64("text").alias("hash")).join(labels.where(F.col("label").isNotNull()).select(key, "label"), key)
        found = texts.select(key, "text").join(F.broadcast(_chosen(keyed, rows).select(key, "label")), key)
    return sorted({(row.text, row.label) for row in found.select("text", "label").collect()})
