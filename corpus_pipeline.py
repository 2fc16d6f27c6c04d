"""Clean a document corpus and turn it into token ids, stage by stage.

Each stage takes all documents that the one before kept, and its result is
stored before the next one starts. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.decontaminate import find_contamination
from curbside.llm.encoding import encode_texts
from curbside.llm.language import UNDETERMINED, fit_languages, identify_languages
from curbside.llm.personal_data import find_personal_data
from curbside.llm.set_join import drop_similar_texts
from curbside.llm.storage import read_documents, store

#: Documents whose best language has a lower score are rejected.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing languages of the others."""
    model = fit_languages(docs.select("text", F.col("lang").alias("label")))
    found = identify_languages(docs, model, keep=docs.columns)
    kept = found.where((F.col("language") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    lang = F.coalesce("row.lang", "language").alias("lang")
    return kept.select(*[lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by similar sets of five-word shingles."""
    return drop_similar_texts(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return find_contamination(docs, benchmark, keep=docs.columns).where("size(hit_words) = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data, such as <email>, in its place. Lengths are counted anew where a text changed."""
    found = find_personal_data(docs, keep=docs.columns)
    # Spans are sorted; of overlapping ones, each goes on where the one before ended.
    masked = F.expr("""
        aggregate(spans, struct(CAST('' AS STRING) AS done, 0 AS at),
            (state, s) -> struct(
                concat(state.done, substring(row.text, state.at + 1, greatest(s.start - state.at, 0)),
                       CASE WHEN s.end > state.at THEN concat('<', s.kind, '>') ELSE '' END) AS done,
                greatest(state.at, s.end) AS at),
            state -> concat(state.done, substring(row.text, state.at + 1)))""")
    changed = F.size("spans") > 0
    text = F.when(changed, masked).otherwise(F.col("row.text"))
    rows = found.select("row", text.alias("masked"), changed.alias("changed"))
    of = {"text": F.col("masked"), "n_chars": F.when(F.col("changed"), F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))}
    return rows.select(*[of.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=["doc_id", "lang", "source"])
    return encoded.select("row.*", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
