"""Corpus jobs over the ``documents`` table and its companions, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.decontaminate import find_contamination
from curbside.llm.encoding import round_trip_digests
from curbside.llm.language import fit_languages, identify_languages
from curbside.llm.packing import shard_by_size
from curbside.llm.passages import repeated_passages
from curbside.llm.personal_data import find_personal_data, spans_text
from curbside.llm.quality import judge_quality
from curbside.llm.search import search_texts
from curbside.llm.set_join import JoinConfig, similar_texts
from curbside.llm.storage import read_documents
from curbside.llm.suffix_tree import fit_suffix_tree, score_texts
from curbside.llm.token_counts import count_tokens
from curbside.llm.toxicity import fit_toxicity, score_toxicity


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    groups = similar_texts(read_documents(spark, data_dir), config=JoinConfig(width=3, percent=90))
    return groups.selectExpr("id AS doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document: plain limits on length and repetition first, then the votes of the quality rules."""
    judged = judge_quality(read_documents(spark, data_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, nearly or exactly, with another document."""
    return repeated_passages(read_documents(spark, data_dir)).withColumnsRenamed({"id": "doc_id", "source_id": "source_doc_id"})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that lie in a passage of a benchmark item, and name the items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(read_documents(spark, data_dir), benchmark, keep=["doc_id"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    hits = F.size("hit_words").cast("long")
    return found.select(
        "row.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    counts = count_tokens(read_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and return digests, to compare tokenizer versions or runs."""
    return round_trip_digests(read_documents(spark, data_dir), _tokenizer("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes that never part equal texts."""
    sharded = shard_by_size(read_documents(spark, data_dir), shards=8)
    return sharded.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: fixed formats, and what confident contexts add."""
    found = find_personal_data(read_documents(spark, data_dir), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def _fold(folds: int) -> Column:
    """A document's fold for held-out evaluation, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that learns from four fifths of the labelled ones."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(documents.where(_fold(5) != 0), labels=labels)
    scored = score_toxicity(documents, model, keep=["doc_id"]).select("row.doc_id", "score", "toxic_words")
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that learns from two thirds of them."""
    documents = read_documents(spark, data_dir)
    learned = documents.where(_fold(3) != 1).select("text", F.col("lang").alias("label"))
    found = identify_languages(documents, fit_languages(learned), keep=["doc_id"])
    found = found.select("row.doc_id", "language", "score")
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by a language model that learns from four fifths of them, and by single words alone."""
    documents = read_documents(spark, data_dir)
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    model = fit_suffix_tree(documents, learn=~held_out)
    scored = score_texts(documents, model, keep=["doc_id"]).select("row.doc_id", "n_tokens", "n_known", "base_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search_texts(read_documents(spark, data_dir), benchmark).withColumnRenamed("id", "doc_id")
