"""Spelling variants: words that are one edit away from each other, and the usual form of rare ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store

#: Letters of words.
LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(documents: DataFrame, text_column: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with ``least_length`` letters and ``least_count`` occurrences or more.

    A word is a longest run of letters, A-Z in lower case. Null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    words = documents.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = words.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _chunk_keys(word: Column, length: Column) -> list[Column]:
    """Keys by which a word of ``length`` letters is found, read from ``word`` at the places where one edit leaves them.

    The word of ``length`` letters has two chunks, its halves, and one edit spares one of them. In the other half it
    spares one of two quarters, so each key takes a quarter along; this keeps words with a common beginning or ending
    apart. Letters before the edit stay where they are, counted from the beginning, and those after it counted from
    the end: the grams of the other word that can equal a chunk are those at most one place away from it.
    """
    half = F.floor(length / 2)
    rest = length - half
    quarter, last = F.floor(half / 2), F.floor(rest / 2)
    kept = [(half + last, F.lit(0)), (half, rest - last), (quarter, rest), (F.lit(0), length - quarter)]
    size = F.length(word)
    return [
        F.xxhash64(length, F.lit(number), F.substring(word, F.lit(1), before.cast("int")), F.substring(word, (size - after + 1).cast("int"), after.cast("int")))
        for number, (before, after) in enumerate(kept)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct ``word`` of four letters or more, and ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    The shorter word of a pair (of equally long ones, either) contributes its chunks, the longer one the grams to compare with them.
    """
    size = F.length("word")
    chunks = words.select("word", "n", F.explode(F.array(*_chunk_keys(F.col("word"), size))).alias("key"))
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"),
        F.explode(F.array(*_chunk_keys(F.col("word"), size), *_chunk_keys(F.col("word"), size - 1))).alias("key"))
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Tie rare spellings to the usual ones.

    ``words`` has distinct ``word`` and ``n``. A word's ``form`` is its most frequent near word (of equals the first in
    code-point order) if that is ``ratio`` times as frequent or more, else null; ``root`` is where following the forms
    ends. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``. An empty table
    gives an empty result.
    """
    words = store(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    tied = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    roots = tied.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the links; each round doubles those followed.
    most, links = tied.agg(F.max("n")).first()[0] or 0, 1
    reach = 1
    while ratio ** (links + 1) <= most:
        links += 1
    while reach < links:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reach *= 2
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
