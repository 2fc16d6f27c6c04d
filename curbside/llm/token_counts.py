"""Token counts of whole texts without encoding them."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.pretokens import Pieces, Splitter
from curbside.llm.words import slices
from curbside.session import ship_package

#: Pre-tokens whose counts a worker keeps (16 bytes each); beyond that it starts anew.
KEPT = 4_000_000


class PieceCounter:
    """Counts the tokens of each distinct pre-token once, and sums by how often texts hold it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitter = Splitter(self._tokenizer)
        self._hashes, self._counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        counts = [len(found) for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._counts = hashes[order], np.concatenate([self._counts, np.array(counts, dtype=np.int64)])[order]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self._hashes[np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)] == hashes

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        pieces = Pieces.of(texts, self._tokenizer)
        found = self._splitter.split(pieces.texts)
        owner = pieces.owner[found.piece]
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > KEPT:
            self._hashes, self._counts = self._hashes[:0], self._counts[:0]
        new = ~self._known(distinct)
        if new.any():
            self._learn(distinct[new], found.texts(first[new]))
        counts = self._counts[np.searchsorted(self._hashes, distinct)]
        total = np.bincount(owner, weights=counts[which], minlength=len(texts)).astype(np.int64)
        return total + np.bincount(pieces.owner[pieces.special >= 0], minlength=len(texts))


_counters: dict[str, PieceCounter] = {}


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer_path`` is a file of the tokenizers library with a byte-pair model, present
    on every executor. Counts equal the library's, without tokens that it adds
    around a text; special strings inside a text count as it takes them. Null
    and empty texts have none.

    A worker counts the tokens of every distinct pre-token once and joins the counts to the
    pre-tokens of each text in place, so neither token ids nor pre-tokens are shuffled.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = PieceCounter(tokenizer_path)
        for batch in slices(batches):
            tokens = _counters[tokenizer_path].count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
