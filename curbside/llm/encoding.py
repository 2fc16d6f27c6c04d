"""Encode whole texts to token ids and decode them again."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.byte_pairs import PairTables, expand
from curbside.llm.pretokens import Pieces, Splitter
from curbside.llm.words import list_array, slices
from curbside.session import ship_package

#: Words whose tokens a worker keeps; beyond that it starts anew.
KEPT = 1_500_000


class _Strings:
    """Byte strings by number, to be written one after the other."""

    def __init__(self, strings: list[bytes]):
        self._lengths = np.array([len(s) for s in strings], dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._data = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def join(self, numbers: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
        """For each stretch of ``numbers`` its strings, joined; each string ends in a blank, which the last one loses."""
        lengths = self._lengths[numbers]
        data = memoryview(self._data[expand(self._starts[numbers], lengths)])
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
        return [data[a : max(b - 1, a)] for a, b in zip(ends[:-1], ends[1:])]


class TextEncoder:
    """A word-wise byte-pair tokenizer: the file's own normalisation, prefix-wise encoding of each distinct word."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.decoder is not None:
            raise ValueError(f"{path}: only vocabularies that are decoded token by token are supported")
        self._splitter = Splitter(self._tokenizer)
        self._tables = PairTables.load(path)
        names = [self._tokenizer.id_to_token(k) or "" for k in range(self._tokenizer.get_vocab_size(with_added_tokens=True))]
        self.names = _Strings([f"{name} ".encode() for name in names])
        self.numbers = _Strings([f"{k} ".encode() for k in range(len(names))])
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts, self._counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = self._tables.encode([word.encode() for word in words])
        starts = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._starts, self._counts = np.concatenate([self._starts, starts])[order], np.concatenate([self._counts, counts])[order]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin (one more closes)."""
        pieces = Pieces.of(texts, self._tokenizer)
        normal = self._tokenizer.normalizer
        found = self._splitter.split([normal.normalize_str(piece) for piece in pieces.texts] if normal else pieces.texts)
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > KEPT:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.append(self._hashes, np.uint64(0))[at] != distinct
        new |= at == len(self._hashes)
        if new.any():
            self._learn(distinct[new], found.texts(first[new]))
            at = np.searchsorted(self._hashes, distinct)
        counts = self._counts[at][which]
        ids = self._ids[expand(self._starts[at][which], counts)]
        ends = np.cumsum(np.bincount(found.piece, weights=counts, minlength=len(pieces.texts)).astype(np.int64))
        special = pieces.special >= 0
        ids = np.insert(ids, ends[special], pieces.special[special])
        ends += np.cumsum(special)
        return ids, np.concatenate([[0], ends])[np.searchsorted(pieces.owner, np.arange(len(texts) + 1))]


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encode_texts(documents: DataFrame, tokenizer_path: str, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row in a struct ``row``, and ``ids``, the token ids of its whole text.

    ``tokenizer_path`` is a file of the tokenizers library, present on every executor, with a byte-pair
    model that marks the ends of words. Ids equal the library's, without tokens that it adds around
    a text; special strings inside a text become their tokens. Null and empty texts have no ids.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = _encoder(tokenizer_path).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["row"], list_array(ids, np.diff(offsets), pa.int32())], ["row", "ids"])

    rows = documents.select(F.struct(*keep).alias("row"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def round_trip_digests(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every row's whole text, and return digests of both.

    ``id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by blanks) and ``decoded_sha256`` (of the
    decoded text: the tokens' names, joined by blanks, as the library decodes vocabularies without a
    decoder). See ``encode_texts``.
    """
    ship_package(documents.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            encoder = _encoder(tokenizer_path)
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            digests = [[sha256(text).hexdigest() for text in strings.join(ids, offsets)] for strings in (encoder.numbers, encoder.names)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(offsets), pa.int64()), *map(pa.array, digests)], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(digest, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
