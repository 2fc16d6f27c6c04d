"""Words, their hashes and word windows of whole Arrow batches, computed on UTF-8 bytes.

A batch is cut into slices of a few megabytes (a longer text makes a slice of
its own), and each slice is handled with array operations over all its bytes,
so the cost per word is a few nanoseconds and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: Bytes of words that white space separates: all but space and \\t \\n \\v \\f \\r.
NON_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of words made of digits, Latin letters and every non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (one-to-one)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if count <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``values[start:end]``; equal runs get equal hashes.

    One prefix sum of value * base**position serves all runs; multiplying by
    the inverse power of the start makes a hash independent of the position.
    """
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive items that start at each place where they fit."""
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[k : k + count]
    return mix(total)


@dataclass
class Texts:
    """The UTF-8 bytes of some texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Nulls count as empty texts."""
        column = pc.fill_null(column, "").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(whole[at[0] : at[-1]], at - at[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of flagged bytes within a text, and for
        each text the number of the first run that is its own (one more entry closes)."""
        filled = self.offsets[1:] > self.offsets[:-1]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begin, end = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begin], last[end] = inside[begin], inside[end]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice have ``size`` bytes at most, or it is one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_texts(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Batches with a column ``text``; where it is missing, the field ``name`` of ``row`` is the text, so that Spark sends it once."""
    for batch in batches:
        if "text" not in batch.schema.names:
            texts = pc.struct_field(batch["row"], [batch.schema.field("row").type.get_field_index(name)])
            batch = pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])
        yield batch


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray | list[int], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from concatenated values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values, type=kind))
