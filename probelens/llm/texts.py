"""Whole texts as NumPy arrays: Arrow columns in slices, words and their 64-bit hashes.

A slice holds whole texts, about a mebibyte together (more only if one text alone is
longer), so temporary arrays stay small however many rows an Arrow batch has. Words are
hashed from their UTF-8 bytes, with A-Z lower-cased, by prefix sums: a few array passes
for all words of a slice instead of a Python step for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# White-space words: everything between blanks, tabs and line breaks.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# Alphanumeric words: digits, letters and all non-ASCII characters.
ALPHANUMERIC = ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_CODES = np.random.default_rng(20250901).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Slice(NamedTuple):
    """Consecutive texts: rows ``first`` to ``first + n``, their bytes, and where each begins."""

    first: int
    n: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words of a slice in order: byte positions, 64-bit hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(part: Slice, kind: np.ndarray = SPACED) -> Words:
    """All words of a slice; ``kind`` says which bytes belong to words (SPACED or ALPHANUMERIC)."""
    size = len(part.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(part.n + 1, np.int64))
    inside = np.zeros(size + 1, bool)
    inside[:-1] = kind[part.data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < size)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[part.data] * _powers_of(_STEP, size)[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_STEP_BACK, size)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, text borders not regarded."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    size = len(hashes) - length + 1
    total = np.full(size, length, np.uint64)
    for i in range(length):
        total *= np.uint64(_STEP)
        total += hashes[i : i + size]
    return mix(total)


def per_text(
    docs: DataFrame, key: str, text: str, schema: str, work: Callable[[Slice], Iterable], size: int = SLICE_BYTES
) -> DataFrame:
    """Columns computed from each whole text: ``key`` unchanged, then those of ``schema``.

    ``work`` gets a slice and returns one array (or list) for each column of ``schema``.
    Only the two named columns are read, so other columns can have any names.
    """
    source = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    types = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = [to_arrow_type(f.dataType) for f in types]
        for batch in batches:
            for part in slices(batch.column(1), size):
                made = [pa.array(x, t) for x, t in zip(work(part), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), *made], [key, *types.names]
                )

    return source.mapInArrow(run, f"`{key}` {kind}, {schema}")
