"""Benchmark decontamination: find benchmark passages in training texts and cut them out.

Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters. Each
benchmark item gives one window for every ``width`` consecutive words, or one for the
whole item if it is shorter. The windows' hashes are broadcast; every text is scanned
once, and each hash hit is verified word by word. Benchmarks too large for one broadcast
are applied in several passes over the same rows, each with a bounded part of the items.

Null and empty texts have no words and no hits. Items without words or without an id are
not searched for. An id that occurs on several benchmark rows counts as one item.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.texts import ALPHANUMERIC, Slice, slices, windows, words

WIDTH = 10
# Characters of benchmark text whose windows one broadcast may hold.
BROADCAST_CHARS = 16_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FILTER_BITS = 22


class PassageIndex:
    """The windows of some benchmark items, by hash, with the items each occurs in."""

    def __init__(self, items: list[tuple[str, str | None]], width: int = WIDTH) -> None:
        found: dict[bytes, set[str]] = {}
        for item, text in items:
            own = _WORD.findall((text or "").encode().lower())
            for i in range(max(1, len(own) - width + 1) if own else 0):
                found.setdefault(b" ".join(own[i : i + width]), set()).add(item)
        self.items = {passage: sorted(ids) for passage, ids in found.items()}
        column = pa.array([p.decode() for p in found], pa.large_string())
        self.hashes: dict[int, np.ndarray] = {}
        for part in slices(column):
            own = words(part, ALPHANUMERIC)
            for size in np.unique(np.diff(own.bounds)):
                at = own.bounds[:-1][np.diff(own.bounds) == size]
                new = windows(own.hashes, int(size))[at]
                self.hashes[int(size)] = np.concatenate([self.hashes.get(int(size), new[:0]), new])
        self.filters = {}
        for size, hashes in self.hashes.items():
            self.hashes[size] = np.sort(hashes)
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def scan(self, part: Slice) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[str]]]]:
        """Word counts of the slice's texts; for texts with hits, the marked bytes and the items.

        Marked bytes are an array of (start, end) rows, one for each word hit, in text order.
        """
        own = words(part, ALPHANUMERIC)
        rows, hit = own.rows(), np.zeros(len(own.hashes), bool)
        items: dict[int, set[str]] = {}
        for size, known in self.hashes.items():
            seen = windows(own.hashes, size)
            maybe = np.flatnonzero(self.filters[size][seen >> np.uint64(64 - _FILTER_BITS)])
            at = np.searchsorted(known, seen[maybe])
            maybe = maybe[known[np.minimum(at, len(known) - 1)] == seen[maybe]]
            for i in maybe[rows[maybe] == rows[maybe + size - 1]].tolist():
                passage = part.data[own.starts[i] : own.ends[i + size - 1]].tobytes().lower()
                if ids := self.items.get(b" ".join(_WORD.findall(passage))):
                    hit[i : i + size] = True
                    items.setdefault(int(rows[i]), set()).update(ids)
        spans = np.stack([own.starts, own.ends], 1)
        found = {}
        for row, ids in items.items():
            of = slice(own.bounds[row], own.bounds[row + 1])
            found[row] = (spans[of][hit[of]] - part.offsets[row], ids)
        return np.diff(own.bounds), found


def _cut(text: bytes, hits: np.ndarray) -> str:
    """The text without the words hit and without what stood between two of them."""
    kept, at = [], 0
    for start, end in hits.reshape(-1, 2).tolist():
        if at == 0 or _WORD.search(text[at:start].lower()):
            kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]).decode()


def _scanned(rows: DataFrame, benchmark: DataFrame, item: str, item_text: str, width: int, cut: bool) -> DataFrame:
    """Columns ``own`` and ``text`` of ``rows``, then n_words, hits and items.

    ``text`` comes back without the words hit if ``cut`` is set, else as null.
    """
    asked = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    asked = asked.where("id is not null and text is not null")
    parts = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BROADCAST_CHARS))
    context = rows.sparkSession.sparkContext
    found = rows.withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")
    })
    for i in range(parts):
        own = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == i).collect()
        index = context.broadcast(PassageIndex([(r.id, r.text) for r in own], width))

        def mark(batches, index=index, last=i == parts - 1):
            for batch in batches:
                for part in slices(batch.column(1)):
                    rows = batch.slice(part.first, part.n)
                    n_words, found = index.value.scan(part)
                    hits, items = rows.column(3).to_pylist(), rows.column(4).to_pylist()
                    for row, (spans, ids) in found.items():
                        spans = np.concatenate([np.array(hits[row], np.int64).reshape(-1, 2), spans])
                        hits[row] = np.unique(spans, axis=0).ravel()
                        items[row] = sorted({*items[row], *ids})
                    text = rows.column(1)
                    if last and cut:
                        changed = {row: _cut(part.text(row), np.array(hits[row])) for row in range(part.n) if len(hits[row])}
                        text = pa.array([changed.get(row, x) for row, x in enumerate(text.to_pylist())], pa.string())
                    elif last:
                        text = pa.nulls(part.n, pa.string())
                    made = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([rows.column(0), text, *made], found_names)

        found_names = found.columns
        found = found.mapInArrow(mark, found.schema)
    return found


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", width: int = WIDTH,
) -> DataFrame:
    """One row per document: its words, the words hit, and the benchmark items found in it.

    Columns: ``key``, ``n_words`` long, ``hits`` array (start and end byte of each word hit,
    in the UTF-8 text, one after the other) and ``items`` array of strings, sorted.
    """
    rows = docs.select(docs[key].alias("own"), docs[text].cast("string").alias("text"))
    found = _scanned(rows, benchmark, item, item_text, width, cut=False)
    return found.select(F.col("own").alias(key), "n_words", "hits", "items")


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
    item: str = "item_id", item_text: str = "text", width: int = WIDTH, whole: bool = False,
) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    Words hit are cut out of ``text``, and a document that held no other words goes; with
    ``whole``, every document with a hit goes. Documents without a hit stay unchanged.
    """
    own = F.struct(*[docs[c] for c in docs.columns if c != text], F.lit(0).alias("_"))
    found = _scanned(docs.select(own.alias("own"), docs[text].alias("text")), benchmark, item, item_text, width, cut=True)
    clean = F.size("hits") == 0
    left = clean if whole else clean | (F.size("hits") < 2 * F.col("n_words"))
    return found.where(left).select(*[F.col("text") if c == text else F.col("own")[c].alias(c) for c in docs.columns])
