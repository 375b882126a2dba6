"""Packing of tokenised documents into training sequences of a fixed length.

Each document is its token ids and one end token. Only those longer than a sequence are cut. Which
piece goes where depends on lengths alone, so Spark counts the pieces of each length, one small
plan is made from these counts, and every piece finds its place in the plan by its length and its
number among the pieces of that length. The plan follows the linear grouping scheme:

- the long pieces, sorted, are cut into groups of equal number, and each is treated as if it were
  as long as the longest of its group, which leaves few sizes;
- for these sizes, the best mix of configurations (which sizes share a sequence) comes from a
  linear program, solved by column generation and rounded down;
- actual pieces take the places of their group, and what they leave free, as well as further
  sequences, is filled with all other pieces, longest first, each where it leaves the least room.

What counts as long matters: of two such bounds, the one that gives fewer sequences is used.

Null and empty texts are just an end token. Repeated rows are packed each for itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelens.llm.byte_bpe import PATTERN, BytePairEncoder
from probelens.llm.texts import slices
from probelens.session import maybe_broadcast, work_path

# Groups of long pieces. A piece is long if fewer than so many of it fill a sequence; each choice is tried.
GROUPS, LONG = 96, (5, 2)

_BLANK = re.compile(r"\s{100000}")


class Run(NamedTuple):
    """Pieces ``first`` to ``first + count`` of one length: ``each`` in a sequence, from ``offset`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


class _Bins(NamedTuple):
    """``count`` sequences from number ``first`` on that are filled alike and have ``free`` tokens left."""

    free: int
    count: int
    first: int


def _configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """How many pieces of each size each configuration holds, and how often it is best used.

    Begins with configurations of one size. The dual prices of the present ones tell what a place
    is worth; the most valuable configuration joins as long as it is worth more than a sequence.
    """
    n, most = len(sizes), capacity // int(sizes.min())
    base = np.diag(capacity // sizes).astype(float)
    used = wanted / np.diag(base)
    for _ in range(40 * n):
        prices = np.linalg.solve(base.T, np.ones(n))
        best, chosen = np.zeros(capacity + 1), []
        for _ in range(most):
            values = np.full((n + 1, capacity + 1), -1.0)
            values[n] = best
            for i, size in enumerate(sizes.tolist()):
                values[i, size:] = best[: capacity + 1 - size] + prices[i]
            chosen.append(values.argmax(0))
            best = values.max(0)
        if best[capacity] < 1 + 1e-9:
            break
        column, left = np.zeros(n), capacity
        for choice in chosen[::-1]:
            if choice[left] < n:
                column[choice[left]] += 1
                left -= sizes[choice[left]]
        change = np.linalg.solve(base, column)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        used = np.maximum(used - step * change, 0)
        used[out], base[:, out] = step, column
    return np.rint(base).astype(int), used


class _Plan:
    """Runs of pieces that have their place, and sequences with room, by how much they have."""

    def __init__(self, counts: list[int]) -> None:
        self.capacity, self.left, self.placed = len(counts) - 1, list(counts), [0] * len(counts)
        self.runs: list[Run] = []
        self.bins: list[_Bins] = []
        self.sequences = 0

    def put(self, bins: _Bins, length: int, each: int) -> _Bins:
        """Place ``each`` pieces in every one of the sequences."""
        n = each * bins.count
        self.runs.append(Run(length, self.placed[length], n, each, bins.first, self.capacity - bins.free))
        self.placed[length] += n
        self.left[length] -= n
        return bins._replace(free=bins.free - each * length)

    def group(self, long: int) -> None:
        """Place long pieces by configurations of their rounded sizes."""
        lengths = [x for x in range(self.capacity, self.capacity // long, -1) if self.left[x]]
        total = sum(self.left[x] for x in lengths)
        if not total:
            return
        # Each group's pieces, as lengths and how many of each; equal sizes are one group.
        groups: dict[int, list[list[int]]] = {}
        size, room = 0, 0
        for length in lengths:
            n = self.left[length]
            while n:
                if not room:
                    size, room = length, -(-total // GROUPS)
                taken = min(n, room)
                groups.setdefault(size, []).append([length, taken])
                n, room = n - taken, room - taken
        sizes = np.array(list(groups))
        wanted = np.array([sum(n for _, n in groups[size]) for size in groups], float)
        configurations, used = _configurations(sizes, wanted, self.capacity)
        for configuration, times in zip(configurations.T.tolist(), np.floor(used + 1e-6).astype(int).tolist(), strict=True):
            self._fill([size for size, n in zip(groups, configuration, strict=True) for _ in range(n)], times, groups)

    def _fill(self, places: list[int], times: int, groups: dict[int, list[list[int]]]) -> None:
        """``times`` sequences with actual pieces of the groups that the places are for."""
        while times:
            # The next pieces of each group; a group with several places gives them equally many.
            count = times
            chosen = []
            for size in dict.fromkeys(places):
                own = next((x for x in groups[size] if x[1]), None)
                if own is None:
                    continue
                each = min(places.count(size), own[1])
                chosen.append((own, each))
                count = min(count, own[1] // each)
            bins = _Bins(self.capacity, count, self.sequences)
            self.sequences += count
            for own, each in chosen:
                own[1] -= each * count
                bins = self.put(bins, own[0], each)
            insort(self.bins, bins)
            times -= count

    def best_fit(self) -> None:
        """Place all other pieces, longest first, each in the sequence with the least sufficient room."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                at = bisect_left(self.bins, _Bins(length, 0, 0))
                if at < len(self.bins):
                    bins = self.bins.pop(at)
                else:
                    new = -(-self.left[length] // (self.capacity // length))
                    bins = _Bins(self.capacity, new, self.sequences)
                    self.sequences += new
                each = min(bins.free // length, self.left[length])
                filled = min(bins.count, self.left[length] // each)
                insort(self.bins, self.put(bins._replace(count=filled), length, each))
                if filled < bins.count:
                    insort(self.bins, bins._replace(count=bins.count - filled, first=bins.first + filled))


def plan(counts: list[int]) -> list[Run]:
    """Where to put ``counts[length]`` pieces of each length; the last length is a whole sequence."""
    plans = []
    for long in LONG:
        made = _Plan(counts)
        made.group(long)
        made.best_fit()
        plans.append(made)
    return min(plans, key=lambda made: made.sequences).runs


class _Encoder:
    """Token ids as little-endian unsigned 32-bit numbers.

    Encodes with the tiktoken library, whose split fails on the longest stretches of white space;
    texts with such a stretch take the slower encoder.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ranks, self.slow = ranks, None

    def encode(self, text: str) -> bytes:
        if not _BLANK.search(text):
            return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()
        self.slow = self.slow or BytePairEncoder(self.ranks)
        return self.slow.encode([text])[0]


def _pieces(docs: DataFrame, ranks: dict[bytes, int], key: str, text: str, capacity: int, end: int) -> DataFrame:
    """All pieces, each with its task and its number among the task's pieces of that length."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind, last = docs.schema[key].dataType, int(end).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _Encoder(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for part in slices(batch.column(1)):
                rows = []
                for i in range(part.n):
                    ids = encoder.encode(part.text(i).decode()) + last
                    size, start = len(ids) // 4, 0
                    stop = (size - 1) % capacity + 1
                    for piece in range(-(-size // capacity)):
                        rows.append((part.first + i, piece, start, stop - start, ids[4 * start : 4 * stop], seen[stop - start]))
                        seen[stop - start] += 1
                        start, stop = stop, stop + capacity
                at, *columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
                made = [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *made, pa.array([task] * len(at), pa.int32())],
                    ["key", "piece", "start", "length", "ids", "number", "task"],
                )

    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(
        cut, f"key {kind.simpleString()}, piece int, start bigint, length int, ids binary, number bigint, task int"
    )


def pack(
    docs: DataFrame, ranks: dict[bytes, int], *, key: str = "doc_id", text: str = "text", capacity: int = 2048, end: int = 0
) -> DataFrame:
    """One row per piece: ``key``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence`` and ``offset`` in it.

    ``ranks`` is a byte-level vocabulary. Of a longer document every piece but the first fills a
    sequence.
    """
    spark = docs.sparkSession
    path = work_path(spark, "packing")
    _pieces(docs, ranks, key, text, capacity, end).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = [0] * (capacity + 1)
    shares = pieces.groupBy("length", "task").agg((F.max("number") + 1).alias("n")).checkpoint()
    for length, n in shares.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    runs = np.array(sorted(plan(counts)) or np.zeros((0, 6)), np.int64)
    shared = spark.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        begins = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, number = (batch[name].to_numpy().astype(np.int64) for name in ("length", "number"))
            own = runs[np.searchsorted(begins, length << 48 | number, "right") - 1]
            row, nth = np.divmod(number - own[:, 1], own[:, 3])
            made = [pa.array(own[:, 4] + row), pa.array((own[:, 5] + nth * length).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *made], [key, *names])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(maybe_broadcast(shares.select("length", "task", before.alias("before"))), ["length", "task"])
    names = ["piece", "start", "length", "ids", "sequence", "offset"]
    return numbered.select("key", *names[:4], (F.col("number") + F.col("before")).alias("number")).mapInArrow(
        place, f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start bigint, length int, ids binary, sequence bigint, offset int"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence`` and its ``ids``: the pieces of each sequence, joined in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence").agg(joined.alias("ids"))
