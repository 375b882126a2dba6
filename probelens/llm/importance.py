"""Resampling of documents so that their words follow a target collection.

A feature is a run of up to ``width`` consecutive words; features are counted by hash bucket over
all documents and over all target texts. A bucket's gain compares the two shares, and a document's
weight is its features' mean gain, looked up in one array. Noise from a hash of the key is added,
so that taking the highest scores draws without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch names a bracket around it, exact
counts of the rows beyond the bracket confirm it or widen it, and only the bracket is sorted.

Null and empty texts have no features and weight 0. Equal scores go to the smaller key, null keys
last, and repeated rows are drawn each for itself. An empty target gives gains all the same.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.texts import ALPHANUMERIC, LOWER, Slice, Words, per_text, slices, words
from probelens.session import work_path

# Accuracy of the quantile sketch: its rank error is at most 1 / ACCURACY of all rows.
ACCURACY = 10_000

_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, _TABLE >> 1 ^ np.uint32(0xEDB88320), _TABLE >> 1).astype(np.uint32)
_LONG = 48


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, continued from the checksum of what comes before it."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _LONG).astype(np.int8), kind="stable")
    at, state = starts[order], ~before[order]
    active = len(order) - np.cumsum(np.bincount(np.minimum(sizes, _LONG), minlength=_LONG + 1))
    for i, n in enumerate(active[:_LONG].tolist()):
        state[:n] = _TABLE[(state[:n] ^ data[at[:n] + i]) & 255] ^ state[:n] >> 8
    found = np.empty_like(state)
    found[order] = ~state
    for i in np.flatnonzero(sizes > _LONG).tolist():
        found[i] = zlib.crc32(data[starts[i] : ends[i]], int(before[i]))
    return found


def _features(part: Slice, width: int, buckets: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """A slice's words, and the text and bucket of each of its features."""
    data, own = LOWER[part.data], words(part, ALPHANUMERIC)
    text, state = own.rows(), np.zeros(len(own.starts), np.uint32)
    rows, found = [text], [_checksums(data, own.starts, own.ends, state)]
    for length in range(1, width):
        n = max(0, len(text) - length)
        inside = text[:n] == text[length:]
        state = ~found[-1][:n]
        state = ~(_TABLE[(state ^ 32) & 255] ^ state >> 8)
        found.append(_checksums(data, own.starts[length:], own.ends[length:], state))
        rows.append(np.where(inside, text[:n], -1))
    rows, found = np.concatenate(rows), np.concatenate(found)
    return own, rows[rows >= 0], (found[rows >= 0] % np.uint32(buckets)).astype(np.int64)


def _bucket_counts(texts: DataFrame, text: str, width: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(_features(part, width, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(texts[text].cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    counts = [0] * buckets
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _gains(source: list[int], target: list[int]) -> np.ndarray:
    """1000 times the log ratio of each bucket's target share to its source share, rounded down."""
    all_source, all_target, buckets = sum(source), sum(target), len(source)
    pairs = zip(source, target, strict=True)
    ratios = [((t + 1) * (all_source + buckets)) / ((s + 1) * (all_target + buckets)) for s, t in pairs]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``place``, their number from 1 by falling score, then key, then row.

    The order is laid down once in a written table, in many sorted parts; a row's number is its
    place in its part after the sizes of the parts before it.
    """
    order = [F.desc("score"), F.asc_nulls_last("key"), F.asc("row")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    part = F.shiftright("place", 33)
    before, n = {}, 0
    for own, size in sorted(ordered.groupBy(part).count().collect()):
        before[own], n = n - (own << 33) + 1, n + size
    if not before:
        return ordered
    shift = rows.sparkSession.createDataFrame(list(before.items()), "part bigint, shift bigint")
    return ordered.join(F.broadcast(shift), part == F.col("part")).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def _bracket(scores: DataFrame, total: int, n: int) -> tuple[int, int, int]:
    """Two scores with the ``n``-th highest between them, and how many rows lie above both."""
    slack = 2 / ACCURACY
    while True:
        shares = [max(0.0, 1 - n / total - slack), min(1.0, 1 - n / total + slack)]
        low, high = scores.agg(F.percentile_approx("score", shares, ACCURACY)).first()[0]
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= reached:
            return low, high, above
        slack *= 4


def resample(
    docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text",
    width: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts from 1 through the drawn documents, which are ``percent`` of those with at least
    ``min_words`` words, and is null for all others.
    """
    spark = docs.sparkSession
    path = work_path(spark, "importance")
    gains = _gains(_bucket_counts(docs, text, width, buckets), _bucket_counts(target, target_text, width, buckets))
    shared = spark.sparkContext.broadcast(gains)

    def weigh(part: Slice) -> list:
        own, rows, found = _features(part, width, buckets)
        n = np.bincount(rows, minlength=part.n)
        sums = np.zeros(part.n, np.int64)
        np.add.at(sums, rows, shared.value[found])
        return [np.diff(own.bounds), n, np.where(n, sums // np.maximum(n, 1), 0)]

    drawn = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(drawn, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    per_text(docs, key, text, "n_words bigint, n_features bigint, weight bigint", weigh).withColumnRenamed(key, "key").select(
        "*", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")

    able = scores.where(F.col("n_words") >= min_words)
    total = able.count()
    n = percent * total // 100
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    if not n:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    low, high, above = _bracket(able, total, n)
    first = _numbered(able.where(F.col("score") > high), f"{path}/above")
    middle = _numbered(able.where(F.col("score").between(low, high)), f"{path}/bracket")
    rest = scores.where((F.col("n_words") < min_words) | (F.col("score") < low))
    return (
        first.select(*columns, F.col("place").alias("rank"))
        .union(middle.select(*columns, F.when(F.col("place") <= n - above, F.col("place") + above)))
        .union(rest.select(*columns, F.lit(None)))
    )
