"""Whitening of embeddings: principal components scaled to unit variance, from exact sums.

Entries are put on a grid of 1/64, so that all sums are whole numbers and come out the same in
any order. Each distinct grid vector counts once. Their covariance is found by polarisation:
twice the covariance of two dimensions is the variance of their sum less both variances. So only
squares are added up, of the centred values of every dimension and of every sum of two.

Rows whose vector is null, or holds an entry that is null, not finite or beyond 2**40, are left
out, and so are vectors of another length than most (the longer of equally frequent lengths).
Repeated rows each get their own result. Components of no variance have no unit scale and are
not returned, so equal vectors give no rows, nor does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.session import work_path

GRID, SHIFT, LARGEST = 64, 1_000_000, 2.0**40
_ROWS = 2048


class Centre(NamedTuple):
    """Sums of all fitted vectors: ``n`` vectors add up to ``n * floor + rest`` in each dimension."""

    n: int
    floor: np.ndarray
    rest: np.ndarray


class Components(NamedTuple):
    """Columns that turn centred vectors into whitened values, and each one's share of the variance."""

    centre: Centre
    columns: np.ndarray
    explained: np.ndarray


def _on_grid(vector: Column) -> Column:
    """The vector's entries as whole numbers, or null if one of them cannot be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + SHIFT))


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of equally long vectors, each with the number of its first row."""
    for first in range(0, len(column), _ROWS):
        part = column.slice(first, _ROWS)
        yield first, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _exact(x: np.ndarray, factor: int = 1) -> np.ndarray:
    """``x`` as it is if sums of its products fit 64 bits, else as numbers of any size."""
    most = int(np.abs(x).max(initial=0))
    return x if 4 * most * max(most, factor) * max(x.shape) < 2**62 else x.astype(object)


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over blocks of all vectors, as exact whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                total = total + work(x).astype(object)
        if isinstance(total, np.ndarray):
            sums = pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), sums], ["at", "total"])

    found = vectors.mapInArrow(run, "at bigint, total decimal(38,0)").groupBy("at").agg(F.sum("total")).collect()
    return np.array([int(total) for _, total in sorted(found)], object)


def _squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension and of every sum of two dimensions, row by row of the upper triangle."""
    x = _exact(x)
    found = []
    for i in range(x.shape[1]):
        pairs = x[:, i:] + x[:, i : i + 1]
        pairs[:, 0] = x[:, i]
        found.append((pairs * pairs).sum(0))
    return np.concatenate(found)


def _covariance(fitted: DataFrame, centre: Centre) -> np.ndarray:
    """The covariance of all dimensions, each entry correctly rounded."""
    n, size = centre.n, len(centre.floor)
    shared = fitted.sparkSession.sparkContext.broadcast(centre.floor)
    i, j = np.triu_indices(size)
    sums = np.where(i == j, centre.rest[i], centre.rest[i] + centre.rest[j])
    scaled = n * _summed(fitted, lambda x: _squares(x - shared.value)) - sums * sums  # variance times n * n
    own = scaled[i == j]
    twice = np.where(i == j, 2 * scaled, scaled - own[i] - own[j])
    covariance = np.zeros((size, size))
    covariance[i, j] = covariance[j, i] = [x / (2 * n * n) for x in twice.tolist()]
    return covariance


def _whiten(x: np.ndarray, fit: Components) -> np.ndarray:
    return (x - fit.centre.floor - (fit.centre.rest / fit.centre.n).astype(float)) @ fit.columns


def _identity_error(fitted: DataFrame, fit: Components) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    shared, k = fitted.sparkSession.sparkContext.broadcast(fit), fit.columns.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                white = _whiten(x, shared.value)
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    found = fitted.mapInArrow(run, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect()
    mean = np.array([total for _, total in sorted(found)]).reshape(k + 1, k) / fit.centre.n
    return float(np.abs(mean[:k] - np.outer(mean[k], mean[k]) - np.eye(k)).max())


def _deviations(x: np.ndarray, centre: Centre) -> list[Decimal]:
    """For each vector the squared distance between its ``n``-fold and the sum of all vectors."""
    x = _exact(x - centre.floor, centre.n)
    squares, products = (x * x).sum(1).astype(object), (x * centre.rest.astype(x.dtype)).sum(1).astype(object)
    found = centre.n**2 * squares - 2 * centre.n * products + int((centre.rest * centre.rest).sum())
    return [Decimal(value) for value in found.tolist()]


def whiten(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """One row per vector and component: ``key``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "whitening")
    rows = vectors.select(vectors[key].alias("key"), _on_grid(vectors[vector]).alias("x")).where("x is not null")
    rows.select("x").distinct().write.parquet(path)
    fitted = spark.read.parquet(path)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = fitted.where("size(x) > 0").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths
    fitted, rows = (table.where(F.size("x") == size) for table in (fitted, rows))
    sums = _summed(fitted.select("x"), lambda x: _exact(x).sum(0))
    centre = Centre(n, (sums // n).astype(np.int64), sums % n)
    covariance = _covariance(fitted.select("x"), centre)
    values, columns = np.linalg.eigh(covariance)
    values, columns = values[::-1][:most], columns[:, ::-1][:, :most]
    kept = values > values.max() * size * np.finfo(float).eps
    if not kept.any():
        return spark.createDataFrame([], schema)
    values, columns = values[kept], columns[:, kept]
    columns = columns * np.sign(columns[np.abs(columns).argmax(0), np.arange(len(values))])
    fit = Components(centre, columns / np.sqrt(values), values / np.trace(covariance))
    shared, error = spark.sparkContext.broadcast(fit), _identity_error(fitted.select("x"), fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, k = shared.value, len(values)
        for batch in batches:
            for first, x in _matrices(batch.column(1)):
                at = np.repeat(np.arange(len(x)), k)
                made = [
                    batch.column(0).slice(first, len(x)).take(pa.array(at)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(at), n)),
                    pa.array(_deviations(x, fit.centre), pa.decimal128(38, 0)).take(pa.array(at)),
                    pa.array(_whiten(x, fit).ravel()),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array(np.full(len(at), error)),
                ]
                yield pa.RecordBatch.from_arrays(made, [key, *schema_names])

    schema_names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(run, schema)
