"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(keys: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones every time, spread over all rows by a hash of the first column."""
    key = keys.columns[0]
    return keys.orderBy(F.xxhash64(key), key).limit(n)
