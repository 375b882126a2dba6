"""Hex digits as bytes, for rows on their way through a shuffle.

A frame's information elements are logged as hex digits and make up most of a row. Digits hardly
compress block by block, so rows are moved and sorted with the bytes that they stand for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEX_COLUMN = "dot11elt"


def pack_hex(df: DataFrame, column: str = HEX_COLUMN) -> DataFrame:
    """``df`` with lower-case hex texts in ``column`` as bytes; any other text is kept as it is."""
    text = F.col(column)
    is_hex = F.coalesce(F.lower(F.hex(F.unhex(text))) == text, F.lit(False))
    packed = F.struct(F.when(is_hex, F.unhex(text)).alias("data"), F.when(~is_hex, text).alias("text"))
    return df.withColumn(column, packed)


def unpack_hex(df: DataFrame, column: str = HEX_COLUMN) -> DataFrame:
    """The texts that :func:`pack_hex` was given."""
    return df.withColumn(column, F.coalesce(F.lower(F.hex(F.col(column)["data"])), F.col(column)["text"]))


def with_packed_hex(df: DataFrame, step: Callable[[DataFrame], DataFrame], column: str = HEX_COLUMN) -> DataFrame:
    """``step(df)``, with the hex texts packed while ``step`` moves the rows."""
    return unpack_hex(step(pack_hex(df, column)), column) if column in df.columns else step(df)
