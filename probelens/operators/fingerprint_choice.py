"""Which frame fields make the best device fingerprint.

A fingerprint is good when the number of different fingerprints heard in a period follows the number
of people in the room. Every choice of fields is measured that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions import bucket_start, fingerprint_key
from probelens.operators.buckets import DEFAULT_INTERVAL, correlation
from probelens.schema import FINGERPRINT_FIELDS
from probelens.session import checkpoint_root, maybe_broadcast, ship_python_code, work_path

# A part of a field longer than this is replaced by its hash of 32 digits while choices are compared.
LONGEST_PART = 40
# Rows of one period that a single task compares, at about 200 bytes each.
ROWS_TOGETHER = 1_000_000


def short_key_part(df: DataFrame, field: str) -> Column:
    """``field`` as it enters the fingerprint key, with each long run between '_' replaced by its hash.

    Keys join fields with '_', so two keys made of shortened fields are equal exactly if the keys made
    of the whole fields are, wherever the fields' own '_' stand. NULL stays NULL.
    """
    text = F.when(F.col(field).isNotNull(), fingerprint_key(df, [field]))
    short = F.transform(F.split(text, "_", -1), lambda run: F.when(F.length(run) > LONGEST_PART, F.substring(F.sha2(run, 256), 1, 32)).otherwise(run))
    return F.when(F.length(text) > LONGEST_PART, F.array_join(short, "_")).otherwise(text)


def with_short_fields(df: DataFrame, fields: Sequence[str] = FINGERPRINT_FIELDS) -> DataFrame:
    """``df`` with ``fields`` shortened. All choices of them keep the same numbers of different keys."""
    return df.withColumns({f: short_key_part(df, f) for f in fields})


def field_choices(fields: Sequence[str]) -> list[tuple[int, str, int]]:
    """Every non-empty choice of ``fields``: its number (bit i for field i), names and size."""
    numbers = range(len(fields))
    return [
        (sum(1 << i for i in chosen), ",".join(fields[i] for i in chosen), size)
        for size in range(1, len(fields) + 1)
        for chosen in combinations(numbers, size)
    ]


def _counted_together(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The number of different keys by period and choice, each period counted in one task."""
    choices = range(1, 1 << len(fields))

    def count(period: pa.Table) -> pa.Table:
        parts = [period[f].combine_chunks() for f in fields]
        devices = []
        for choice in choices:
            chosen = [part for i, part in enumerate(parts) if choice >> i & 1]
            keys = pc.unique(pc.binary_join_element_wise("", *chosen, "_", null_handling="skip"))
            # Each key has a '_' in front, except where all chosen fields are NULL. Both '' and '_' stand for the empty key.
            n_empty = pc.sum(pc.less(pc.binary_length(keys), 2)).as_py()
            devices.append(len(keys) - max(0, n_empty - 1))
        return pa.table({"bucket": period["bucket"][:1], "devices": pa.array([devices], pa.list_(pa.int64()))})

    counted = rows.groupBy("bucket").applyInArrow(count, "bucket timestamp_ntz, devices array<long>")
    return counted.select("bucket", F.posexplode("devices").alias("choice", "devices")).withColumn("choice", F.col("choice") + 1)


def _counted_apart(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The same numbers, from a key of 8 bytes for each row and choice."""
    every = F.sequence(F.lit(1), F.lit((1 << len(fields)) - 1))
    parts = [F.when(F.col("choice").bitwiseAND(1 << i) > 0, F.col(f)) for i, f in enumerate(fields)]
    keys = rows.withColumn("choice", F.explode(every)).select("bucket", "choice", F.xxhash64(F.concat_ws("_", *parts)).alias("key"))
    return keys.groupBy("bucket", "choice").agg(F.count_distinct("key").alias("devices"))


def choose_fingerprint_fields(
    clean: DataFrame, fields: Sequence[str] = FINGERPRINT_FIELDS, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """One row for each choice of ``fields``: how its device counts follow the head counts.

    ``n_buckets`` is the number of periods with a finite mean head count, ``avg_devices`` the mean number
    of different keys in them, ``corr`` its correlation with the head count (NULL where undefined).
    ``chosen`` marks the highest ``corr`` to 6 decimals; of equals, the one with fewer fields, then the
    smaller text. Repeated rows change no device count; without rows every choice has 0 periods.

    Rows are stored once with shortened fields, then each period's rows meet in one task, which counts
    their keys under every choice. Only in periods with more than ``ROWS_TOGETHER`` rows each row is
    dealt out once for every choice, so that many tasks share the work.
    """
    spark = clean.sparkSession
    checkpoint_root(spark)
    ship_python_code()
    path = work_path(spark, "fingerprint_choice")
    short = with_short_fields(clean, fields)
    short.select(bucket_start("datetime", interval).alias("bucket"), "occupancy", *fields).write.parquet(path)
    rows = spark.read.parquet(path)
    periods = rows.groupBy("bucket").agg(F.avg("occupancy").alias("people"), F.count("*").alias("n"))
    periods = periods.where(F.abs("people") < float("inf")).checkpoint()

    def of_periods(chosen: Column) -> DataFrame:
        return rows.drop("occupancy").join(maybe_broadcast(periods.where(chosen).select("bucket")), "bucket")

    devices = _counted_together(of_periods(F.col("n") <= ROWS_TOGETHER), fields).unionByName(
        _counted_apart(of_periods(F.col("n") > ROWS_TOGETHER), fields)
    )
    measured = devices.join(maybe_broadcast(periods), "bucket").groupBy("choice").agg(
        F.count("*").alias("n_buckets"), F.avg("devices").alias("avg_devices"), correlation("devices", "people").alias("corr")
    )

    choices = spark.createDataFrame(field_choices(fields), "choice int, fields string, n_fields int")
    table = choices.join(measured, "choice", "left").fillna(0, ["n_buckets"])
    # One row for each choice of fields, so the ranking in a single task stays small.
    best_first = Window.orderBy(F.round("corr", 6).desc_nulls_last(), "n_fields", "fields")
    chosen = (F.row_number().over(best_first) == 1) & F.col("corr").isNotNull()
    return table.select("fields", "n_fields", "n_buckets", "avg_devices", "corr", chosen.alias("chosen"))
