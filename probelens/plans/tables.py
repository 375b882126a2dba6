"""Incrementally maintained tables: daily partitions, the insert-only probe table and
the sender registry.

Each incremental step overwrites only its own partition folder (``merge_day=...``,
``day=...``), so a step that is rerun (after a failure, or as a replay) rewrites an
identical partition and leaves the table unchanged. The date-partitioned export uses
dynamic partition overwrite, replacing only the dates present in a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelens.operators import cleaning
from probelens.session import path_exists, work_path

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_daily_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` partitioned by ``capture_date`` (date of datetime), replacing only the
    dates present, and return the table read back."""
    dated = rows.withColumn("capture_date", F.to_date("datetime"))
    dated.write.mode("overwrite").options(**DYNAMIC).partitionBy("capture_date").parquet(path)
    return rows.sparkSession.read.parquet(path)


def capture_day(capture_file: str = "capture_file") -> F.Column:
    """The yyyymmdd capture day in a capture file name ``<sensor>_<yyyymmdd>_<slot>.csv``."""
    return F.regexp_extract(F.col(capture_file), r"_(\d{8})_", 1)


def by_day(dated: DataFrame) -> tuple[DataFrame, list[str]]:
    """``dated`` stored with one partition for each value of ``_day``, and these values in order.

    The rows are read once; each daily step then reads only the files of its own day.
    """
    spark = dated.sparkSession
    path = work_path(spark, "days")
    dated.write.partitionBy("_day").parquet(path)
    staged = spark.read.schema(dated.schema).parquet(path)
    return staged, sorted(r[0] for r in staged.select("_day").distinct().collect())


def merge_capture_day(
    spark: SparkSession,
    batch: DataFrame,
    day: str,
    table_path: str,
    keys_path: str,
    excluded: DataFrame | list[str],
) -> None:
    """Insert-only merge of one capture day's rows on (src, datetime).

    Within the batch the first row of a key by capture_file, line_no decides it; a key
    decided by an earlier day is ignored. Deciding rows are remembered (also those that
    are then rejected) in ``keys_path``, partitioned by merge day and key date, so the
    look-up reads only the key dates this batch touches. Accepted rows (rssi in range,
    sender not excluded) go to ``table_path``, partition ``merge_day=day``.
    """
    timed = cleaning.drop_null_timestamp(batch).withColumn("key_date", F.to_date("datetime"))
    stored = T.StructType([*timed.schema.fields, T.StructField("merge_day", T.IntegerType())])
    if path_exists(spark, keys_path):
        earlier = (
            spark.read.schema(stored).parquet(keys_path)
            .where(F.col("merge_day") < F.lit(int(day)))
            .join(timed.select("key_date").distinct(), "key_date", "left_semi")
        )
        new = cleaning.first_new_rows(timed, earlier)
    else:
        new = cleaning.dedup_keep_first(timed)
    day_keys = f"{keys_path}/merge_day={day}"
    new.write.mode("overwrite").partitionBy("key_date").parquet(day_keys)
    decided = spark.read.schema(timed.schema).parquet(day_keys).drop("key_date")
    accepted = cleaning.exclude_listed(cleaning.filter_rssi_range(decided), excluded)
    accepted.write.mode("overwrite").parquet(f"{table_path}/merge_day={day}")


def merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("merge_day")


def merge_cleaned_probes(
    spark: SparkSession, frames: DataFrame, excluded: DataFrame, table_path: str, keys_path: str
) -> DataFrame:
    """Merge every capture day of ``frames`` in ascending day order; return the table."""
    staged, days = by_day(frames.withColumn("_day", capture_day()))
    listed = cleaning.exclusion_list(excluded)
    macs = excluded if listed is None else listed
    for day in days:
        batch = staged.where(F.col("_day") == day).drop("_day")
        merge_capture_day(spark, batch, day, table_path, keys_path, macs)
    return merged_table(spark, table_path)


REGISTRY_COLUMNS = ["src", "first_seen", "last_seen", "n_requests", "n_days"]


def merge_registry_day(rows_of_day: DataFrame, day: str, daily_path: str) -> None:
    """Upsert one calendar day's per-sender summary as partition ``day`` of ``daily_path``."""
    summary = rows_of_day.where(F.col("src").isNotNull()).groupBy("src").agg(
        F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    summary.write.mode("overwrite").parquet(f"{daily_path}/day={day}")


def device_registry(spark: SparkSession, daily_path: str) -> DataFrame:
    """The registry from the merged days: min, max and sum are order-free, and each day
    is one partition, so merge order, grouping and replays do not change it."""
    daily = spark.read.parquet(daily_path)
    return daily.groupBy("src").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_requests").cast("bigint").alias("n_requests"),
        F.count_distinct("day").alias("n_days"),
    )


def upsert_device_registry(spark: SparkSession, clean: DataFrame, daily_path: str) -> DataFrame:
    """Merge the cleaned rows into the registry one calendar day at a time."""
    staged, days = by_day(clean.select("src", "datetime", F.date_format("datetime", "yyyy-MM-dd").alias("_day")))
    for day in days:
        merge_registry_day(staged.where(F.col("_day") == day), day, daily_path)
    return device_registry(spark, daily_path)
