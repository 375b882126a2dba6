"""Time-bucketed tables over cleaned, fingerprinted probe rows.

Buckets are tumbling ``[start, start + interval)`` windows labelled by their start.
Every table here is a single hash aggregation (partial aggregation on the map side,
then one shuffle on the bucket); distinct counts add one shuffle on
(bucket, fingerprint), which spreads a busy bucket over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions import bucket_start, hour_start, strip_whitespace
from probelens.functions.timestamps import epoch_micros, from_epoch_micros
from probelens.session import maybe_broadcast

DEFAULT_INTERVAL = "10 minutes"


def with_bucket(df: DataFrame, interval: str = DEFAULT_INTERVAL, name: str = "bucket") -> DataFrame:
    return df.withColumn(name, bucket_start(F.col("datetime"), interval))


def time_bucket(clean: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Rows per non-empty bucket: ``datetime`` (bucket start), ``n_rows``."""
    return (
        clean.groupBy(bucket_start(F.col("datetime"), interval).alias("datetime"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def bucket_aggregates() -> dict[str, Column]:
    """The five per-bucket features, by output name."""
    return {
        "unique_devices": F.count_distinct("fingerprint"),
        "total_requests": F.count("fingerprint"),
        "avg_rssi": F.avg("rssi"),
        "std_rssi": F.stddev_samp("rssi"),
        "occupancy": F.avg("occupancy"),
    }


def bucket_table(fingerprinted: DataFrame, features: list[str], interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Selected per-bucket features over every non-empty bucket, labelled or not."""
    aggs = bucket_aggregates()
    return fingerprinted.groupBy(bucket_start(F.col("datetime"), interval).alias("datetime")).agg(
        *[aggs[f].alias(f) for f in features]
    )


FEATURE_COLUMNS = ["unique_devices", "total_requests", "avg_rssi", "std_rssi", "occupancy"]


def occupancy_features(fingerprinted: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """The feature table: one row per bucket with a defined mean occupancy."""
    return drop_unlabelled(bucket_table(fingerprinted, FEATURE_COLUMNS, interval))


def drop_unlabelled(buckets: DataFrame) -> DataFrame:
    """Buckets whose mean occupancy is defined (some row carried a head count)."""
    return buckets.where(F.col("occupancy").isNotNull())


def occupancy_features_by_sensor(
    fingerprinted: DataFrame, files: DataFrame, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """The feature table per sensor: rows are tied to their sensor through capture_files."""
    sensors = files.select("capture_file", "sensor")
    tagged = fingerprinted.join(maybe_broadcast(sensors), "capture_file", "left")
    aggs = bucket_aggregates()
    table = tagged.groupBy("sensor", bucket_start(F.col("datetime"), interval).alias("datetime")).agg(
        *[aggs[f].alias(f) for f in FEATURE_COLUMNS]
    )
    return drop_unlabelled(table)


def hour_grid(bounds: DataFrame, lo: str = "lo", hi: str = "hi", chunk_hours: int = 4096) -> DataFrame:
    """Every hour from ``lo`` to ``hi`` (inclusive), one row each, generated in parallel.

    ``bounds`` has one row per series (any extra columns are carried along). The span is
    cut into chunks first and each chunk is expanded by its own task, so a series
    spanning decades (unset sensor clocks) never builds one huge array.
    """
    step = 3_600_000_000
    chunk = chunk_hours * step
    lo_us, hi_us = epoch_micros(F.col(lo)), epoch_micros(F.col(hi))
    chunks = bounds.withColumn("_lo_us", lo_us).withColumn("_hi_us", hi_us).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_hi_us") - F.col("_lo_us")) / chunk)))
    )
    spread = chunks.repartition(F.col("_chunk"))
    first = F.col("_lo_us") + F.col("_chunk") * chunk
    last = F.least(first + (chunk - step), F.col("_hi_us"))
    hours = spread.withColumn("_h", F.explode(F.sequence(first, last, F.lit(step).cast("bigint"))))
    return hours.withColumn("hour", from_epoch_micros(F.col("_h"))).drop("_lo_us", "_hi_us", "_chunk", "_h")


def hourly_device_activity(fingerprinted: DataFrame) -> DataFrame:
    """Distinct fingerprints per hour, from the first to the last hour, 0 for empty hours.

    The full hour grid is unioned with the hourly counts and summed, so gap filling is
    one more aggregation rather than a join.
    """
    hourly = fingerprinted.groupBy(hour_start(F.col("datetime")).alias("datetime")).agg(
        F.count_distinct("fingerprint").alias("unique_devices")
    )
    bounds = fingerprinted.agg(
        hour_start(F.min("datetime")).alias("lo"), hour_start(F.max("datetime")).alias("hi")
    ).where(F.col("lo").isNotNull())
    grid = hour_grid(bounds).select(F.col("hour").alias("datetime"), F.lit(0).cast("bigint").alias("unique_devices"))
    return grid.unionByName(hourly).groupBy("datetime").agg(F.sum("unique_devices").cast("bigint").alias("unique_devices"))


def sliding_unique_devices(
    fingerprinted: DataFrame, length: str = "30 minutes", slide: str = "10 minutes"
) -> DataFrame:
    """Distinct fingerprints and rows per sliding window; each row falls in length/slide windows."""
    w = F.window(F.col("datetime"), length, slide)
    return fingerprinted.groupBy(w.alias("w")).agg(
        F.count_distinct("fingerprint").alias("unique_devices"), F.count(F.lit(1)).alias("total_requests")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "unique_devices",
        "total_requests",
    )


def randomized_share_by_bucket(clean: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Per bucket: rows, rows with a known randomised flag, randomised rows and their share."""
    out = clean.groupBy(bucket_start(F.col("datetime"), interval).alias("datetime")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("randomized").alias("n_known"),
        F.count(F.when(F.col("randomized") == 1, 1)).alias("n_randomized"),
    )
    return out.withColumn("share", F.try_divide(F.col("n_randomized").cast("double"), F.col("n_known")))


def vendor_activity_hourly(fingerprinted: DataFrame) -> DataFrame:
    """Rows and distinct fingerprints per hour and vendor (vendor names stripped of padding)."""
    return fingerprinted.groupBy(
        hour_start(F.col("datetime")).alias("datetime"), strip_whitespace(F.col("src_vendor")).alias("vendor")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fingerprint").alias("n_fingerprints"))


def channel_activity_hourly(clean: DataFrame) -> DataFrame:
    """Rows and mean rssi per hour and channel frequency (NULL channel is its own group)."""
    return clean.groupBy(hour_start(F.col("datetime")).alias("datetime"), "ch_freq").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rssi").alias("avg_rssi")
    )


def label_coverage_daily(clean: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Per day: non-empty buckets, those carrying a head count, and the labelled share."""
    per_bucket = clean.groupBy(bucket_start(F.col("datetime"), interval).alias("bucket")).agg(
        F.count("occupancy").alias("_labelled_rows")
    )
    daily = per_bucket.groupBy(F.to_date("bucket").alias("day")).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count(F.when(F.col("_labelled_rows") > 0, 1)).alias("n_labelled"),
    )
    return daily.withColumn("share", F.col("n_labelled") / F.col("n_buckets"))


def correlation(x: str, y: str) -> Column:
    """Pearson correlation within each group; NULL below two rows or if ``x`` or ``y`` never varies."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Spark's own corr() fails on values that never vary.
    a, b = F.col(x).cast("double"), F.col(y)
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varies & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def occupancy_device_correlation(features: DataFrame) -> DataFrame:
    """Per day of the feature table: labelled buckets and the correlation of unique_devices with occupancy."""
    return features.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_buckets"), correlation("unique_devices", "occupancy").alias("corr")
    )


def daily_unique_devices(fingerprinted: DataFrame) -> DataFrame:
    """Per day: rows, exact distinct fingerprints and exact distinct non-NULL senders."""
    return fingerprinted.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fingerprint").alias("n_fingerprints"),
        F.count_distinct("src").alias("n_srcs"),
    )


def hourly_occupancy_profile(features: DataFrame) -> DataFrame:
    """The typical day: per hour of day, labelled buckets, mean distinct devices and mean
    head count over the feature table, and devices per person where people were present."""
    hour = F.hour("datetime").alias("hour_of_day")
    return features.groupBy(hour).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg("unique_devices").alias("mean_unique_devices"),
        F.avg("occupancy").alias("mean_occupancy"),
        F.try_divide(F.sum(F.when(F.col("occupancy") > 0, F.col("unique_devices"))),
                     F.sum(F.when(F.col("occupancy") > 0, F.col("occupancy")))).alias("devices_per_person"),
    )
