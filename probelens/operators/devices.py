"""Per-device reports over cleaned probe rows: identities, visits and the busiest senders.

A single always-on device can send a large share of all frames, so nothing here
partitions raw rows by sender alone. Visits are built from per (sender, 10-minute
bucket) summaries, whose count per sender is bounded by the time span, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions import bucket_start
from probelens.functions.timestamps import seconds_between
from probelens.session import checkpoint_root, maybe_broadcast

SESSION_GAP = "10 minutes"
SESSION_GAP_SECONDS = 600.0


def fingerprints_per_mac(fingerprinted: DataFrame) -> DataFrame:
    """Per non-NULL sender: rows and distinct fingerprints."""
    return fingerprinted.where(F.col("src").isNotNull()).groupBy("src").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fingerprint").alias("n_fingerprints")
    )


def macs_per_fingerprint(fingerprinted: DataFrame) -> DataFrame:
    """Per fingerprint: rows and distinct non-NULL senders."""
    return fingerprinted.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("src").alias("n_srcs")
    )


def device_sessions(clean: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Visits per sender: a new visit starts after more than ``gap`` of silence.

    Within one ``gap``-long bucket consecutive rows are less than ``gap`` apart, so a
    visit can only break between buckets. Rows are first summarised per
    (src, bucket) - a map-side-combined aggregate that absorbs hot senders - and the
    ordered window then runs over those summaries only.
    """
    per_bucket = clean.where(F.col("src").isNotNull()).groupBy(
        "src", bucket_start(F.col("datetime"), gap).alias("_b")
    ).agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"), F.count(F.lit(1)).alias("_n"))
    return sessions_from_spans(per_bucket, "_first", "_last", "_n", gap_seconds=_seconds(gap))


def _seconds(interval: str) -> float:
    amount, unit = interval.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(amount) * factor


def sessions_from_spans(
    spans: DataFrame, first: str, last: str, count: str, gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge per-sender time spans into visits separated by more than ``gap_seconds``."""
    w = Window.partitionBy("src").orderBy(first)
    prev_last = F.max(F.col(last)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn(
        "_new", F.when(prev_last.isNull() | (seconds_between(prev_last, F.col(first)) > gap_seconds), 1).otherwise(0)
    )
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("src", "_sid").agg(
        F.min(first).alias("session_start"),
        F.max(last).alias("session_end"),
        F.sum(count).cast("bigint").alias("n_requests"),
    ).drop("_sid")


def daily_dwell_summary(sessions: DataFrame) -> DataFrame:
    """Per start date of a visit: visits, distinct senders, mean and longest dwell in seconds."""
    dwell = seconds_between(F.col("session_start"), F.col("session_end"))
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("src").alias("n_srcs"),
        F.avg(dwell).alias("mean_seconds"),
        F.max(dwell).alias("max_seconds"),
    )


def top_devices(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest senders of each day, ties by sender code point order.

    Counts are aggregated per (day, src) first; the per-day rank limit is then applied
    by Spark both before and after the shuffle, so at most k rows per day and map task
    are exchanged.
    """
    counts = clean.where(F.col("src").isNotNull()).groupBy(F.to_date("datetime").alias("day"), "src").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    w = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("src").asc())
    ranked = counts.withColumn("day_rank", F.row_number().over(w)).where(F.col("day_rank") <= k)
    return ranked.select("day", "day_rank", "src", "n_requests")


def device_identity_components(fingerprinted: DataFrame) -> DataFrame:
    """Connected components of the sender-fingerprint graph, labelled by the smallest sender.

    A fingerprint stands for its smallest sender: the others are linked to that one, and it alone
    counts the fingerprint. So a fingerprint that only one sender used makes no link at all, which
    is nearly every one of a busy sender. Labels then spread over the links between senders: each
    round gives a sender the smallest label beside it and the label of its label, until none
    changes. Every round is checkpointed, so a lost executor costs at most one round.
    """
    checkpoint_root(fingerprinted.sparkSession)
    edges = fingerprinted.where(F.col("src").isNotNull()).select("src", "fingerprint").distinct().checkpoint()
    used = edges.groupBy("fingerprint").agg(F.min("src").alias("least"), F.count("*").alias("n")).checkpoint()
    counted = used.groupBy(F.col("least").alias("src")).agg(F.count("*").alias("n_own"))
    links = edges.join(maybe_broadcast(used.where("n > 1").drop("n")), "fingerprint").where("src != least")
    links = links.select("src", F.col("least").alias("beside")).distinct()
    links = links.union(links.select("beside", "src")).checkpoint()

    labels = edges.select("src", F.col("src").alias("label")).distinct().checkpoint()
    while True:
        near = links.join(labels.select(F.col("src").alias("beside"), "label"), "beside").groupBy("src").agg(F.min("label").alias("near"))
        spread = labels.join(near, "src", "left").select("src", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        further = spread.select(F.col("src").alias("label"), F.col("label").alias("further"))
        spread = spread.join(further, "label").select("src", F.col("further").alias("label"), "old").checkpoint()
        labels = spread.drop("old")
        if spread.where("label != old").isEmpty():
            break
    sizes = labels.join(counted, "src", "left").groupBy("label").agg(
        F.count("*").alias("n_srcs"), F.coalesce(F.sum("n_own"), F.lit(0)).alias("n_fingerprints")
    )
    return labels.join(sizes, "label").select("src", F.col("label").alias("component"), "n_srcs", "n_fingerprints")
