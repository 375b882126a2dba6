"""Cleaning of raw probe rows.

``clean_probes`` runs five steps in a fixed order, because the order changes results:

1. parse the capture time and drop rows without a readable one;
2. keep the first row of every (src, time) key in input order (file, then line);
3. keep signal strengths within [-90, 0] dBm;
4. add ``rssi_norm``, the z-score of rssi over all rows left after step 3;
5. drop frames whose sender is on the exclusion list (exact match, NULL kept).

A key whose first row is out of range therefore vanishes even when a later duplicate
would have been valid, and the z-score statistics include the excluded senders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions import fingerprint_of, parse_capture_time
from probelens.functions.hex_text import with_packed_hex
from probelens.operators.copies import count_copies, number_copies
from probelens.session import maybe_broadcast

RSSI_MIN = -90.0
RSSI_MAX = 0.0
DEDUP_KEYS = ("src", "datetime")
INPUT_ORDER = ("capture_file", "line_no")
TIME_ORDER = ("datetime", *INPUT_ORDER)


def parse_timestamps(frames: DataFrame, column: str = "datetime") -> DataFrame:
    """Replace the capture-time text in ``column`` by its ``timestamp_ntz`` (NULL if unreadable)."""
    return frames.withColumn(column, parse_capture_time(F.col(column)))


def drop_null_timestamp(frames: DataFrame, column: str = "datetime") -> DataFrame:
    """Rows whose capture time parses, with the time as a timestamp."""
    parsed = parse_timestamps(frames, column)
    return parsed.where(F.col(column).isNotNull())


def first_in_order(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: Sequence[str | Column] = INPUT_ORDER,
) -> DataFrame:
    """One row per ``keys`` (NULLs equal), the first by ``order``.

    Planned as a hash shuffle on the keys with a per-key row_number limit that Spark
    also applies before the shuffle, so each partition ships at most one row per key.
    """
    return with_packed_hex(df, lambda rows: _first_rows(rows, keys, order))


def _first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_keep_first(timed: DataFrame) -> DataFrame:
    """One row per (src, datetime), the first by capture_file then line_no."""
    return first_in_order(timed, DEDUP_KEYS, INPUT_ORDER)


def first_new_rows(timed: DataFrame, earlier: DataFrame, order: Sequence[str | Column] = INPUT_ORDER) -> DataFrame:
    """The first row by ``order`` of every (src, datetime) key that is not in ``earlier`` (NULL senders equal).

    Both steps use the same key without NULLs, so whole rows are moved once for them.
    """
    key = ["_sender", "datetime"]
    sender = F.coalesce(F.concat(F.lit("="), F.col("src")), F.lit("")).alias("_sender")

    def steps(rows: DataFrame) -> DataFrame:
        first = _first_rows(rows.select("*", sender), key, order)
        return first.join(earlier.select(sender, "datetime"), key, "left_anti").select(*rows.columns)

    return with_packed_hex(timed, steps)


def rssi_in_range(lo: float = RSSI_MIN, hi: float = RSSI_MAX) -> Column:
    """True for a non-NULL, non-NaN rssi within [lo, hi]."""
    r = F.col("rssi")
    return r.isNotNull() & ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi))


def filter_rssi_range(df: DataFrame, lo: float = RSSI_MIN, hi: float = RSSI_MAX) -> DataFrame:
    """Rows with ``lo <= rssi <= hi``; NULL and NaN rssi are dropped."""
    return df.where(rssi_in_range(lo, hi))


def rssi_zscore(df: DataFrame) -> DataFrame:
    """Add ``rssi_norm = (rssi - mean) / sample std`` over all rows of ``df``.

    Mean and deviation come from one scalar subquery, so Catalyst computes them once
    and drops them when ``rssi_norm`` is not used; a zero or undefined deviation gives
    NULL.
    """
    stats = df.agg(F.array(F.avg("rssi"), F.stddev_samp("rssi"))).scalar()
    return df.withColumn("rssi_norm", F.try_divide(F.col("rssi") - stats[0], stats[1]))


def exclude_macs(df: DataFrame, excluded: DataFrame, mac_column: str = "mac") -> DataFrame:
    """Rows whose src is not exactly one of ``excluded[mac_column]``; NULL src is kept.

    A left anti join keeps NULL senders (NULL never matches). The list is broadcast
    after its row count is checked; a longer list is joined by shuffle.
    """
    macs = excluded.select(F.col(mac_column).alias("_mac")).where(F.col("_mac").isNotNull()).distinct()
    return df.join(maybe_broadcast(macs), df["src"] == macs["_mac"], "left_anti")


def exclusion_list(excluded: DataFrame, mac_column: str = "mac", max_rows: int = 100_000) -> list[str] | None:
    """The exclusion list as Python strings when it has at most ``max_rows`` entries, else None.

    Jobs that clean many small batches fetch the list once and filter each batch with an
    in-set test instead of joining every batch with the table.
    """
    macs = excluded.select(mac_column).where(F.col(mac_column).isNotNull()).distinct()
    rows = macs.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else [r[0] for r in rows]


def exclude_listed(df: DataFrame, excluded: DataFrame | list[str]) -> DataFrame:
    """:func:`exclude_macs` for a list of addresses (or a table, which is joined)."""
    if isinstance(excluded, DataFrame):
        return exclude_macs(df, excluded)
    return df.where(F.col("src").isNull() | ~F.col("src").isin(excluded)) if excluded else df


def clean_probes(
    frames: DataFrame,
    excluded: DataFrame,
    rssi_min: float = RSSI_MIN,
    rssi_max: float = RSSI_MAX,
    ordered: bool = False,
    by_time: bool = False,
) -> DataFrame:
    """The five cleaning steps in order; ``ordered=True`` also sorts by datetime.

    Repeated keys are dropped before rows are moved, as far as they lie together. With
    ``by_time=True`` rows are dealt out by ranges of time instead. Rows of one key lie together
    then too, and sorting the result by time does not move whole rows a second time.
    """

    def steps(rows: DataFrame) -> DataFrame:
        timed = drop_null_timestamp(rows)
        unique = _first_rows(timed.repartitionByRange("datetime") if by_time else timed, DEDUP_KEYS, INPUT_ORDER)
        in_range = filter_rssi_range(unique, rssi_min, rssi_max)
        kept = exclude_macs(rssi_zscore(in_range), excluded)
        return kept.orderBy(*TIME_ORDER) if ordered else kept

    return with_packed_hex(frames, steps)


def sort_by_time(df: DataFrame) -> DataFrame:
    """Ascending capture time; ties ordered by file and line for a repeatable order."""
    return with_packed_hex(df, lambda rows: rows.orderBy(*TIME_ORDER))


def add_fingerprint(df: DataFrame) -> DataFrame:
    """Append the device ``fingerprint`` computed from the row's frame fields."""
    return df.withColumn("fingerprint", fingerprint_of(df))


def fingerprinted_clean_probes(frames: DataFrame, excluded: DataFrame) -> DataFrame:
    """Cleaned rows with their fingerprint, unordered: the input of the bucket tables.

    The fingerprint depends only on its own row, so it is computed before the dedup
    shuffle; when a consumer needs only the fingerprint, the seven (possibly long) frame
    fields are pruned before the exchange instead of being shuffled.
    """
    clean = clean_probes(add_fingerprint(frames), excluded)
    return clean.select(*[c for c in clean.columns if c != "fingerprint"], "fingerprint")


# Reasons a raw row is set aside, in the order of the cleaning steps.
REJECT_REASONS = ("bad_time", "duplicate", "rssi_out_of_range", "excluded")


def label_rejections(
    frames: DataFrame,
    excluded: DataFrame,
    rssi_min: float = RSSI_MIN,
    rssi_max: float = RSSI_MAX,
) -> DataFrame:
    """Every raw row plus ``reason``: the first cleaning step that drops it, NULL if kept.

    The first line of every (src, time) key, and how often it occurs, comes from map-side-combined
    counts and is joined back, so whole rows are moved once; rows with unreadable times are never
    keyed at all. Only where a key's first line occurs several times (a file loaded twice) are its
    copies counted: one goes on through the remaining steps, the others are duplicates.
    """
    return with_packed_hex(frames, lambda rows: _label_rejections(rows, excluded, rssi_min, rssi_max))


def _label_rejections(frames: DataFrame, excluded: DataFrame, rssi_min: float, rssi_max: float) -> DataFrame:
    parsed = frames.withColumn("_ts", parse_capture_time(F.col("datetime")))
    bad = parsed.where(F.col("_ts").isNull()).drop("_ts").withColumn("reason", F.lit("bad_time"))
    timed = parsed.where(F.col("_ts").isNotNull())
    lines = timed.groupBy("src", "_ts", "capture_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    first = lines.groupBy(F.col("src").alias("_fsrc"), F.col("_ts").alias("_fts")).agg(
        F.min(F.struct("capture_file", "line_no", "n")).alias("_first")
    )
    joined = timed.join(first, timed["src"].eqNullSafe(first["_fsrc"]) & (timed["_ts"] == first["_fts"]))
    is_first = (F.col("capture_file") == F.col("_first.capture_file")) & (F.col("line_no") == F.col("_first.line_no"))
    is_copied = is_first & (F.col("_first.n") > 1)
    single = joined.where(~is_copied).select(*frames.columns, (~is_first).alias("_later"))
    counted = count_copies(joined.where(is_copied).select(*frames.columns))
    copies = number_copies(counted).withColumn("_later", F.col("copy_no") > 1).drop("copy_no")
    macs = excluded.select(F.col("mac").alias("_mac")).where(F.col("_mac").isNotNull()).distinct()
    rows = single.unionByName(copies)
    flagged = rows.join(maybe_broadcast(macs), rows["src"] == macs["_mac"], "left")
    reason = F.when(F.col("_later"), F.lit("duplicate")).when(
        ~rssi_in_range(rssi_min, rssi_max), F.lit("rssi_out_of_range")
    ).when(F.col("_mac").isNotNull(), F.lit("excluded"))
    return flagged.withColumn("reason", reason).drop("_mac", "_later").unionByName(bad)


def quarantine_rejected_probes(frames: DataFrame, excluded: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the reason they are dropped."""
    return label_rejections(frames, excluded).where(F.col("reason").isNotNull())


def cleaning_funnel(
    frames: DataFrame, excluded: DataFrame, rssi_min: float = RSSI_MIN, rssi_max: float = RSSI_MAX
) -> DataFrame:
    """Rows left after each cleaning step.

    Only counts are needed, so each (src, time) key is reduced to its first row's
    signal strength and sender by a map-side-combined minimum; rows themselves are
    never ranked or joined.
    """
    ts = parse_capture_time(F.col("datetime"))
    totals = frames.agg(F.count(F.lit(1)).alias("raw"), F.count(ts).alias("valid_time"))
    timed = frames.select("src", ts.alias("_ts"), "capture_file", "line_no", "rssi").where(F.col("_ts").isNotNull())
    keys = timed.groupBy("src", "_ts").agg(F.min(F.struct("capture_file", "line_no", "rssi")).alias("_f"))
    firsts = keys.select("src", F.col("_f.rssi").alias("rssi"))
    in_range = firsts.where(rssi_in_range(rssi_min, rssi_max))
    kept = exclude_macs(in_range, excluded)
    stages = [
        ("raw", totals.select(F.col("raw"))),
        ("valid_time", totals.select(F.col("valid_time"))),
        ("deduplicated", firsts.agg(F.count(F.lit(1)))),
        ("rssi_in_range", in_range.agg(F.count(F.lit(1)))),
        ("not_excluded", kept.agg(F.count(F.lit(1)))),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("stage"), F.lit(i + 1).alias("stage_order"), q.scalar().cast("bigint").alias("n_rows"))
            for i, (n, q) in enumerate(stages)
        ]
    )
    return frames.sparkSession.range(1).select(F.inline(rows))
