import os

from pyspark.sql import functions as F

from probelens.operators import cleaning
from probelens.plans import tables
from probelens.sources.tables import read_excluded_macs, read_probe_frames


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replay_changes_nothing(spark, sf0001, scratch):
    frames, macs = read_probe_frames(spark, sf0001), read_excluded_macs(spark, sf0001)
    table, keys = os.path.join(scratch, "t"), os.path.join(scratch, "k")
    first = _sorted(tables.merge_cleaned_probes(spark, frames, macs, table, keys))
    dated = frames.withColumn("_day", tables.capture_day())
    day = sorted(r[0] for r in dated.select("_day").distinct().collect())[1]
    tables.merge_capture_day(spark, dated.where(F.col("_day") == day).drop("_day"), day, table, keys, macs)
    assert _sorted(tables.merged_table(spark, table)) == first
    merged = tables.merged_table(spark, table)
    assert merged.count() == merged.select("src", "datetime").distinct().count()


def test_registry_replay_and_order_free(spark, sf0001, scratch):
    clean = cleaning.clean_probes(read_probe_frames(spark, sf0001), read_excluded_macs(spark, sf0001))
    a = _sorted(tables.upsert_device_registry(spark, clean, os.path.join(scratch, "a")))
    dated = clean.withColumn("_day", F.date_format(F.to_date("datetime"), "yyyy-MM-dd"))
    days = sorted(r[0] for r in dated.select("_day").distinct().collect())
    path = os.path.join(scratch, "b")
    for day in reversed(days + days[:2]):
        tables.merge_registry_day(dated.where(F.col("_day") == day), day, path)
    assert _sorted(tables.device_registry(spark, path)) == a


def test_daily_partitions_rerun_same(spark, sf0001, scratch):
    rows = cleaning.fingerprinted_clean_probes(read_probe_frames(spark, sf0001), read_excluded_macs(spark, sf0001))
    path = os.path.join(scratch, "daily")
    once = _sorted(tables.write_daily_partitions(rows, path))
    again = tables.write_daily_partitions(rows, path)
    assert _sorted(again) == once
    assert again.where(F.to_date("datetime") != F.col("capture_date")).count() == 0
