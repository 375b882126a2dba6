import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from probelens.operators import buckets, cleaning
from probelens.sources.capture_csv import read_capture_dir

# Made-up capture lines covering each cleaning rule; the exclusion list is ['X'].
EDGE_CSV = """idx;datetime;src;rssi;seq_num;occupancy
1;2024-01-01 10:00:00;A;-50;1;2
2;2024-01-01 10:00:00;A;-60;2;2
3;2024-01-01 10:01:00;B;-95;3;2
4;2024-01-01 10:01:00;B;-40;4;2
5;junk;C;-50;5;2
6;2024-01-01 10:02:00;;-90;1;4
7;2024-01-01 10:02:00;;-70;7;4
8;2024-01-01 10:03:00;X;-20;8;4
9;2024-01-01 10:10:00;C;0;9;6
10;2024-01-01 10:11:00;D;;10;6
11;2024-01-01 12:00:00;D;-40;11;
"""


@pytest.fixture()
def edge(spark, scratch):
    with open(os.path.join(scratch, "edge.csv"), "w") as f:
        f.write(EDGE_CSV)
    frames = read_capture_dir(spark, scratch).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    excluded = spark.createDataFrame([("X", "made-up entry")], "mac string, note string")
    return frames, excluded


def test_clean_probes_edge_rows(edge):
    frames, excluded = edge
    clean = cleaning.clean_probes(frames, excluded, ordered=True)
    got = [(r.idx, round(r.rssi_norm, 6)) for r in clean.collect()]
    assert got == [(1, -0.294884), (6, -1.47442), (9, 1.179536), (11, 0.0)]


def test_feature_table_edge(edge):
    frames, excluded = edge
    fp = cleaning.fingerprinted_clean_probes(frames, excluded)
    rows = buckets.occupancy_features(fp).orderBy("datetime").collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2024, 1, 1, 10, 0), 1, 2, -70.0, pytest.approx(28.284271, abs=1e-6), 3.0),
        (dt.datetime(2024, 1, 1, 10, 10), 1, 1, 0.0, None, 6.0),
    ]


def test_hourly_activity_fills_gaps(edge):
    frames, excluded = edge
    fp = cleaning.fingerprinted_clean_probes(frames, excluded)
    rows = buckets.hourly_device_activity(fp).orderBy("datetime").collect()
    assert [(r.datetime.hour, r.unique_devices) for r in rows] == [(10, 2), (11, 0), (12, 1)]


def test_funnel_and_quarantine_account_for_every_row(edge):
    frames, excluded = edge
    funnel = {r.stage: r.n_rows for r in cleaning.cleaning_funnel(frames, excluded).collect()}
    assert funnel == {"raw": 11, "valid_time": 10, "deduplicated": 7, "rssi_in_range": 5, "not_excluded": 4}
    reasons = {r.idx: r.reason for r in cleaning.quarantine_rejected_probes(frames, excluded).collect()}
    assert reasons == {2: "duplicate", 3: "rssi_out_of_range", 4: "duplicate", 5: "bad_time",
                       7: "duplicate", 8: "excluded", 10: "rssi_out_of_range"}


def test_constant_rssi_gives_null_norm(spark):
    df = spark.createDataFrame([(-50.0,), (-50.0,)], "rssi double")
    assert [r.rssi_norm for r in cleaning.rssi_zscore(df).collect()] == [None, None]


def test_null_sender_kept_by_exclusion(spark):
    df = spark.createDataFrame([(None,), ("X",), ("x",)], "src string")
    excluded = spark.createDataFrame([("X",)], "mac string")
    assert sorted(r.src or "" for r in cleaning.exclude_macs(df, excluded).collect()) == ["", "x"]


def test_dedup_is_idempotent_and_partition_independent(spark, sf0001):
    from probelens.sources.tables import read_probe_frames

    frames = read_probe_frames(spark, sf0001)
    timed = cleaning.drop_null_timestamp(frames)
    once = cleaning.dedup_keep_first(timed)
    twice = cleaning.dedup_keep_first(once)
    spread = cleaning.dedup_keep_first(timed.repartition(13))
    key = ["capture_file", "line_no"]
    a = sorted(tuple(r) for r in once.select(*key).collect())
    assert a == sorted(tuple(r) for r in twice.select(*key).collect())
    assert a == sorted(tuple(r) for r in spread.select(*key).collect())
    assert once.count() == once.select("src", "datetime").distinct().count()


def test_feature_table_independent_of_partitioning(spark, sf0001):
    from probelens.sources.tables import read_excluded_macs, read_probe_frames

    frames, macs = read_probe_frames(spark, sf0001), read_excluded_macs(spark, sf0001)

    def table(f):
        rows = buckets.occupancy_features(cleaning.fingerprinted_clean_probes(f, macs)).collect()
        return sorted((r.datetime, r.unique_devices, r.total_requests, round(r.avg_rssi, 9)) for r in rows)

    base = table(frames)
    assert base == table(frames.repartition(13)) == table(frames.repartition(3, "src"))
    assert all(1 <= u <= n for _, u, n, _ in base)
