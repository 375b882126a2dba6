"""Plans of the main jobs: column pruning, no Python in the hot path, no single-task windows."""

import re

import pytest

from probelens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["occupancy_features", "clean_probes", "hourly_device_activity", "device_sessions", "top_devices",
     "daily_unique_devices", "occupancy_features_by_sensor", "cleaning_funnel", "sliding_unique_devices"],
)
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    unpartitioned = [line for line in plan.splitlines() if re.search(r"\bWindow \[.*\], \[\], \[", line)]
    assert not unpartitioned


def test_flagship_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.occupancy_features(spark, sf0001)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "probe_frames" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "received_at" not in columns and "n_devices" not in columns and "idx#" not in columns
    assert "*(" in plan


def test_exclusion_list_is_broadcast(spark, sf0001):
    plan = _plan(jobs.clean_probes(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf0001):
    df = jobs.clean_probes(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_visits_window_runs_over_bucket_summaries(spark, sf0001):
    df = jobs.device_sessions(spark, sf0001)
    df.collect()
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    aggregates_before = plan.split("Window [", 1)[1]
    assert "HashAggregate" in aggregates_before
