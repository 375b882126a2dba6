"""The cleaning and bucket queries on tables with extra NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.oracle import assert_matches, duckdb_over
from tests.test_query_sql import CASES

ODD_CASES = ["clean_probes", "dedup_keep_first", "occupancy_features", "cleaning_funnel", "quarantine_rejected_probes",
             "hourly_device_activity", "rssi_histogram", "device_sessions", "probe_quality_profile",
             "capture_file_summary", "duplicate_keys_report", "train_test_split", "merge_cleaned_probes",
             "choose_fingerprint_fields", "suggest_exclusions", "occupancy_device_correlation"]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_stated_sql(spark, odd, name):
    query, sql = CASES[name]
    assert_matches(query(spark, odd), duckdb_over(odd), sql)
