"""Every query with a SQL statement of its result returns exactly what the SQL states, at sf0.001."""

import pytest

from probelens.models import features_sql
from probelens.operators import buckets_sql, cleaning_sql, reports_sql
from probelens.plans import jobs, tables_sql
from tests.oracle import assert_matches, duckdb_over

CASES = {
    "parse_timestamp": (jobs.parse_timestamp, cleaning_sql.PARSE_TIMESTAMP_SQL),
    "drop_null_timestamp": (jobs.drop_null_timestamp, cleaning_sql.DROP_NULL_TIMESTAMP_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, cleaning_sql.DEDUP_KEEP_FIRST_SQL),
    "filter_rssi_range": (jobs.filter_rssi_range, cleaning_sql.FILTER_RSSI_RANGE_SQL),
    "rssi_zscore": (jobs.rssi_zscore, cleaning_sql.RSSI_ZSCORE_SQL),
    "exclude_macs": (jobs.exclude_macs, cleaning_sql.EXCLUDE_MACS_SQL),
    "clean_probes": (jobs.clean_probes, cleaning_sql.CLEAN_PROBES_SQL),
    "cleaning_funnel": (jobs.cleaning_funnel, cleaning_sql.CLEANING_FUNNEL_SQL),
    "fingerprint_key": (jobs.fingerprint_key_table, cleaning_sql.FINGERPRINT_KEY_QUERY_SQL),
    "fingerprint_hash": (jobs.fingerprint_hash_table, cleaning_sql.FINGERPRINT_HASH_SQL),
    "add_fingerprint": (jobs.add_fingerprint, cleaning_sql.ADD_FINGERPRINT_SQL),
    "load_summary": (jobs.load_summary, cleaning_sql.LOAD_SUMMARY_SQL),
    "occupancy_features": (jobs.occupancy_features, buckets_sql.OCCUPANCY_FEATURES_SQL),
    "occupancy_features_5min": (jobs.occupancy_features_5min, buckets_sql.OCCUPANCY_FEATURES_5MIN_SQL),
    "occupancy_features_hourly": (jobs.occupancy_features_hourly, buckets_sql.OCCUPANCY_FEATURES_HOURLY_SQL),
    "head_sample": (jobs.head_sample, buckets_sql.HEAD_SAMPLE_SQL),
    "time_bucket": (jobs.time_bucket, buckets_sql.TIME_BUCKET_SQL),
    "bucket_unique_devices": (jobs.bucket_unique_devices, buckets_sql.BUCKET_UNIQUE_DEVICES_SQL),
    "bucket_total_requests": (jobs.bucket_total_requests, buckets_sql.BUCKET_TOTAL_REQUESTS_SQL),
    "bucket_avg_rssi": (jobs.bucket_avg_rssi, buckets_sql.BUCKET_AVG_RSSI_SQL),
    "bucket_std_rssi": (jobs.bucket_std_rssi, buckets_sql.BUCKET_STD_RSSI_SQL),
    "bucket_avg_occupancy": (jobs.bucket_avg_occupancy, buckets_sql.BUCKET_AVG_OCCUPANCY_SQL),
    "drop_unlabelled_buckets": (jobs.drop_unlabelled_buckets, buckets_sql.DROP_UNLABELLED_BUCKETS_SQL),
    "hourly_device_activity": (jobs.hourly_device_activity, buckets_sql.HOURLY_DEVICE_ACTIVITY_SQL),
    "sliding_unique_devices": (jobs.sliding_unique_devices, buckets_sql.SLIDING_UNIQUE_DEVICES_SQL),
    "randomized_share_by_bucket": (jobs.randomized_share_by_bucket, buckets_sql.RANDOMIZED_SHARE_BY_BUCKET_SQL),
    "vendor_activity_hourly": (jobs.vendor_activity_hourly, buckets_sql.VENDOR_ACTIVITY_HOURLY_SQL),
    "channel_activity_hourly": (jobs.channel_activity_hourly, buckets_sql.CHANNEL_ACTIVITY_HOURLY_SQL),
    "label_coverage_daily": (jobs.label_coverage_daily, buckets_sql.LABEL_COVERAGE_DAILY_SQL),
    "occupancy_device_correlation": (jobs.occupancy_device_correlation, buckets_sql.OCCUPANCY_DEVICE_CORRELATION_SQL),
    "daily_unique_devices": (jobs.daily_unique_devices, buckets_sql.DAILY_UNIQUE_DEVICES_SQL),
    "occupancy_features_by_sensor": (jobs.occupancy_features_by_sensor, buckets_sql.OCCUPANCY_FEATURES_BY_SENSOR_SQL),
    "hourly_occupancy_profile": (jobs.hourly_occupancy_profile, buckets_sql.HOURLY_OCCUPANCY_PROFILE_SQL),
    "rssi_histogram": (jobs.rssi_histogram, reports_sql.RSSI_HISTOGRAM_SQL),
    "rssi_kde": (jobs.rssi_kde, reports_sql.RSSI_KDE_SQL),
    "fingerprints_per_mac": (jobs.fingerprints_per_mac, reports_sql.FINGERPRINTS_PER_MAC_SQL),
    "macs_per_fingerprint": (jobs.macs_per_fingerprint, reports_sql.MACS_PER_FINGERPRINT_SQL),
    "device_sessions": (jobs.device_sessions, reports_sql.DEVICE_SESSIONS_SQL),
    "daily_dwell_summary": (jobs.daily_dwell_summary, reports_sql.DAILY_DWELL_SUMMARY_SQL),
    "top_devices": (jobs.top_devices, reports_sql.TOP_DEVICES_SQL),
    "choose_fingerprint_fields": (jobs.choose_fingerprint_fields, reports_sql.CHOOSE_FINGERPRINT_FIELDS_SQL),
    "suggest_exclusions": (jobs.suggest_exclusions, reports_sql.SUGGEST_EXCLUSIONS_SQL),
    "probe_quality_profile": (jobs.probe_quality_profile, reports_sql.PROBE_QUALITY_PROFILE_SQL),
    "capture_file_summary": (jobs.capture_file_summary, reports_sql.CAPTURE_FILE_SUMMARY_SQL),
    "duplicate_keys_report": (jobs.duplicate_keys_report, reports_sql.DUPLICATE_KEYS_REPORT_SQL),
    "excluded_mac_traffic": (jobs.excluded_mac_traffic, reports_sql.EXCLUDED_MAC_TRAFFIC_SQL),
    "validate_capture_headers": (jobs.validate_capture_headers, reports_sql.VALIDATE_CAPTURE_HEADERS_SQL),
    "late_arrival_report": (jobs.late_arrival_report, reports_sql.LATE_ARRIVAL_REPORT_SQL),
    "sensor_outages": (jobs.sensor_outages, reports_sql.SENSOR_OUTAGES_SQL),
    "select_features": (jobs.select_features, features_sql.SELECT_FEATURES_SQL),
    "fill_missing_zero": (jobs.fill_missing_zero, features_sql.FILL_MISSING_ZERO_SQL),
    "standardize_features": (jobs.standardize_features, features_sql.STANDARDIZE_FEATURES_SQL),
    "train_test_split": (jobs.train_test_split, features_sql.TRAIN_TEST_SPLIT_SQL),
    "probe_etl": (jobs.probe_etl, tables_sql.PROBE_ETL_SQL),
    "sink_csv": (jobs.sink_csv, tables_sql.SINK_CSV_SQL),
    "quarantine_rejected_probes": (jobs.quarantine_rejected_probes, tables_sql.QUARANTINE_REJECTED_PROBES_SQL),
    "write_daily_partitions": (jobs.write_daily_partitions, tables_sql.WRITE_DAILY_PARTITIONS_SQL),
    "merge_cleaned_probes": (jobs.merge_cleaned_probes, tables_sql.MERGE_CLEANED_PROBES_SQL),
    "upsert_device_registry": (jobs.upsert_device_registry, tables_sql.UPSERT_DEVICE_REGISTRY_SQL),
}


@pytest.fixture(scope="module")
def con(sf0001):
    return duckdb_over(sf0001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_stated_sql(spark, sf0001, con, name):
    query, sql = CASES[name]
    assert_matches(query(spark, sf0001), con, sql)
