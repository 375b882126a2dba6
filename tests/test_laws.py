"""Laws the report queries promise, checked on the smallest tables."""

import datetime as dt

from pyspark.sql import functions as F
from probelens.plans import jobs


def test_hourly_series_has_every_hour(spark, sf0001):
    hours = [r.datetime for r in jobs.hourly_device_activity(spark, sf0001).orderBy("datetime").collect()]
    assert all(b - a == dt.timedelta(hours=1) for a, b in zip(hours, hours[1:]))


def test_outage_runs_do_not_touch(spark, sf0001):
    runs = jobs.sensor_outages(spark, sf0001).orderBy("sensor", "gap_start").collect()
    for a, b in zip(runs, runs[1:]):
        if a.sensor == b.sensor:
            assert b.gap_start - a.gap_end > dt.timedelta(hours=1)
    assert all(r.n_hours == (r.gap_end - r.gap_start) // dt.timedelta(hours=1) + 1 for r in runs)


def test_report_totals_agree(spark, sf0001):
    n_clean = jobs.clean_probes(spark, sf0001).count()
    assert jobs.capture_file_summary(spark, sf0001).agg(F.sum("n_kept")).first()[0] == n_clean
    assert jobs.load_summary(spark, sf0001).first().n_rows == n_clean
    n_features = jobs.occupancy_features(spark, sf0001).count()
    assert jobs.label_coverage_daily(spark, sf0001).agg(F.sum("n_labelled")).first()[0] == n_features
    assert jobs.time_bucket(spark, sf0001).agg(F.sum("n_rows")).first()[0] == n_clean


def test_bounded_values(spark, sf0001):
    assert all(-1 <= r.corr <= 1 for r in jobs.occupancy_device_correlation(spark, sf0001).collect() if r.corr is not None)
    assert all(0 <= r.mean_seconds <= r.max_seconds for r in jobs.daily_dwell_summary(spark, sf0001).collect())
    assert all(1 <= r.n_fingerprints <= r.n_rows for r in jobs.fingerprints_per_mac(spark, sf0001).collect())
    assert all(r.n_srcs <= r.n_rows for r in jobs.macs_per_fingerprint(spark, sf0001).collect())
    per_day = jobs.top_devices(spark, sf0001).groupBy("day").agg(F.max("day_rank").alias("m")).collect()
    assert all(r.m <= 10 for r in per_day)
    assert all(r.n_any_case >= r.n_exact for r in jobs.excluded_mac_traffic(spark, sf0001).collect())
