"""DuckDB SQL stating what the bucket tables return, used to test them."""

from probelens.operators.cleaning_sql import CLEAN_CTE, WHITESPACE_SQL

_FEATURES = """count(DISTINCT fingerprint) AS unique_devices, count(fingerprint) AS total_requests,
  avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi, avg(occupancy) AS occupancy"""


def _features(interval: str) -> str:
    return f"""WITH {CLEAN_CTE}
SELECT time_bucket(INTERVAL {interval}, datetime) AS datetime, {_FEATURES}
FROM fingerprinted GROUP BY 1 HAVING avg(occupancy) IS NOT NULL"""


OCCUPANCY_FEATURES_SQL = _features("10 MINUTE")
OCCUPANCY_FEATURES_5MIN_SQL = _features("5 MINUTE")
OCCUPANCY_FEATURES_HOURLY_SQL = _features("1 HOUR")

HEAD_SAMPLE_SQL = f"SELECT * FROM ({OCCUPANCY_FEATURES_SQL}) ORDER BY datetime LIMIT 5"


def _bucket_column(select: str) -> str:
    return f"""WITH {CLEAN_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS datetime, {select} FROM fingerprinted GROUP BY 1"""


TIME_BUCKET_SQL = _bucket_column("count(*) AS n_rows")
BUCKET_UNIQUE_DEVICES_SQL = _bucket_column("count(DISTINCT fingerprint) AS unique_devices")
BUCKET_TOTAL_REQUESTS_SQL = _bucket_column("count(fingerprint) AS total_requests")
BUCKET_AVG_RSSI_SQL = _bucket_column("avg(rssi) AS avg_rssi")
BUCKET_STD_RSSI_SQL = _bucket_column("stddev_samp(rssi) AS std_rssi")
BUCKET_AVG_OCCUPANCY_SQL = _bucket_column("avg(occupancy) AS occupancy")
DROP_UNLABELLED_BUCKETS_SQL = f"""SELECT * FROM ({_bucket_column("count(*) AS total_requests, avg(occupancy) AS occupancy")})
WHERE occupancy IS NOT NULL"""

HOURLY_DEVICE_ACTIVITY_SQL = f"""WITH {CLEAN_CTE}, hourly AS (
  SELECT date_trunc('hour', datetime) AS datetime, count(DISTINCT fingerprint) AS unique_devices
  FROM fingerprinted GROUP BY 1
), grid AS (
  SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime FROM hourly
)
SELECT g.datetime, coalesce(h.unique_devices, 0) AS unique_devices FROM grid g LEFT JOIN hourly h USING (datetime)"""

SLIDING_UNIQUE_DEVICES_SQL = f"""WITH {CLEAN_CTE}, starts AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, datetime) - INTERVAL (k * 10) MINUTE AS window_start
  FROM fingerprinted, (VALUES (0), (1), (2)) AS t(k)
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end,
  count(DISTINCT fingerprint) AS unique_devices, count(*) AS total_requests
FROM starts GROUP BY 1"""

RANDOMIZED_SHARE_BY_BUCKET_SQL = f"""WITH {CLEAN_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS datetime, count(*) AS n_rows, count(randomized) AS n_known,
  count(*) FILTER (WHERE randomized = 1) AS n_randomized,
  count(*) FILTER (WHERE randomized = 1) / nullif(count(randomized), 0) AS share
FROM clean GROUP BY 1"""

VENDOR_ACTIVITY_HOURLY_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('hour', datetime) AS datetime, trim(src_vendor, {WHITESPACE_SQL}) AS vendor,
  count(*) AS n_rows, count(DISTINCT fingerprint) AS n_fingerprints
FROM fingerprinted GROUP BY 1, 2"""

CHANNEL_ACTIVITY_HOURLY_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('hour', datetime) AS datetime, ch_freq, count(*) AS n_rows, avg(rssi) AS avg_rssi
FROM clean GROUP BY 1, 2"""

LABEL_COVERAGE_DAILY_SQL = f"""WITH {CLEAN_CTE}, b AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS bucket, count(occupancy) AS labelled FROM clean GROUP BY 1
)
SELECT CAST(bucket AS DATE) AS day, count(*) AS n_buckets, count(*) FILTER (WHERE labelled > 0) AS n_labelled,
  count(*) FILTER (WHERE labelled > 0) / count(*) AS share
FROM b GROUP BY 1"""

OCCUPANCY_DEVICE_CORRELATION_SQL = f"""WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT CAST(datetime AS DATE) AS day, count(*) AS n_buckets,
  CASE WHEN count(*) >= 2 AND var_samp(unique_devices) > 0 AND var_samp(occupancy) > 0
       THEN corr(unique_devices, occupancy) END AS corr
FROM f GROUP BY 1"""

DAILY_UNIQUE_DEVICES_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(datetime AS DATE) AS day, count(*) AS n_rows, count(DISTINCT fingerprint) AS n_fingerprints,
  count(DISTINCT src) AS n_srcs
FROM fingerprinted GROUP BY 1"""

OCCUPANCY_FEATURES_BY_SENSOR_SQL = f"""WITH {CLEAN_CTE}
SELECT c.sensor, time_bucket(INTERVAL 10 MINUTE, f.datetime) AS datetime,
  count(DISTINCT fingerprint) AS unique_devices, count(fingerprint) AS total_requests,
  avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi, avg(occupancy) AS occupancy
FROM fingerprinted f LEFT JOIN capture_files c USING (capture_file)
GROUP BY 1, 2 HAVING avg(occupancy) IS NOT NULL"""

HOURLY_OCCUPANCY_PROFILE_SQL = f"""WITH f AS ({OCCUPANCY_FEATURES_SQL})
SELECT CAST(hour(datetime) AS INTEGER) AS hour_of_day, count(*) AS n_buckets, avg(unique_devices) AS mean_unique_devices,
  avg(occupancy) AS mean_occupancy,
  sum(unique_devices) FILTER (WHERE occupancy > 0) / sum(occupancy) FILTER (WHERE occupancy > 0) AS devices_per_person
FROM f GROUP BY 1"""
