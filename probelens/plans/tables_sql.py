"""DuckDB SQL stating what the exported and incrementally maintained tables hold."""

from probelens.operators.cleaning_sql import CLEAN_CTE, FINGERPRINT_SQL, PARSED_TIME_SQL, TIMED_CTE

_KEPT = "rssi BETWEEN -90 AND 0 AND NOT isnan(rssi) AND (src IS NULL OR src NOT IN (SELECT mac FROM excluded_macs WHERE mac IS NOT NULL))"

PROBE_ETL_SQL = f"WITH {CLEAN_CTE} SELECT * FROM fingerprinted"

SINK_CSV_SQL = f"""WITH {CLEAN_CTE}
SELECT * REPLACE (nullif(capture_file, '') AS capture_file, nullif(src, '') AS src, nullif(src_vendor, '') AS src_vendor,
  nullif(oui, '') AS oui, nullif(fcfield, '') AS fcfield, nullif(dot11elt, '') AS dot11elt)
FROM fingerprinted"""

WRITE_DAILY_PARTITIONS_SQL = f"WITH {CLEAN_CTE} SELECT *, CAST(datetime AS DATE) AS capture_date FROM fingerprinted"

QUARANTINE_REJECTED_PROBES_SQL = f"""WITH parsed AS (SELECT *, {PARSED_TIME_SQL} AS ts FROM probe_frames),
ranked AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN row_number() OVER (PARTITION BY src, ts ORDER BY capture_file, line_no) END AS rn
  FROM parsed
), labelled AS (
  SELECT * EXCLUDE (ts, rn), CASE WHEN ts IS NULL THEN 'bad_time' WHEN rn > 1 THEN 'duplicate'
    WHEN rssi IS NULL OR isnan(rssi) OR rssi < -90 OR rssi > 0 THEN 'rssi_out_of_range'
    WHEN src IN (SELECT mac FROM excluded_macs WHERE mac IS NOT NULL) THEN 'excluded' END AS reason
  FROM ranked
)
SELECT * FROM labelled WHERE reason IS NOT NULL"""

MERGE_CLEANED_PROBES_SQL = f"""WITH {TIMED_CTE}, first AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY src, datetime
    ORDER BY regexp_extract(capture_file, '_(\\d{{8}})_', 1), capture_file, line_no) = 1
)
SELECT * FROM first WHERE {_KEPT}"""

INCREMENTAL_PROBE_INGEST_SQL = f"""WITH {TIMED_CTE}, first AS (
  SELECT v.* FROM valid v JOIN capture_files f USING (capture_file)
  QUALIFY row_number() OVER (PARTITION BY src, datetime ORDER BY f.uploaded_at NULLS LAST, capture_file, line_no) = 1
)
SELECT *, {FINGERPRINT_SQL} AS fingerprint FROM first WHERE {_KEPT}"""

_STREAM_CLEAN_CTE = f"""{TIMED_CTE}, first AS (
  SELECT * FROM valid WHERE received_at <= datetime + INTERVAL 4 DAY
  QUALIFY row_number() OVER (PARTITION BY src, datetime ORDER BY received_at, capture_file, line_no) = 1
), streamed AS (
  SELECT *, {FINGERPRINT_SQL} AS fingerprint FROM first WHERE {_KEPT}
)"""

STREAM_CLEAN_PROBES_SQL = f"WITH {_STREAM_CLEAN_CTE} SELECT * FROM streamed"

STREAM_OCCUPANCY_FEATURES_SQL = f"""WITH {_STREAM_CLEAN_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS datetime, count(DISTINCT fingerprint) AS unique_devices,
  count(fingerprint) AS total_requests, avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi, avg(occupancy) AS occupancy
FROM streamed GROUP BY 1 HAVING avg(occupancy) IS NOT NULL"""

STREAM_HOURLY_ACTIVITY_SQL = f"""WITH {_STREAM_CLEAN_CTE}
SELECT date_trunc('hour', datetime) AS datetime, count(DISTINCT fingerprint) AS unique_devices FROM streamed GROUP BY 1"""

STREAM_DEVICE_SESSIONS_SQL = f"""WITH {_STREAM_CLEAN_CTE}, ordered AS (
  SELECT src, datetime, CASE WHEN lag(datetime) OVER w IS NULL
      OR datetime - lag(datetime) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM streamed WHERE src IS NOT NULL WINDOW w AS (PARTITION BY src ORDER BY datetime)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY src ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
)
SELECT src, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_requests
FROM numbered GROUP BY src, sid"""

UPSERT_DEVICE_REGISTRY_SQL = f"""WITH {CLEAN_CTE}
SELECT src, min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS n_requests,
  count(DISTINCT CAST(datetime AS DATE)) AS n_days
FROM clean WHERE src IS NOT NULL GROUP BY src"""

STREAM_LATE_ROWS_SQL = f"""WITH {TIMED_CTE}
SELECT capture_file, line_no, datetime, src, received_at, epoch_us(received_at - datetime) / 1e6 AS delay_seconds
FROM valid WHERE received_at > datetime + INTERVAL 4 DAY"""
