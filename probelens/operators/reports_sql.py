"""DuckDB SQL stating what the distribution, device and quality reports return."""

from probelens.operators.cleaning_sql import CLEAN_CTE, PARSED_TIME_SQL, TIMED_CTE, WHITESPACE_SQL
from probelens.schema import FINGERPRINT_FIELDS

RSSI_HISTOGRAM_SQL = f"""WITH {CLEAN_CTE}, st AS (
  SELECT CASE WHEN min(rssi) = max(rssi) THEN min(rssi) - 0.5 ELSE min(rssi) END AS lo,
         CASE WHEN min(rssi) = max(rssi) THEN max(rssi) + 0.5 ELSE max(rssi) END AS hi, count(rssi) AS n
  FROM clean
), edges AS (
  SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 50) AS lo, lo + b * ((hi - lo) / 50) AS hi
  FROM st, range(1, 51) AS r(b) WHERE n > 0
)
SELECT e.bin, e.lo, e.hi,
  (SELECT count(*) FROM clean c WHERE c.rssi >= e.lo AND (c.rssi < e.hi OR (e.bin = 50 AND c.rssi <= e.hi))) AS n
FROM edges e"""

RSSI_KDE_SQL = f"""WITH {CLEAN_CTE}, st AS (
  SELECT min(rssi) AS lo, max(rssi) AS hi, count(rssi) AS n, stddev_samp(rssi) AS s,
         stddev_samp(rssi) * pow(count(rssi), -0.2) AS h FROM clean
), grid AS (
  SELECT k AS grid_index, CASE WHEN k = 199 THEN hi ELSE lo + k * ((hi - lo) / 199) END AS g, n, h, lo, hi
  FROM st, range(0, 200) AS r(k) WHERE n >= 2 AND s > 0
)
SELECT grid_index, g AS rssi,
  sum(exp(-0.5 * ((g - c.rssi) / h) * ((g - c.rssi) / h)) / sqrt(2 * pi())) / (n * h) AS density,
  sum(exp(-0.5 * ((g - c.rssi) / h) * ((g - c.rssi) / h)) / sqrt(2 * pi())) / (n * h) * n * (hi - lo) / 50 AS scaled_count
FROM grid, clean c GROUP BY grid_index, g, n, h, lo, hi"""

FINGERPRINTS_PER_MAC_SQL = f"""WITH {CLEAN_CTE}
SELECT src, count(*) AS n_rows, count(DISTINCT fingerprint) AS n_fingerprints FROM fingerprinted
WHERE src IS NOT NULL GROUP BY src"""

MACS_PER_FINGERPRINT_SQL = f"""WITH {CLEAN_CTE}
SELECT fingerprint, count(*) AS n_rows, count(DISTINCT src) AS n_srcs FROM fingerprinted GROUP BY fingerprint"""

_SESSIONS_CTE = f"""{CLEAN_CTE}, ordered AS (
  SELECT src, datetime, CASE WHEN lag(datetime) OVER w IS NULL
      OR datetime - lag(datetime) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM clean WHERE src IS NOT NULL WINDOW w AS (PARTITION BY src ORDER BY datetime)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY src ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
), sessions AS (
  SELECT src, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_requests
  FROM numbered GROUP BY src, sid
)"""

DEVICE_SESSIONS_SQL = f"WITH {_SESSIONS_CTE} SELECT * FROM sessions"

DAILY_DWELL_SUMMARY_SQL = f"""WITH {_SESSIONS_CTE}
SELECT CAST(session_start AS DATE) AS day, count(*) AS n_sessions, count(DISTINCT src) AS n_srcs,
  avg(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS mean_seconds,
  max(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS max_seconds
FROM sessions GROUP BY 1"""

TOP_DEVICES_SQL = f"""WITH {CLEAN_CTE}, c AS (
  SELECT CAST(datetime AS DATE) AS day, src, count(*) AS n_requests FROM clean WHERE src IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, src) AS INTEGER) AS day_rank,
  src, n_requests FROM c QUALIFY day_rank <= 10"""

CAPTURE_FILE_SUMMARY_SQL = f"""WITH {CLEAN_CTE}, pf AS (
  SELECT capture_file, count(DISTINCT line_no) AS n_lines, count(*) AS n_loaded,
    count(DISTINCT CASE WHEN ({PARSED_TIME_SQL}) IS NOT NULL THEN line_no END) AS n_valid_time,
    min({PARSED_TIME_SQL}) AS first_time, max({PARSED_TIME_SQL}) AS last_time
  FROM probe_frames GROUP BY 1
), k AS (SELECT capture_file, count(*) AS n_kept FROM clean GROUP BY 1)
SELECT f.capture_file, f.sensor, f.firmware, coalesce(n_lines, 0) AS n_lines, coalesce(n_loaded, 0) AS n_loaded,
  coalesce(n_valid_time, 0) AS n_valid_time, first_time, last_time, coalesce(n_kept, 0) AS n_kept
FROM capture_files f LEFT JOIN pf USING (capture_file) LEFT JOIN k USING (capture_file)"""

DUPLICATE_KEYS_REPORT_SQL = f"""WITH {TIMED_CTE}
SELECT src, datetime, count(*) AS n_rows, count(DISTINCT capture_file) AS n_files,
  min_by(capture_file, (capture_file, line_no)) AS kept_file, min_by(line_no, (capture_file, line_no)) AS kept_line
FROM valid GROUP BY src, datetime HAVING count(*) > 1"""

EXCLUDED_MAC_TRAFFIC_SQL = """SELECT m.mac, m.note,
  (SELECT count(*) FROM probe_frames p WHERE p.src = m.mac) AS n_exact,
  (SELECT count(*) FROM probe_frames p WHERE lower(p.src) = lower(m.mac)) AS n_any_case
FROM excluded_macs m"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {TIMED_CTE}
SELECT CAST(datetime AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(datetime) > 3600000000) AS n_late,
  max(epoch_us(received_at) - epoch_us(datetime)) / 1e6 AS max_delay_seconds
FROM valid GROUP BY 1"""

SENSOR_OUTAGES_SQL = f"""WITH {CLEAN_CTE}, h AS (
  SELECT DISTINCT f.sensor, date_trunc('hour', c.datetime) AS hour
  FROM clean c JOIN capture_files f USING (capture_file)
), g AS (SELECT sensor, hour, lag(hour) OVER (PARTITION BY sensor ORDER BY hour) AS prev FROM h)
SELECT sensor, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
  CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS n_hours
FROM g WHERE prev IS NOT NULL AND date_diff('hour', prev, hour) > 1"""

VALIDATE_CAPTURE_HEADERS_SQL = """WITH h AS (SELECT capture_file, firmware, string_split(header, ';') AS names FROM capture_files)
SELECT capture_file, firmware,
  list_filter(['datetime', 'src', 'rssi', 'n_devices', 'ch_freq', 'idx', 'seq_num', 'occupancy'],
              lambda x: NOT list_contains(names, x)) AS missing,
  list_filter(names, lambda x: NOT list_contains(['datetime', 'src', 'rssi', 'n_devices', 'ch_freq', 'idx', 'seq_num',
              'occupancy', 'src_vendor', 'oui', 'randomized', 'FCfield', 'dot11elt'], x)) AS unknown,
  list_contains(names, 'datetime') AND list_contains(names, 'src') AND list_contains(names, 'rssi')
    AS usable_for_cleaning,
  list_contains(names, 'n_devices') AND list_contains(names, 'rssi') AND list_contains(names, 'ch_freq')
    AND list_contains(names, 'idx') AND list_contains(names, 'seq_num') AND list_contains(names, 'occupancy')
    AS usable_for_training
FROM h"""


def _profile_part(name: str, is_double: bool) -> str:
    value = f"CASE WHEN isnan({name}) THEN 'NaN' ELSE CAST({name} AS VARCHAR) END" if is_double else f"CAST({name} AS VARCHAR)"
    nan = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
        f"{nan} AS n_nan, count(DISTINCT {value}) AS n_distinct FROM probe_frames"
    )


_PROFILE_COLUMNS = [
    ("capture_file", False), ("line_no", False), ("idx", False), ("datetime", False), ("src", False),
    ("src_vendor", False), ("oui", False), ("randomized", False), ("ch_freq", False), ("seq_num", False),
    ("fcfield", False), ("dot11elt", False), ("rssi", True), ("n_devices", False), ("occupancy", True),
    ("received_at", False),
]

PROBE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(n, d) for n, d in _PROFILE_COLUMNS)

_CHOSEN_KEY = ", ".join(
    f"CASE WHEN choice & {1 << i} > 0 THEN trim(CAST({field} AS VARCHAR), {WHITESPACE_SQL}) END" for i, field in enumerate(FINGERPRINT_FIELDS)
)
_CHOSEN_NAMES = ", ".join(f"CASE WHEN choice & {1 << i} > 0 THEN '{field}' END" for i, field in enumerate(FINGERPRINT_FIELDS))

CHOOSE_FINGERPRINT_FIELDS_SQL = f"""WITH {CLEAN_CTE}, choices AS (
  SELECT choice, concat_ws(',', {_CHOSEN_NAMES}) AS fields, CAST(bit_count(choice) AS INTEGER) AS n_fields
  FROM range(1, 128) AS r(choice)
), people AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS bucket, avg(occupancy) AS people
  FROM clean GROUP BY 1 HAVING isfinite(avg(occupancy))
), devices AS (
  SELECT choice, bucket, people, count(DISTINCT concat_ws('_', {_CHOSEN_KEY})) AS devices
  FROM clean JOIN people ON bucket = time_bucket(INTERVAL 10 MINUTE, datetime), choices GROUP BY ALL
), measured AS (
  SELECT choice, count(*) AS n_buckets, avg(devices) AS avg_devices,
    CASE WHEN min(devices) < max(devices) AND min(people) < max(people) THEN corr(devices, people) END AS corr
  FROM devices GROUP BY 1
)
SELECT fields, n_fields, coalesce(n_buckets, 0) AS n_buckets, avg_devices, corr,
  corr IS NOT NULL AND row_number() OVER (ORDER BY round(corr, 6) DESC NULLS LAST, n_fields, fields) = 1 AS chosen
FROM choices LEFT JOIN measured USING (choice)"""

SUGGEST_EXCLUSIONS_SQL = f"""WITH {CLEAN_CTE}, heard AS (
  SELECT src, sensor, time_bucket(INTERVAL 10 MINUTE, datetime) AS period, occupancy
  FROM clean JOIN capture_files USING (capture_file)
), periods AS (
  SELECT sensor, period, avg(occupancy) = 0 AS is_empty FROM heard GROUP BY 1, 2
  HAVING avg(occupancy) >= 0 AND isfinite(avg(occupancy))
), counts AS (
  SELECT s.src, count(*) FILTER (WHERE is_empty) AS n_empty, count(*) FILTER (WHERE NOT is_empty) AS n_occupied,
    count(*) FILTER (WHERE is_empty AND h.src IS NOT NULL) AS heard_empty,
    count(*) FILTER (WHERE NOT is_empty AND h.src IS NOT NULL) AS heard_occupied
  FROM (SELECT DISTINCT src, sensor FROM heard WHERE src IS NOT NULL) s
  LEFT JOIN periods p ON p.sensor = s.sensor
  LEFT JOIN (SELECT DISTINCT src, sensor, period FROM heard) h ON h.src = s.src AND h.sensor = s.sensor AND h.period = p.period
  GROUP BY 1
)
SELECT *, heard_empty >= 10 AND 2 * heard_empty * n_occupied >= heard_occupied * n_empty AS suggested FROM counts"""
