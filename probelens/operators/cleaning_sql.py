"""DuckDB SQL stating what the cleaning queries return, used to test them.

Each constant runs over views named after the tables (``probe_frames``,
``excluded_macs``, ``capture_files``).
"""

# Characters stripped from both ends of fingerprint fields, as DuckDB text.
WHITESPACE_SQL = (
    "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288))"
)

PARSED_TIME_SQL = r"""CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  THEN try_strptime(replace(datetime, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"""

FINGERPRINT_KEY_SQL = f"""concat_ws('_', trim(src_vendor, {WHITESPACE_SQL}), trim(oui, {WHITESPACE_SQL}),
  trim(CAST(randomized AS VARCHAR), {WHITESPACE_SQL}), trim(CAST(ch_freq AS VARCHAR), {WHITESPACE_SQL}),
  trim(CAST(seq_num AS VARCHAR), {WHITESPACE_SQL}), trim(fcfield, {WHITESPACE_SQL}),
  trim(dot11elt, {WHITESPACE_SQL}))"""

FINGERPRINT_SQL = f"substr(sha256({FINGERPRINT_KEY_SQL}), 1, 16)"

TIMED_CTE = f"""timed AS (
  SELECT * REPLACE ({PARSED_TIME_SQL} AS datetime) FROM probe_frames
), valid AS (
  SELECT * FROM timed WHERE datetime IS NOT NULL
)"""

DEDUPED_CTE = f"""{TIMED_CTE}, deduped AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY src, datetime ORDER BY capture_file, line_no) = 1
), in_range AS (
  SELECT * FROM deduped WHERE rssi BETWEEN -90 AND 0 AND NOT isnan(rssi)
)"""

CLEAN_CTE = f"""{DEDUPED_CTE}, scored AS (
  SELECT *, (rssi - avg(rssi) OVER ()) / nullif(stddev_samp(rssi) OVER (), 0) AS rssi_norm FROM in_range
), clean AS (
  SELECT * FROM scored WHERE src IS NULL OR src NOT IN (SELECT mac FROM excluded_macs WHERE mac IS NOT NULL)
), fingerprinted AS (
  SELECT *, {FINGERPRINT_SQL} AS fingerprint FROM clean
)"""

PARSE_TIMESTAMP_SQL = f"SELECT capture_file, line_no, datetime AS raw, {PARSED_TIME_SQL} AS datetime FROM probe_frames"

DROP_NULL_TIMESTAMP_SQL = f"WITH {TIMED_CTE} SELECT * FROM valid"

DEDUP_KEEP_FIRST_SQL = f"WITH {DEDUPED_CTE} SELECT * FROM deduped"

FILTER_RSSI_RANGE_SQL = "SELECT * FROM probe_frames WHERE rssi BETWEEN -90 AND 0 AND NOT isnan(rssi)"

RSSI_ZSCORE_SQL = """WITH r AS (SELECT * FROM probe_frames WHERE rssi BETWEEN -90 AND 0 AND NOT isnan(rssi))
SELECT *, (rssi - avg(rssi) OVER ()) / nullif(stddev_samp(rssi) OVER (), 0) AS rssi_norm FROM r"""

EXCLUDE_MACS_SQL = """SELECT * FROM probe_frames
WHERE src IS NULL OR src NOT IN (SELECT mac FROM excluded_macs WHERE mac IS NOT NULL)"""

CLEAN_PROBES_SQL = f"WITH {CLEAN_CTE} SELECT * EXCLUDE (fingerprint) FROM fingerprinted"

FINGERPRINT_KEY_QUERY_SQL = f"SELECT capture_file, line_no, {FINGERPRINT_KEY_SQL} AS fingerprint_key FROM probe_frames"

FINGERPRINT_HASH_SQL = f"""SELECT DISTINCT {FINGERPRINT_KEY_SQL} AS fingerprint_key, {FINGERPRINT_SQL} AS fingerprint
FROM probe_frames"""

ADD_FINGERPRINT_SQL = f"SELECT *, {FINGERPRINT_SQL} AS fingerprint FROM probe_frames"

EXPORT_ROWS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM fingerprinted"

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_CTE}
SELECT * FROM (VALUES ('raw', 1, (SELECT count(*) FROM probe_frames)),
  ('valid_time', 2, (SELECT count(*) FROM valid)),
  ('deduplicated', 3, (SELECT count(*) FROM deduped)),
  ('rssi_in_range', 4, (SELECT count(*) FROM in_range)),
  ('not_excluded', 5, (SELECT count(*) FROM clean))) AS t(stage, stage_order, n_rows)"""

LOAD_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT (SELECT count(DISTINCT capture_file) FROM probe_frames) AS n_files, (SELECT count(*) FROM clean) AS n_rows"""
