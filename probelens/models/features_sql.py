"""DuckDB SQL stating what the feature preparation queries return."""

_FEATURES = ["n_devices", "rssi", "ch_freq", "idx", "seq_num"]
_ALL = [*_FEATURES, "occupancy"]

SELECT_FEATURES_SQL = "SELECT capture_file, line_no, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _ALL
) + " FROM probe_frames"

FILL_MISSING_ZERO_SQL = "SELECT capture_file, line_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}" for c in _ALL
) + " FROM probe_frames"

STANDARDIZE_FEATURES_SQL = f"""WITH f AS ({FILL_MISSING_ZERO_SQL})
SELECT capture_file, line_no, """ + ", ".join(
    f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}" for c in _FEATURES
) + ", occupancy FROM f"

TRAIN_TEST_SPLIT_SQL = """WITH k AS (
  SELECT capture_file, line_no, row_number() OVER (PARTITION BY capture_file, line_no) AS copy FROM probe_frames
), h AS (
  SELECT *, md5('42:' || capture_file || ':' || CAST(line_no AS VARCHAR) || ':' || CAST(copy AS VARCHAR)) AS hash FROM k
)
SELECT capture_file, line_no,
  CASE WHEN row_number() OVER (ORDER BY hash) <= ceil(count(*) OVER () * 0.2) THEN 'test' ELSE 'train' END AS split
FROM h"""
