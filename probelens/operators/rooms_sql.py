"""DuckDB SQL stating which sensor stood in which room, and the features of each room."""

from probelens.operators.cleaning_sql import CLEAN_CTE

_PERIODS = """counting AS (
  SELECT sensor, room, placed_at FROM sensor_placements
  QUALIFY row_number() OVER (PARTITION BY sensor, placed_at ORDER BY entry_id DESC) = 1
), moves AS (
  SELECT * FROM counting
  QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY placed_at) = 1
    OR room IS DISTINCT FROM lag(room) OVER (PARTITION BY sensor ORDER BY placed_at)
), stays AS (
  SELECT sensor, room, placed_at AS valid_from, lead(placed_at) OVER (PARTITION BY sensor ORDER BY placed_at) AS valid_to
  FROM moves
), periods AS (SELECT * FROM stays WHERE room IS NOT NULL)"""

SENSOR_ROOMS_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

# Head counts that are not a number are ignored.
ROOM_FEATURES_SQL = f"""WITH {CLEAN_CTE}, {_PERIODS}
SELECT p.room, time_bucket(INTERVAL 10 MINUTE, r.datetime) AS datetime, count(DISTINCT fingerprint) AS unique_devices,
  count(fingerprint) AS total_requests, avg(rssi) AS avg_rssi, stddev_samp(rssi) AS std_rssi,
  avg(occupancy) FILTER (isfinite(occupancy)) AS occupancy
FROM fingerprinted r JOIN capture_files USING (capture_file)
JOIN periods p ON p.sensor = capture_files.sensor AND r.datetime >= p.valid_from AND (p.valid_to IS NULL OR r.datetime < p.valid_to)
GROUP BY 1, 2"""
