"""Declared column names and types of the probe tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a capture line, in the table's column order, with their types.
CAPTURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("idx", T.LongType()),
    ("datetime", T.StringType()),
    ("src", T.StringType()),
    ("src_vendor", T.StringType()),
    ("oui", T.StringType()),
    ("randomized", T.LongType()),
    ("ch_freq", T.LongType()),
    ("seq_num", T.LongType()),
    ("fcfield", T.StringType()),
    ("dot11elt", T.StringType()),
    ("rssi", T.DoubleType()),
    ("n_devices", T.LongType()),
    ("occupancy", T.DoubleType()),
]

# Capture CSV headers spell one column differently from the table.
CSV_HEADER_NAMES: dict[str, str] = {"FCfield": "fcfield"}

# Columns added by the loader: the source file and the 1-based data line within it.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("capture_file", T.StringType()),
    ("line_no", T.LongType()),
]

SCAN_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LINEAGE_FIELDS + CAPTURE_FIELDS]
)

PROBE_SCHEMA = T.StructType(
    list(SCAN_SCHEMA.fields) + [T.StructField("received_at", T.TimestampNTZType(), True)]
)

CAPTURE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("capture_file", T.StringType(), True),
        T.StructField("sensor", T.StringType(), True),
        T.StructField("firmware", T.StringType(), True),
        T.StructField("header", T.StringType(), True),
        T.StructField("opened_at", T.TimestampNTZType(), True),
        T.StructField("uploaded_at", T.TimestampNTZType(), True),
    ]
)

EXCLUDED_MACS_SCHEMA = T.StructType(
    [
        T.StructField("mac", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("added_at", T.TimestampNTZType(), True),
    ]
)

SENSOR_PLACEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), True),
        T.StructField("sensor", T.StringType(), True),
        T.StructField("room", T.StringType(), True),
        T.StructField("placed_at", T.TimestampNTZType(), True),
    ]
)

PROBE_COLUMNS = [f.name for f in PROBE_SCHEMA.fields]
SCAN_COLUMNS = [f.name for f in SCAN_SCHEMA.fields]

# The seven frame fields that identify a device, in key order.
FINGERPRINT_FIELDS = ["src_vendor", "oui", "randomized", "ch_freq", "seq_num", "fcfield", "dot11elt"]

# Model inputs of the training job, in feature order, and its label.
TRAINING_FEATURES = ["n_devices", "rssi", "ch_freq", "idx", "seq_num"]
TRAINING_LABEL = "occupancy"
