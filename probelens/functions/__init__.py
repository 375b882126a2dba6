"""Column expressions shared by the jobs."""

from probelens.functions.fingerprint import (
    WHITESPACE,
    fingerprint_hash,
    fingerprint_key,
    fingerprint_of,
    render_text,
    strip_whitespace,
)
from probelens.functions.timestamps import (
    bucket_start,
    epoch_micros,
    hour_start,
    parse_capture_time,
    seconds_between,
)

__all__ = [
    "WHITESPACE",
    "bucket_start",
    "epoch_micros",
    "fingerprint_hash",
    "fingerprint_key",
    "fingerprint_of",
    "hour_start",
    "parse_capture_time",
    "render_text",
    "seconds_between",
    "strip_whitespace",
]
