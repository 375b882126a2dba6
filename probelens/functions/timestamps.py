"""Capture-time parsing and time-bucket expressions, all on TIMESTAMP_NTZ.

Sensors print local wall-clock times without a zone, so every time column is a
``timestamp_ntz`` and no expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted capture-time text: date, a space or 'T', time, and an optional 1-6 digit fraction.
CAPTURE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)\z"

_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_capture_time(text: str | Column) -> Column:
    """Capture-time text to ``timestamp_ntz``; anything unreadable becomes NULL.

    The text must match ``CAPTURE_TIME_PATTERN`` (one regular-expression test); the
    fields are then cut out by position and ``try_make_timestamp_ntz`` rejects times
    that name no real calendar time (``2025-09-31``, ``25:61``). Fractions are kept to
    the microsecond.
    """
    t = _col(text)

    def field(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    fraction = F.coalesce(F.nullif(F.substring(t, 21, 6), F.lit("")), F.lit("0"))
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), fraction).cast("decimal(8,6)")
    return F.when(
        t.rlike(CAPTURE_TIME_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds),
    )


def _seconds(start: Column, end: Column) -> Column:
    """Seconds from one ``timestamp_ntz`` to another; an interval, unlike a difference of clocks, has no zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` (zone-free)."""
    return (_seconds(F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts)) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`: a ``timestamp_ntz`` from epoch microseconds."""
    seconds = (_col(micros).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return _seconds(_col(start), _col(end)).cast("double")


def bucket_start(ts: str | Column, interval: str = "10 minutes") -> Column:
    """Start of the tumbling ``[start, start + interval)`` bucket holding ``ts``.

    Buckets are aligned to the epoch, which equals alignment to midnight for every
    interval that divides a day (5 minutes, 10 minutes, 1 hour, ...).
    """
    return F.window(_col(ts), interval).start


def hour_start(ts: str | Column) -> Column:
    """The hour ``h`` with ``h <= ts < h + 1 hour``, without a zone like ``ts``."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))
