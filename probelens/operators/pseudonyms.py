"""Probe rows that can be shared: senders are replaced by pseudonyms that last one day."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_COLUMNS = ["datetime", "device", "ch_freq", "rssi", "n_devices", "occupancy"]
SHORTEST_SECRET = 16
PSEUDONYM_DIGITS = 32
_BLOCK = 64


def keyed_hash(spark: SparkSession, secret: bytes, message: Column) -> Column:
    """HMAC-SHA-256 of each text's UTF-8 bytes under ``secret``, as lower-case hex; NULL stays NULL.

    The two keys made of the secret reach the tasks as rows of a small table, not as constants of the
    query, so neither query plans nor event logs show them.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    keys = spark.createDataFrame(pads, "inner binary, outer binary")
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()
    hashed = F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer, hashed), 256)


def anonymous_probes(clean: DataFrame, secret: bytes) -> DataFrame:
    """``clean`` with a ``device`` in place of the sender, and nothing else that tells senders apart.

    ``device`` depends on the secret, the calendar date and the exact sender, so a sender keeps it for a
    day and has an unrelated one on the next. Rows without a sender have none. Whoever holds the
    secret can find out the sender of a pseudonym by trying all addresses, and nobody else can; it must
    have at least 16 bytes and should be random.

    Rows are ordered by time and pseudonym, since their order after cleaning follows the senders'
    addresses and would tie a sender's days together.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret must have at least {SHORTEST_SECRET} bytes")
    sender_of_day = F.concat(F.to_date("datetime").cast("string"), F.lit(":"), F.col("src"))
    device = F.left(keyed_hash(clean.sparkSession, secret, sender_of_day), F.lit(PSEUDONYM_DIGITS))
    return clean.withColumn("device", device).select(*PUBLISHED_COLUMNS).orderBy("datetime", "device")
