import datetime as dt

from pyspark.sql import functions as F

from probelens.functions import bucket_start, epoch_micros, hour_start, parse_capture_time
from probelens.functions.timestamps import from_epoch_micros


def test_parse_capture_time(spark):
    cases = {
        "2025-09-01 10:00:00": dt.datetime(2025, 9, 1, 10),
        "2025-09-01 10:00:00\n": None,
        "2025-09-01T10:00:00.5": dt.datetime(2025, 9, 1, 10, 0, 0, 500000),
        "2025-09-01 10:00:00.123456": dt.datetime(2025, 9, 1, 10, 0, 0, 123456),
        "1970-01-01 00:00:05": dt.datetime(1970, 1, 1, 0, 0, 5),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2025-09-31 10:00:00": None,
        "2025-02-29 10:00:00": None,
        "2025-09-31 25:61:00": None,
        "2025-09-30 23:59:60": None,
        "0000-00-00 00:00:00": None,
        "2025-09-01 10:00:00.1234567": None,
        " 2025-09-01 10:00:00": None,
        "NaT": None,
        "nan": None,
        "??": None,
        "ERR_NO_CLOCK": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_capture_time(F.col("s")).alias("t")).collect()}
    assert got == cases
    assert dict(df.select(parse_capture_time(F.col("s")).alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2025-03-30 02:30:00", "2025-10-26 02:59:59.999999", "1969-12-31 23:00:01"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # 02:30 does not exist there on 2025-03-30
    try:
        ts = parse_capture_time("t")
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(
            ts.cast("string").alias("t"), hour_start(ts).cast("string").alias("hour"), bucket_start(ts, "1 hour").cast("string"),
            from_epoch_micros(epoch_micros(ts)).cast("string"), epoch_micros(ts) % 3_600_000_000,
        )
        found = [tuple(r) for r in times.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    hours = ["2025-03-30 02:00:00", "2025-10-26 02:00:00", "1969-12-31 23:00:00"]
    within = [1_800_000_000, 3_599_999_999, -3_599_000_000]
    assert found == [(t, h, h, t, n) for t, h, n in zip(texts, hours, within, strict=True)]
