"""Published pseudonyms, the choice of fingerprint fields and suggested exclusions on small tables."""

import datetime as dt
import hashlib
import hmac

import pytest

from probelens.operators import exclusions, fingerprint_choice, pseudonyms
from probelens.plans import jobs

T0 = dt.datetime(2025, 9, 1, 8, 0)
# Made up for these tests.
SECRET, OTHER_SECRET = b"a secret made up for tests", b"x" * 100

PROBES = "src string, datetime timestamp_ntz, ch_freq bigint, rssi double, n_devices bigint, occupancy double"


def _probes(spark, rows):
    return spark.createDataFrame([(src, time, 2412, -50.0, None, 1.0) for src, time in rows], PROBES)


@pytest.mark.parametrize("secret", [SECRET, OTHER_SECRET])
def test_pseudonyms_are_keyed_hashes_of_day_and_sender(spark, secret):
    # Made-up senders, two of which differ only in case or by a space.
    senders = ["aa:bb", "AA:BB", "aa:bb ", "", "é", None]
    rows = [(s, T0 + dt.timedelta(days=d, seconds=i)) for d in (0, 1) for i, s in enumerate(senders)]
    got = {r.datetime: r.device for r in pseudonyms.anonymous_probes(_probes(spark, rows), secret).collect()}
    assert got == {
        t: None if s is None else hmac.new(secret, f"{t.date()}:{s}".encode(), hashlib.sha256).hexdigest()[:32] for s, t in rows
    }
    assert len(set(got.values())) == 11


def test_plans_do_not_show_the_secret(spark):
    table = pseudonyms.anonymous_probes(_probes(spark, [("aa:bb", T0)]), SECRET)
    table.collect()
    plan = table._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):
        key = bytes(b ^ pad for b in SECRET)
        assert key.hex() not in plan and str(key)[2:-1].lower() not in plan


def test_a_short_secret_is_refused(spark):
    with pytest.raises(ValueError):
        pseudonyms.anonymous_probes(_probes(spark, []), b"short")


def test_published_table_follows_the_cleaned_rows(spark, sf0001):
    published = jobs.publish_anonymous_probes(spark, sf0001, SECRET)
    assert published.columns == ["datetime", "device", "ch_freq", "rssi", "n_devices", "occupancy"]
    clean = jobs._clean(spark, sf0001)
    kept = ["datetime", "ch_freq", "rssi", "n_devices", "occupancy"]
    assert published.select(kept).exceptAll(clean.select(kept)).isEmpty() and published.count() == clean.count()
    by_day = "SELECT to_date(datetime) AS day, count(DISTINCT {}) AS n FROM {{t}} GROUP BY 1"
    assert sorted(spark.sql(by_day.format("device"), t=published).collect()) == sorted(spark.sql(by_day.format("src"), t=clean).collect())
    days = spark.sql("SELECT device FROM {t} GROUP BY device HAVING count(DISTINCT to_date(datetime)) > 1 AND device IS NOT NULL", t=published)
    assert days.isEmpty()
    again = jobs.publish_anonymous_probes(spark, sf0001)
    assert published.join(again, "device", "left_semi").isEmpty()


FIELDS = "a string, b string, occupancy double, datetime timestamp_ntz"


def test_choice_compares_whole_keys(spark):
    long = "f" * 60
    # Within the first period all three keys of both fields read the same: x_ff...f_1.
    rows = [(f"x_{long}", "1", 1.0, T0), ("x", f"{long}_1", 1.0, T0), (f"x_{long}_1", None, 1.0, T0),
            ("p", long, 2.0, T0 + dt.timedelta(hours=1)), ("p", long + "0", 2.0, T0 + dt.timedelta(hours=1)),
            ("q", "r", float("nan"), T0 + dt.timedelta(hours=2)), ("q", "r", None, T0 + dt.timedelta(hours=3))]
    got = {r.fields: r for r in fingerprint_choice.choose_fingerprint_fields(spark.createDataFrame(rows, FIELDS), ["a", "b"]).collect()}
    assert {f: (r.n_fields, r.n_buckets, r.avg_devices) for f, r in got.items()} == {"a": (1, 2, 2.0), "b": (1, 2, 2.5), "a,b": (2, 2, 1.5)}
    assert [round(got[f].corr) for f in ("a", "b", "a,b")] == [-1, -1, 1]
    assert [f for f, r in got.items() if r.chosen] == ["a,b"]


def test_choice_counts_busy_periods_alike(spark, monkeypatch):
    # Made-up frames: a period of 40 rows and one of 4, with NULL, empty and long texts.
    texts = [None, "", "1", "x_1", "f" * 60, "x"]
    rows = [(texts[i % 6], texts[i // 6 % 6], float(h), T0 + dt.timedelta(hours=h)) for h, n in ((0, 40), (1, 4)) for i in range(n)]
    df, found, counted = spark.createDataFrame(rows, FIELDS), [], []
    explode = fingerprint_choice._counted_apart
    monkeypatch.setattr(fingerprint_choice, "_counted_apart", lambda rows, fields: counted.append(rows.count()) or explode(rows, fields))
    for limit in (0, 10, fingerprint_choice.ROWS_TOGETHER):
        monkeypatch.setattr(fingerprint_choice, "ROWS_TOGETHER", limit)
        found.append(sorted(map(tuple, fingerprint_choice.choose_fingerprint_fields(df, ["a", "b"]).collect())))
    assert found[0] == found[1] == found[2]
    assert counted == [44, 40, 0]  # other rows are not dealt out for every choice


def test_choice_whose_counts_never_vary(spark):
    rows = [("x", "1", 1.0, T0), ("x", "1", 2.0, T0 + dt.timedelta(hours=1))]  # made-up frames
    got = fingerprint_choice.choose_fingerprint_fields(spark.createDataFrame(rows, FIELDS), ["a", "b"]).collect()
    assert {(r.n_buckets, r.avg_devices, r.corr, r.chosen) for r in got} == {(2, 1.0, None, False)}


def test_choice_without_counted_rows(spark):
    got = fingerprint_choice.choose_fingerprint_fields(spark.createDataFrame([], FIELDS), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in got) == [(f, n, 0, None, None, False) for f, n in (("a", 1), ("a,b", 2), ("b", 1))]


def test_suggested_exclusions(spark):
    # Made-up room: empty for 12 periods, then occupied for 12. The printer is always heard, the guest only
    # among people, the cleaner in 10 empty periods, the clock in 9.
    rows = []
    for i in range(24):
        time, people = T0 + dt.timedelta(minutes=10 * i), 0.0 if i < 12 else 3.0
        heard = ["printer", "printer", None] + ["guest"] * (i >= 12) + ["cleaner"] * (i < 10) + ["clock"] * (i < 9)
        rows += [("f1", s, time, people) for s in heard]
    rows += [("f2", "guest", T0, 0.0), ("f2", "", T0, None), ("unlisted", "nobody", T0, 0.0)]
    clean = spark.createDataFrame(rows, "capture_file string, src string, datetime timestamp_ntz, occupancy double")
    files = spark.createDataFrame([("f1", "s1"), ("f2", "s2")], "capture_file string, sensor string")
    got = sorted(tuple(r) for r in exclusions.suggest_exclusions(clean, files).collect())
    assert got == [("", 1, 0, 1, 0, False), ("cleaner", 12, 12, 10, 0, True), ("clock", 12, 12, 9, 0, False),
                   ("guest", 13, 12, 1, 12, False), ("printer", 12, 12, 12, 12, True)]
    assert exclusions.suggest_exclusions(clean.limit(0), files).isEmpty()
