import hashlib

from pyspark.sql import functions as F

from probelens.functions import WHITESPACE, fingerprint_hash, fingerprint_key


def _key_and_hash(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.select(fingerprint_key(df).alias("k"), fingerprint_hash(fingerprint_key(df)).alias("h")).collect()


SCHEMA = "src_vendor string, oui string, randomized long, ch_freq long, seq_num long, fcfield string, dot11elt string"


def test_known_vectors(spark):
    # Made-up frame fields: an example row, padded variants and missing fields.
    rows = [
        ("acme", "02:00:00", 1, 2412, 17, "ff", "elt1"),
        ("  acme\t", " 02:00:00 ", 1, 2412, 17, "ff ", "　elt1"),
        ("acme", None, 1, 2412, 17, "ff", "elt1"),
        ("acme", "   ", 1, 2412, 17, "ff", "elt1"),
        (None, None, None, None, None, None, None),
    ]
    got = _key_and_hash(spark, rows, SCHEMA)
    assert [(r.k, r.h) for r in got] == [
        ("acme_02:00:00_1_2412_17_ff_elt1", "865961845febc3b4"),
        ("acme_02:00:00_1_2412_17_ff_elt1", "865961845febc3b4"),
        ("acme_1_2412_17_ff_elt1", "aa84474435482caa"),
        ("acme__1_2412_17_ff_elt1", "70579700809d0029"),
        ("", "e3b0c44298fc1c14"),
    ]


def test_boolean_and_double_rendering(spark):
    schema = "src_vendor string, oui string, randomized boolean, ch_freq double, seq_num long, fcfield string, dot11elt string"
    got = _key_and_hash(spark, [("acme", "02:00:00", True, 2412.0, 17, "ff", "elt1")], schema)
    assert got[0].k == "acme_02:00:00_True_2412.0_17_ff_elt1"


def test_missing_columns_are_skipped(spark):
    df = spark.createDataFrame([(17,)], "seq_num long")
    assert df.select(fingerprint_key(df)).first()[0] == "17"


def test_whitespace_matches_python_isspace():
    assert sorted(WHITESPACE) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


def test_hash_matches_hashlib_on_non_ascii(spark):
    key = "Zhèngyuan Devices_ØRE_1_5180"
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(fingerprint_hash(F.col("k"))).first()[0] == hashlib.sha256(key.encode()).hexdigest()[:16]


def test_inner_whitespace_and_case_kept(spark):
    rows = [("Brindle & Moss", "AA:BB:CC", 0, 5180, None, "", "x")]
    got = _key_and_hash(spark, rows, SCHEMA)
    assert got[0].k == "Brindle & Moss_AA:BB:CC_0_5180__x"
