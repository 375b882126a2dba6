"""Whole rows are moved through shuffles once and in short form."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from probelens.functions.hex_text import pack_hex, unpack_hex
from probelens.operators import cleaning
from probelens.plans import jobs
from probelens.schema import PROBE_SCHEMA


def test_hex_texts_are_halved_and_all_texts_come_back(spark):
    texts = ["00ff", "", None, "abc", "ABCD", "0g", "é", " 00", "00" * 500]  # made-up element texts
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, dot11elt string")
    packed = pack_hex(df)
    assert packed.where("i = 8").select(F.length("dot11elt.data"), "dot11elt.text").first() == (500, None)
    assert [r.dot11elt for r in unpack_hex(packed).orderBy("i").collect()] == texts


def _wide_exchanges(df):
    """Shuffles in the main plan that carry the element texts."""
    plan = df._jdf.queryExecution().executedPlan()
    found, nodes = 0, [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        found += node.nodeName() == "Exchange" and "dot11elt" in node.output().toString()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_sorted_clean_rows_are_moved_once(spark, sf0001):
    df = jobs.sort_by_time(spark, sf0001)
    assert _wide_exchanges(df) == 1
    times = [(r.datetime, r.capture_file, r.line_no) for r in df.select("datetime", "capture_file", "line_no").collect()]
    assert times == sorted(times)


def test_first_rows_of_new_keys_are_moved_once(spark):
    # Made-up frames: a key that is known already, one without a sender that is, and two new ones.
    rows = [("a", 1, "s1", 1), ("a", 2, None, 1), ("a", 4, "s1", 2), ("a", 3, "s1", 2), ("a", 5, "", 1)]
    frames = spark.createDataFrame([(*r[:3], datetime(2025, 9, r[3]), "00ff") for r in rows], "capture_file string, line_no long, src string, datetime timestamp_ntz, dot11elt string")
    earlier = frames.where("line_no < 3").select("src", "datetime")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = cleaning.first_new_rows(frames, earlier)
        assert _wide_exchanges(new) == 1
        assert sorted(r.line_no for r in new.collect()) == [3, 5]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_copied_lines_are_counted_as_whole_rows(spark, monkeypatch):
    # Made-up frames: one line loaded three times, one later line of the same key, one line of its own.
    line = ("a.csv", 1, "2025-09-01 10:00:00", "s1", "00ff", -50.0)
    rows = [line, line, line, ("a.csv", 2, *line[2:]), ("a.csv", 3, line[2], "s2", *line[4:])]
    frames = spark.createDataFrame(rows, "capture_file string, line_no long, datetime string, src string, dot11elt string, rssi double")
    frames = frames.select(*[F.col(f.name) if f.name in frames.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PROBE_SCHEMA.fields])
    counted, count_copies = [], cleaning.count_copies
    monkeypatch.setattr(cleaning, "count_copies", lambda df: counted.append(df.count()) or count_copies(df))
    found = cleaning.label_rejections(frames, spark.createDataFrame([], "mac string"))
    assert sorted((r.line_no, r.reason or "kept", r.dot11elt) for r in found.collect()) == [
        (1, "duplicate", "00ff"), (1, "duplicate", "00ff"), (1, "kept", "00ff"), (2, "duplicate", "00ff"), (3, "kept", "00ff"),
    ]
    assert counted == [3]
