import os

from probelens.operators import cleaning
from probelens.schema import SCAN_SCHEMA
from probelens.sources.capture_csv import list_capture_files, read_capture_csv, read_capture_dir, union_by_name


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_columns_bind_by_each_files_header(spark, scratch):
    _write(scratch, "a.csv", "idx;src\n1;p\n")
    _write(scratch, "b.csv", "src;idx\nq;2\n")
    _write(scratch, "c.csv", "idx\n3\n")
    rows = sorted((r.idx, r.src) for r in read_capture_dir(spark, scratch).collect())
    assert rows == [(1, "p"), (2, "q"), (3, None)]


def test_only_csv_files_directly_in_folder_in_name_order(spark, scratch):
    _write(scratch, "b.csv", "idx\n1\n")
    _write(scratch, "a.csv", "idx\n1\n")
    _write(scratch, "notes.txt", "idx\n1\n")
    os.makedirs(os.path.join(scratch, "sub"))
    _write(os.path.join(scratch, "sub"), "c.csv", "idx\n1\n")
    assert [p.rsplit("/", 1)[1] for p in list_capture_files(spark, scratch)] == ["a.csv", "b.csv"]


def test_first_file_wins_duplicate_key(spark, scratch):
    # Made-up lines: the same sender and time in two files.
    _write(scratch, "b.csv", "datetime;src;rssi\n2024-01-01 10:00:00;A;-10\n")
    _write(scratch, "a.csv", "datetime;src;rssi\n2024-01-01 10:00:00;A;-20\n")
    kept = cleaning.dedup_keep_first(cleaning.drop_null_timestamp(read_capture_dir(spark, scratch))).collect()
    assert [(r.capture_file, r.rssi) for r in kept] == [("a.csv", -20.0)]


def test_quoting_null_tokens_and_line_numbers(spark, scratch):
    # Made-up capture lines with quoted separators, a quoted line break and NA spellings.
    _write(scratch, "q.csv", 'src;src_vendor;dot11elt\n"a""b;c";NA;x\n"multi\nline";  pad ;\n;nan;"y"\n')
    rows = sorted(read_capture_dir(spark, scratch).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.src, r.src_vendor, r.dot11elt) for r in rows] == [
        (1, 'a"b;c', None, "x"),
        (2, "multi\nline", "  pad ", None),
        (3, None, None, "y"),
    ]


def test_empty_folder_and_no_csv_give_empty_schema(spark, scratch):
    assert read_capture_dir(spark, scratch).schema == SCAN_SCHEMA
    assert read_capture_dir(spark, os.path.join(scratch, "missing")).count() == 0
    _write(scratch, "x.txt", "idx\n1\n")
    assert read_capture_dir(spark, scratch).count() == 0
    assert read_capture_csv(spark, []).schema == SCAN_SCHEMA


def test_files_with_many_columns_keep_their_last_ones(spark, scratch):
    extra = ";".join(f"x{i}" for i in range(70))
    _write(scratch, "wide.csv", f"idx;{extra};src\n7;{extra};s1\n")  # made-up columns between the known ones
    _write(scratch, "narrow.csv", "src;idx\ns2;8\n")
    assert {(r.capture_file, r.idx, r.src) for r in read_capture_dir(spark, scratch).collect()} == {
        ("wide.csv", 7, "s1"), ("narrow.csv", 8, "s2"),
    }


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([("f", 1, "s1", 7)], "capture_file string, line_no long, src string, seq_num long")
    b = spark.createDataFrame([(2, "f", "s2")], "line_no long, capture_file string, src string")
    rows = sorted((r.line_no, r.src, r.seq_num) for r in union_by_name([b, a]).collect())
    assert rows == [(1, "s1", 7), (2, "s2", None)]


def test_tables_from_an_empty_scan_are_empty(spark, scratch):
    from probelens.operators import buckets

    scan = read_capture_dir(spark, scratch)
    excluded = spark.createDataFrame([], "mac string")
    fp = cleaning.fingerprinted_clean_probes(scan, excluded)
    assert fp.count() == 0
    assert buckets.occupancy_features(fp).count() == 0
    assert buckets.hourly_device_activity(fp).count() == 0


def test_large_file_split_across_tasks_keeps_line_order(spark, scratch):
    # Made-up capture lines, enough to span many small file splits.
    lines = "".join(f"{i};2025-09-01 10:00:{i % 60:02d};s{i}\n" for i in range(1, 3001))
    _write(scratch, "big.csv", "idx;datetime;src\n" + lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_capture_csv(spark, list_capture_files(spark, scratch), multi_line=False)
        rows = df.select("line_no", "idx", "src").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3000
    assert all(r.line_no == r.idx and r.src == f"s{r.idx}" for r in rows)
