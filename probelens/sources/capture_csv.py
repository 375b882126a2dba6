"""Reader for capture CSV files: ';'-separated, '.' decimal point, one header per file.

Sensor firmware versions write their columns in different orders, and one version has
no ``seq_num``, so columns must be bound by each file's own header name, never by
position. Spark's CSV reader binds every file to one header, so the files are read
without headers as positional text columns and each row is bound by the header its
file starts with, entirely in JVM expressions. Data lines are numbered 1, 2, ... in
file order from each split's row count and first row id, so even a single huge file
can be read by many tasks (with ``multi_line=False``) without losing its line order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelens.schema import CAPTURE_FIELDS, CSV_HEADER_NAMES, SCAN_SCHEMA
from probelens.session import checkpoint_root, maybe_broadcast

# Field texts that read as missing values: the common spellings of a missing value in CSV exports.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns read at first; files with more are read again with twice as many (parsing cost grows with this width).
COLUMNS = 32

# Most file splits whose offsets and headers (about 1 kB each) are broadcast; beyond
# that the rows are joined with them by shuffle.
SPLIT_BROADCAST_MAX_ROWS = 50_000

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "encoding": "UTF-8"}


def list_capture_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside ``folder``, sorted by file name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s for s in fs.listStatus(path) if s.isFile() and s.getPath().getName().endswith(".csv")]
    found.sort(key=lambda s: s.getPath().getName())
    return [s.getPath().toString() for s in found]


def _typed(text: DataFrame) -> DataFrame:
    """Missing-value spellings to NULL, then the declared column types."""
    names = [f.name for f in SCAN_SCHEMA.fields]
    present = text.select(
        *[F.col(n) if n in ("capture_file", "line_no") else F.when(~F.col(n).isin(NULL_TOKENS), F.col(n)).alias(n)
          for n in names]
    )
    cols = []
    for f in SCAN_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.LongType) and f.name != "line_no":
            as_double = c.try_cast("double")
            c = F.coalesce(c.try_cast("bigint"), F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))
        elif isinstance(f.dataType, T.DoubleType):
            c = c.try_cast("double")
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return present.select(*cols)


def read_capture_csv(
    spark: SparkSession, paths: Sequence[str], columns: int = COLUMNS, multi_line: bool = True
) -> DataFrame:
    """Rows of the given capture files: capture_file, line_no and the capture columns.

    Columns are bound by each file's header; a column a file lacks is NULL, columns the
    table does not know are dropped. No files gives an empty table of the same schema.

    The files are scanned as positional text columns. One small aggregate gives, per
    file split, its row count, its first row id and its first row (for a file's first
    split: the header); a running sum over each file's splits turns those into line
    offsets. Rows are then joined with their split's offset and header and bound by
    name in JVM expressions. ``multi_line=True`` reads quoted line breaks correctly but
    keeps each file in one split; ``multi_line=False`` splits large files across tasks
    and requires fields without line breaks.
    """
    if not paths:
        return spark.createDataFrame([], SCAN_SCHEMA)
    positional = [f"_c{i}" for i in range(columns)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in positional])
    options = {**CSV_OPTIONS, "multiLine": "true" if multi_line else "false"}
    raw = spark.read.options(**options).schema(schema).csv(list(paths)).select(
        F.col("_metadata.file_name").alias("capture_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.array(*positional).alias("_cells"),
    )
    checkpoint_root(spark)
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_id").alias("_first_id"),
        F.min_by(F.col("_cells"), F.col("_id")).alias("_first_row"),
    ).checkpoint()
    if not splits.where((F.col("_block") == 0) & F.element_at("_first_row", -1).isNotNull()).isEmpty():
        return read_capture_csv(spark, paths, 2 * columns, multi_line)
    in_file = Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_header", F.first("_first_row").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    for name, _ in CAPTURE_FIELDS:
        spellings = [csv for csv, table in CSV_HEADER_NAMES.items() if table == name] + [name]
        pos = F.lit(0)
        for spelling in reversed(spellings):
            found = F.array_position(F.col("_header"), F.lit(spelling))
            pos = F.when(found > 0, found).otherwise(pos)
        splits = splits.withColumn(f"_pos_{name}", pos.cast("int"))
    info_columns = ["_path", "_block", "_offset", "_first_id", *[f"_pos_{n}" for n, _ in CAPTURE_FIELDS]]
    split_info = maybe_broadcast(splits.select(*info_columns), max_rows=SPLIT_BROADCAST_MAX_ROWS)
    located = raw.join(split_info, ["_path", "_block"])
    index = F.col("_offset") + F.col("_id") - F.col("_first_id")
    lines = located.withColumn("line_no", index).where(F.col("line_no") > 0)
    bound = [
        F.when(F.col(f"_pos_{n}") > 0, F.try_element_at(F.col("_cells"), F.col(f"_pos_{n}"))).alias(n)
        for n, _ in CAPTURE_FIELDS
    ]
    return _typed(lines.select("capture_file", "line_no", *bound))


def read_capture_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` directly in ``folder`` (none gives an empty table, not an error)."""
    return read_capture_csv(spark, list_capture_files(spark, folder))


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack capture tables whose columns differ in order or presence, aligned by name.

    A column a part lacks is NULL there; the result has the declared scan columns in
    their declared order and types.
    """
    if not parts:
        raise ValueError("union_by_name needs at least one table")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    present = set(stacked.columns)
    return stacked.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCAN_SCHEMA.fields]
    )
