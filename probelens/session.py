"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local-mode session names none, a fresh local folder is created and set as
    the checkpoint folder, so that ``DataFrame.checkpoint`` and the jobs' working tables
    have a place to go. On a cluster the setting must point at shared storage; a
    machine-local folder would be lost with its executor, so its absence is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="probelens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/probelens/{name}/{uuid.uuid4().hex}"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted on at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that its row count is bounded.

    Beyond the bound the frame is returned unchanged and the join falls back to a
    shuffle join (which adaptive execution may still turn into a broadcast at run time).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_python_code() -> None:
    """Send this package's Python functions to the workers with the task, by value.

    Python code that runs inside tasks (the header binding of the CSV reader, streaming
    batch handlers) then works whether or not the package is installed on the workers.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["probelens"])


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other paths are returned unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
