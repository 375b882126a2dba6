"""Readers for the probe tables stored as Parquet under one folder.

Each reader applies the declared schema, so that a column missing from a file reads
as NULL and the plan's column types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelens.schema import CAPTURE_FILES_SCHEMA, EXCLUDED_MACS_SCHEMA, PROBE_SCHEMA, SENSOR_PLACEMENTS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_probe_frames(spark: SparkSession, folder: str) -> DataFrame:
    """``probe_frames``: one row per loaded capture line."""
    return spark.read.schema(PROBE_SCHEMA).parquet(table_path(folder, "probe_frames"))


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """``capture_files``: one row per capture file, with sensor, firmware and header."""
    return spark.read.schema(CAPTURE_FILES_SCHEMA).parquet(table_path(folder, "capture_files"))


def read_excluded_macs(spark: SparkSession, folder: str) -> DataFrame:
    """``excluded_macs``: sender addresses of site computers to leave out."""
    return spark.read.schema(EXCLUDED_MACS_SCHEMA).parquet(table_path(folder, "excluded_macs"))


def read_sensor_placements(spark: SparkSession, folder: str) -> DataFrame:
    """``sensor_placements``: the log of where sensors were put up and taken down."""
    return spark.read.schema(SENSOR_PLACEMENTS_SCHEMA).parquet(table_path(folder, "sensor_placements"))
