"""Named parquet tables under one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASUREMENTS = "bird_measurements"
MANIFEST = "passenger_manifest"
TEXT_FILES = "text_files"
RANGES = "measurement_ranges"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps projection and filter pushdown, so later ``select``/``filter``
    calls reach the scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))
