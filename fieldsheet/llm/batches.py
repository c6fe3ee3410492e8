"""Smaller batches of rows for Python workers that hold whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send workers at most ``rows`` rows at a time in queries that run within the ``with`` block.

    The caller's setting comes back afterwards. Spark reads the setting when a query starts, so a
    result must be written within the block to profit.
    """
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)
