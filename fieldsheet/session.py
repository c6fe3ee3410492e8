"""Session helpers: where a job may write intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Tables written by :func:`materialize` while :func:`last_table` is at work.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for checkpoints and intermediate tables.

    The directory comes from ``spark.checkpoint.dir``. On a cluster it must be set to a
    directory every executor can reach; a job refuses to guess one. Only a local-mode
    session without the setting gets a fresh private temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a directory shared by all executors")
    root = tempfile.mkdtemp(prefix="fieldsheet-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint directory for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session on the same cluster with the settings of ``spark`` and these, which ``spark`` itself doesn't get."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would use for it, for writers other than Spark's."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri().toString()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint directory and read it back.

    This cuts the lineage: later passes (an optimiser's iterations, a second use of
    a sorted order) and any lost executor read the written table instead of
    recomputing the plan, and the plan runs once. The read-back splits by file
    size, so its partitioning follows the data volume.
    """
    path = scratch_path(df.sparkSession, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote."""
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)


def last_table(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, like :func:`materialize`, and drop the tables that it wrote on the way.

    For a job whose small result rests on large intermediate tables.
    """
    token = _temporary.set([])
    try:
        result = build()
        path = scratch_path(result.sparkSession, name)
        result.write.parquet(path)
        for table in _temporary.get():
            _remove(result.sparkSession, table)
    finally:
        _temporary.reset(token)
    if (outer := _temporary.get()) is not None:
        outer.append(path)
    return result.sparkSession.read.parquet(path)


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`materialize` for a job that ends in a small result: the table goes when the block ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        _remove(spark, path)
