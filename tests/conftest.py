"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["bird_measurements", "passenger_manifest", "text_files", "measurement_ranges"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fieldsheet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9):
    """Compare a Spark result with a DuckDB query as multisets, floats approximately."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    cols = spark_df.columns
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    g, w = rows_of(got), rows_of(want)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y, name in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6), (name, a, b)
            else:
                assert x == y, (name, a, b)
