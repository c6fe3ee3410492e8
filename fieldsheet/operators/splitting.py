"""Train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsheet.functions.names import as_col


def hash_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """A bucket in ``[0, buckets)`` from the key alone.

    The first 8 hex digits of MD5('<seed>:<key>') read as an unsigned integer,
    modulo ``buckets``. It depends on neither partitioning nor row order, so every
    copy of a key lands in the same bucket on every run and engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def is_test_row(key: Column | str, seed: int = 12345, test_fraction: float = 0.2, buckets: int = 100) -> Column:
    """True for the rows of the test side of a keyed split."""
    return hash_bucket(key, seed, buckets) >= round(buckets * (1.0 - test_fraction))


def keyed_split(df: DataFrame, key: str, seed: int = 12345, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint, together every row, and reproducible from the key."""
    flag = is_test_row(key, seed, test_fraction)
    return df.filter(~flag), df.filter(flag)


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 12345) -> list[DataFrame]:
    """Seeded random split for tables without a key (``DataFrame.randomSplit``).

    The sides are disjoint and cover every row; which row lands where depends on
    how the input is partitioned.
    """
    return df.randomSplit(list(weights), seed)
