"""Bounded-memory estimates for very large tables.

HyperLogLog++ gives distinct counts from a fixed-size sketch per column; a
frequent-items sketch (``approx_top_k``) gives the heaviest values and their counts.
Both merge per-task sketches, so a hot value never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsheet.functions.names import col_ref
from fieldsheet.operators.rows import struct_rows

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.05
# Values tracked by the frequent-items sketch; its count error stays below about
# 3.5 / (tracked values) of the row count, and counts are exact while fewer
# distinct values than that are seen.
TRACKED_ITEMS = 10000


def approx_distinct_counts(df: DataFrame, columns: Iterable[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values per column, one pass: ``(column_name, n_distinct_estimate)``."""
    columns = list(columns)
    agg = df.agg(*[F.approx_count_distinct(col_ref(c), rsd).alias(f"_{i}") for i, c in enumerate(columns)])
    return struct_rows(
        agg, [{"column_name": F.lit(c), "n_distinct_estimate": F.col(f"_{i}")} for i, c in enumerate(columns)]
    )


def approx_distinct_count(df: DataFrame, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``n_distinct_estimate`` for one column."""
    return df.agg(F.approx_count_distinct(col_ref(column), rsd).alias("n_distinct_estimate"))


def approx_top_values(df: DataFrame, column: str, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Up to ``k`` most frequent non-NULL values with estimated counts ``n_estimate``."""
    top = df.filter(col_ref(column).isNotNull()).agg(
        F.call_function("approx_top_k", col_ref(column), F.lit(k), F.lit(tracked)).alias("top")
    )
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("n_estimate"))
