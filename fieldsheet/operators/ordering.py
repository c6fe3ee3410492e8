"""Ordered results: positions after a global sort, previews and top rows.

A global position (1, 2, 3, ...) is computed without gathering the table into one
task: Spark range-partitions and sorts the rows, each row is tagged with its partition
and its place in it, the tagged rows are written once to the checkpoint directory so
every later read sees the same tags, each partition's row count gives its starting
offset, and the offsets (one row per partition, a bound known in advance)
are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsheet.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the lower 33 bits


def with_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add ``position`` = 1-based rank of each row in the total order ``order``.

    ``order`` must be a total order (break ties explicitly) for positions to be
    reproducible.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_offset") + local + 1).cast("int"))
        .drop("_part", "_offset", "_rid")
    )


def frequency_positions(counts: DataFrame, value: str, count: str = "n", position: str = "position") -> DataFrame:
    """Frequency table in descending count, ties by value (code point order, NULL last)."""
    return with_positions(counts, [F.desc(count), F.asc_nulls_last(value)], position).select(position, value, count)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """A quick look at up to ``n`` rows, unchanged; which rows is not fixed."""
    return df.limit(n)
