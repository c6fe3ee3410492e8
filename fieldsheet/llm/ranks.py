"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: list[str], spread: str, order: list[str], value: Column, name: str, bits: int
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in each group.

    Rows are ordered by ``spread``, a column of evenly spread 64-bit hashes, then by
    ``order``. Each group is cut into ``2**bits`` ranges of that hash. Only a range is
    sorted within one task; the ranges before it enter as one summed row each. Group
    columns and ``spread`` must not be NULL.
    """
    cut, total, before, inside = "_rt_range", "_rt_total", "_rt_before", "_rt_inside"
    tagged = df.withColumn(cut, F.shiftright(F.col(spread), 64 - bits))
    sums = tagged.groupBy(*group, cut).agg(F.sum(value).alias(total))
    earlier = Window.partitionBy(*group).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, cut, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(*group, cut).orderBy(spread, *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn(inside, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, [*group, cut])
        .withColumn(name, F.col(inside) + F.col(before))
        .drop(cut, inside, before)
    )


def range_bits(rows: int, per_range: int = 50_000) -> int:
    """Bits for ``running_total`` that leave about ``per_range`` rows in a range."""
    return max(1, (max(rows, 1) // per_range).bit_length())


def row_identity(*columns: str) -> Column:
    """A 64-bit hash that tells rows apart by these columns; NULL differs from every value."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])
