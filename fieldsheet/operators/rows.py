"""Turning one-row aggregates into long tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def struct_rows(df: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Emit, for each input row, one output row per mapping in ``rows``.

    Used after a global aggregate: many statistics computed in one pass become a
    long table without another scan. Every mapping must have the same keys and
    compatible types.
    """
    return df.select(F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows])))
