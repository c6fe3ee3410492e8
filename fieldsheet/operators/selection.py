"""Projections: keep, drop, rename and cast columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame

from fieldsheet.functions.names import col_ref


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order; every row stays."""
    return df.select(*[col_ref(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns; absent names are ignored."""
    return df.drop(*list(columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; names absent from the table are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_columns(df: DataFrame, columns: Iterable[str], parse: Callable[[Column], Column]) -> DataFrame:
    """Replace each named column by ``parse(column)`` in one projection, keeping order."""
    return df.withColumns({c: parse(col_ref(c)) for c in columns})
