"""Row filters and the counts read from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_int
from fieldsheet.functions.names import col_ref
from fieldsheet.functions.predicates import is_null_or_empty
from fieldsheet.operators.rows import struct_rows


def filter_less_than(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Rows whose text column, read as an integer, is below ``bound``.

    NULL and text that does not parse drop out; the rows keep every column.
    """
    return df.filter(parse_int(col_ref(column)) < bound)


def filter_equals_and_less_than(df: DataFrame, code_column: str, code: str, bound_column: str, bound: int) -> DataFrame:
    """Rows whose code column equals ``code`` exactly and whose bound column, read as
    an integer, is below ``bound``; NULL never matches either side."""
    return df.filter((col_ref(code_column) == F.lit(code)) & (parse_int(col_ref(bound_column)) < bound))


def count_equals_and_less_than(
    df: DataFrame, code_column: str, codes: Iterable[str], bound_column: str, bound: int
) -> DataFrame:
    """Per code: rows whose code column equals it exactly and whose bound column is below ``bound``.

    One aggregate answers every code. Columns ``code``, ``n``.
    """
    codes = list(dict.fromkeys(codes))
    below = parse_int(col_ref(bound_column)) < bound
    code_col = col_ref(code_column)
    counts = df.agg(*[F.count_if((code_col == F.lit(c)) & below).alias(f"_{i}") for i, c in enumerate(codes)])
    return struct_rows(counts, [{"code": F.lit(c), "n": F.col(f"_{i}")} for i, c in enumerate(codes)])


def null_or_empty_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per text column, rows that are NULL or exactly ''; one read for all columns.

    Columns ``column_name``, ``n``. By default every string column is audited.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    columns = list(columns)
    counts = df.agg(*[F.count_if(is_null_or_empty(col_ref(c))).alias(f"_{i}") for i, c in enumerate(columns)])
    return struct_rows(counts, [{"column_name": F.lit(c), "n": F.col(f"_{i}")} for i, c in enumerate(columns)])


def filter_contains(lines: DataFrame, needle: str, column: str = "value") -> DataFrame:
    """Lines holding ``needle`` as a literal, case-sensitive substring."""
    return lines.filter(col_ref(column).contains(F.lit(needle)))
