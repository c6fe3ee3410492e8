"""Profiles: counts, cardinalities, frequencies, summaries, modes and audits.

Each profile answers all of its columns from one scan. Frequencies go through a
hash aggregate with a map-side partial step, so a value that holds a large share
of the rows costs one partial row per task, not a hot shuffle partition. "Pick one
row per group" steps use ``min(struct(...))``, which also aggregates partially,
instead of windows that would gather a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsheet.functions.names import col_ref
from fieldsheet.functions.predicates import is_blank
from fieldsheet.operators.rows import struct_rows

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as a one-row table ``n``; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL once, no order."""
    return df.select(col_ref(column)).distinct()


def _distinct_with_null(c: Column) -> Column:
    """Exact distinct values of ``c`` with NULL counting as one value."""
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0)).cast("bigint")


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """One row ``n_distinct``: distinct values of ``column``, NULL counting as one."""
    return df.agg(_distinct_with_null(col_ref(column)).alias("n_distinct"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_value_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per stored value of one column, typed: ``(v, n)``; NULL is a group."""
    return df.groupBy(col_ref(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def column_summaries(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Per column: ``column_name, n_rows, n_null, n_distinct`` (NULL counting as one).

    Each column is its own branch: the scan reads that column alone, and the
    value counts are partially aggregated before the shuffle, so a hot value costs
    one row per task. The branches run as one job.
    """
    parts = []
    for name in columns:
        counts = column_value_counts(df, name)
        parts.append(
            counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
                F.count(F.lit(1)).alias("n_distinct"),
            ).select(F.lit(name).alias("column_name"), "n_rows", "n_null", "n_distinct")
        )
    return _union_all(parts)


def cardinality_profile(df: DataFrame, columns: Iterable[str], counts: DataFrame | None = None) -> DataFrame:
    """Per column, exact distinct values (NULL counting as one), all in one job.

    Columns ``column_name``, ``n_distinct``. Sentinels are values like any other.
    ``counts``: the columns' :func:`long_value_counts`, if at hand; the rows are then not read again.
    """
    if counts is None:
        return column_summaries(df, columns).select("column_name", "n_distinct")
    columns = list(columns)
    distinct = counts.agg(*[F.count_if(F.col("column_name") == c).alias(f"_{i}") for i, c in enumerate(columns)])
    return struct_rows(distinct, [{"column_name": F.lit(c), "n_distinct": F.col(f"_{i}")} for i, c in enumerate(columns)])


def value_counts(df: DataFrame, column: str, value: str = "value", count: str = "n") -> DataFrame:
    """Frequency table of one column; NULL is a group of its own."""
    return df.groupBy(col_ref(column).alias(value)).agg(F.count(F.lit(1)).alias(count))


def long_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Stack text columns into ``(column_name, value)``, one row per input cell."""
    columns = list(columns)
    return df.select(*[col_ref(c) for c in columns]).unpivot([], columns, "column_name", "value")


def long_value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Frequencies of several text columns from one scan: ``(column_name, value, n)``."""
    return long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Per ``column_name``, the value with the largest ``n``; ties to the smallest
    value by code point, NULL after every text."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNull().alias("is_null"), F.col("value")))
    return counts.groupBy("column_name").agg(best.alias("b")).select(
        "column_name",
        F.col("b.value").alias("mode"),
        F.col("b.is_null").alias("mode_is_null"),
        (-F.col("b.neg_n")).alias("n"),
    )


def column_modes(
    df: DataFrame,
    columns: Iterable[str],
    exclude: Iterable[str] = (),
    skip_null: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Most frequent value of each column: ``(column_name, mode, mode_is_null, n)``.

    NULL and every value compete unless ``skip_null`` or ``exclude`` remove them.
    Ties go to the smallest value by code point, NULL last. A column with no
    candidate gets no row. ``counts``: the columns' :func:`long_value_counts`, if at hand;
    the rows are then not read again.
    """
    counts = long_value_counts(df, columns) if counts is None else counts
    exclude = list(exclude)
    if exclude:
        counts = counts.filter(~F.col("value").isin(exclude) | F.col("value").isNull())
    if skip_null:
        counts = counts.filter(F.col("value").isNotNull())
    return _most_frequent(counts)


def top_value(df: DataFrame, column: str) -> DataFrame:
    """The single most frequent value of ``column`` and its count, as one row.

    NULL competes as a value; ties by code point, NULL last. An empty table gives
    no row.
    """
    counts = value_counts(df, column, "value", "n")
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNull().alias("is_null"), F.col("value")))
    return (
        counts.agg(best.alias("b"))
        .filter(F.col("b").isNotNull())
        .select(F.col("b.value").alias(column), (-F.col("b.neg_n")).alias("n"))
    )


def describe_summary(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Typed summary, one row per column, from one aggregate.

    ``n`` counts non-NULL values (NaN included). Numeric columns get ``mean``,
    sample ``stddev`` (NULL below two values), ``min_num`` and ``max_num`` over
    non-NULL, non-NaN values as doubles. Text columns get ``min_text`` and
    ``max_text`` in code point order. Fields that do not apply are NULL.
    """
    columns = list(columns)
    aggs, rows = [], []
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    for i, name in enumerate(columns):
        c = col_ref(name)
        dtype = df.schema[name].dataType
        aggs.append(F.count(c).alias(f"n{i}"))
        row = {"column_name": F.lit(name), "n": F.col(f"n{i}")}
        if isinstance(dtype, _NUMERIC):
            v = (F.when(~F.isnan(c), c) if isinstance(dtype, _FRACTIONAL) else c).cast("double")
            aggs += [
                F.avg(v).alias(f"a{i}"),
                F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"),
                F.max(v).alias(f"hi{i}"),
            ]
            row.update(mean=F.col(f"a{i}"), stddev=F.col(f"s{i}"), min_num=F.col(f"lo{i}"), max_num=F.col(f"hi{i}"))
            row.update(min_text=none_s, max_text=none_s)
        else:
            t = c.cast("string")
            aggs += [F.min(t).alias(f"lo{i}"), F.max(t).alias(f"hi{i}")]
            row.update(mean=none_d, stddev=none_d, min_num=none_d, max_num=none_d)
            row.update(min_text=F.col(f"lo{i}"), max_text=F.col(f"hi{i}"))
        rows.append(row)
    return struct_rows(df.agg(*aggs), rows)


def null_counts(df: DataFrame) -> DataFrame:
    """For every column: ``(column_name, data_type, n_null)``, one read for all.

    ``data_type`` is Spark's simple type name. Only SQL NULL counts: NaN, '' and
    sentinel strings are values.
    """
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(col_ref(f.name).isNull()).alias(f"_{i}") for i, f in enumerate(fields)])
    return struct_rows(
        agg,
        [
            {"column_name": F.lit(f.name), "data_type": F.lit(f.dataType.simpleString()), "n_null": F.col(f"_{i}")}
            for i, f in enumerate(fields)
        ],
    )


# The kinds of missing marker a text column can hold, as counted by marker_counts.
MISSING_MARKERS: Mapping[str, Callable[[Column], Column]] = {
    "n_null": lambda c: c.isNull(),
    "n_empty": lambda c: c == "",
    "n_blank": is_blank,
    "n_na": lambda c: c == "NA",
    "n_dot": lambda c: c == ".",
}


def marker_counts(
    df: DataFrame, columns: Iterable[str], markers: Mapping[str, Callable[[Column], Column]] = MISSING_MARKERS
) -> DataFrame:
    """Per column, the rows holding each kind of missing marker, in one aggregate.

    Columns ``column_name`` then one count per marker name.
    """
    columns = list(columns)
    aggs, rows = [], []
    for i, name in enumerate(columns):
        c = col_ref(name)
        row = {"column_name": F.lit(name)}
        for j, (label, pred) in enumerate(markers.items()):
            aggs.append(F.count_if(pred(c)).alias(f"_{i}_{j}"))
            row[label] = F.col(f"_{i}_{j}")
        rows.append(row)
    return struct_rows(df.agg(*aggs), rows)


def _shown(df: DataFrame, name: str, value: Column) -> Column:
    """A value as text; timestamps as 'yyyy-MM-dd HH:mm:ss' in UTC whatever the session time zone."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.TimestampType):
        tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        utc = value if tz in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(value, tz)
        return F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def full_column_profile(df: DataFrame) -> DataFrame:
    """One-job profile of every column.

    ``n_rows``, ``n_null``, ``n_empty`` (rows exactly ''; 0 for non-text columns),
    ``n_distinct`` (NULL counting as one), ``top_value`` (most frequent non-NULL
    value as text, ties to the smallest text) and ``top_n``. Every answer for a
    column is read from that column's value counts, one branch per column.
    """
    parts = []
    for name in df.columns:
        counts = column_value_counts(df, name)
        is_text = isinstance(df.schema[name].dataType, T.StringType)
        empty = F.sum(F.when(F.col("v") == "", F.col("n"))) if is_text else F.lit(0)
        top = F.min(
            F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), _shown(df, name, F.col("v")).alias("shown")))
        )
        parts.append(
            counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
                F.coalesce(empty, F.lit(0)).cast("bigint").alias("n_empty"),
                F.count(F.lit(1)).alias("n_distinct"),
                top.alias("top"),
            ).select(
                F.lit(name).alias("column_name"),
                "n_rows",
                "n_null",
                "n_empty",
                "n_distinct",
                F.col("top.shown").alias("top_value"),
                (-F.col("top.neg_n")).alias("top_n"),
            )
        )
    return _union_all(parts)
