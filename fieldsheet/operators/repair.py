"""Missing-value repair: constants, column means, value maps and column modes.

Fitting reads the table once and brings only the fitted values (one number or one
value per column) to the driver, as Spark ML's own imputers do; applying them is a
single projection with those values as literals, so it needs no join and keeps
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsheet.functions.names import col_ref
from fieldsheet.operators.profiling import column_modes

# The sentinels that stand for a missing category on the field sheets.
CATEGORY_SENTINELS = ("NA", ".")


def _is_gap(df: DataFrame, name: str):
    c = col_ref(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_gaps(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by a value per column.

    Each value is cast to its column's type first (43.922 in a FLOAT column is
    43.922000885009766). A value of None leaves the column unchanged.
    """
    return df.withColumns(
        {
            c: F.when(_is_gap(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(col_ref(c))
            for c, v in values.items()
            if v is not None
        }
    )


@dataclass(frozen=True)
class MeanFill:
    """Fitted fill values: each column's mean over non-NULL, non-NaN values."""

    values: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return fill_gaps(df, self.values)


def fit_mean_fill(df: DataFrame, columns: Iterable[str], scale: int | None = None) -> MeanFill:
    """Means of numeric columns from one aggregate; ``scale`` rounds them (half up).

    The mean is stored in the column's own type, as the fill will be. A column
    without any value gets None and is left alone.
    """
    columns = list(columns)
    aggs = []
    for i, name in enumerate(columns):
        c = col_ref(name)
        dtype = df.schema[name].dataType
        v = F.when(~F.isnan(c), c) if isinstance(dtype, (T.FloatType, T.DoubleType)) else c
        m = F.avg(v.cast("double"))
        if scale is not None:
            m = F.round(m, scale)
        aggs.append(m.cast(dtype).alias(f"_{i}"))
    row = df.agg(*aggs).first()
    return MeanFill({c: row[f"_{i}"] for i, c in enumerate(columns)})


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of a text column by a map; exact and case-sensitive.

    NULL and values not in the map stay unchanged.
    """
    return df.na.replace(dict(mapping), subset=[column])


@dataclass(frozen=True)
class ModeRepair:
    """Fitted replacement per column: sentinels become that column's mode."""

    modes: dict[str, str | None]
    sentinels: tuple[str, ...] = CATEGORY_SENTINELS

    def transform(self, df: DataFrame) -> DataFrame:
        sentinels = list(self.sentinels)
        return df.withColumns(
            {
                c: F.when(col_ref(c).isin(sentinels), F.lit(m)).otherwise(col_ref(c))
                for c, m in self.modes.items()
                if m is not None
            }
        )


def fit_mode_repair(
    df: DataFrame,
    columns: Iterable[str],
    sentinels: Iterable[str] = CATEGORY_SENTINELS,
    counts: DataFrame | None = None,
) -> ModeRepair:
    """Per column, the most frequent value among non-NULL, non-sentinel values.

    Ties go to the smallest value by code point. A column with no valid value maps
    to None and is left unchanged. One scan answers every column, or none if the
    columns' value ``counts`` are given.
    """
    columns, sentinels = list(columns), tuple(sentinels)
    modes = column_modes(df, columns, exclude=sentinels, skip_null=True, counts=counts)
    found = {r["column_name"]: r["mode"] for r in modes.collect()}
    return ModeRepair({c: found.get(c) for c in columns}, sentinels)
