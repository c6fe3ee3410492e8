"""Missing and implausible measurements, estimated from the bird's other measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_float
from fieldsheet.operators.gaussian import expected_values, fit_normal, gap_patterns
from fieldsheet.plans.measurements import MEASUREMENT_COLUMNS
from fieldsheet.plans.sheet_quality import ranges_in_force
from fieldsheet.sources.tables import MEASUREMENTS, RANGES, read_table


def plausible_readings(sheets: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """``sample_id`` and the four measurements as doubles; NULL unless finite and within the stated range."""
    columns = []
    for c in MEASUREMENT_COLUMNS:
        value = parse_float(F.col(c)).cast("double")
        proper = ~F.isnan(value) & (F.abs(value) < float("inf"))
        columns.append(F.when(proper & value.between(*ranges[c]) if c in ranges else proper, value).alias(c))
    return sheets.select("sample_id", *columns)


def estimate_gaps(sheets: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Each row's readings, with every gap filled by what the others let expect.

    The expectation comes from the normal distribution under which all readings are
    likeliest. A measurement without any reading in the table stays NULL.
    """
    readings = plausible_readings(sheets, ranges)
    filled = expected_values(fit_normal(gap_patterns(readings, MEASUREMENT_COLUMNS), MEASUREMENT_COLUMNS))
    return readings.select("sample_id", *[filled.get(c, F.lit(None)).cast("float").alias(c) for c in MEASUREMENT_COLUMNS])


def measurement_gap_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measurements of every sheet row, gaps estimated from the bird's other measurements."""
    return estimate_gaps(read_table(spark, tables_dir, MEASUREMENTS), ranges_in_force(read_table(spark, tables_dir, RANGES)))
