"""Readings that were implausible when they were taken, set aside for rechecking.

Ranges are revised over the years. A reading is judged by the revision in force when the
bird was measured, so a later revision never changes the verdict on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_float
from fieldsheet.functions.names import col_ref
from fieldsheet.operators.asof import join_in_force
from fieldsheet.operators.rows import struct_rows
from fieldsheet.plans import sqltext as _q
from fieldsheet.plans.measurements import MEASUREMENT_COLUMNS
from fieldsheet.session import scratch_path, scratch_table
from fieldsheet.sources.tables import MEASUREMENTS, RANGES, read_table

RANGE = "struct<range_id: bigint, lowest: int, highest: int>"


def range_states(ranges: DataFrame) -> DataFrame:
    """The ranges of all measurements in force from each time at which any was stated.

    Columns ``since`` and, for each measurement, its range or NULL. Of revisions stated at
    the same time the greatest range_id holds. A table of revisions is small beside the
    sheets, so one task orders it.
    """
    revision = F.struct("range_id", F.col("lowest").cast("int"), F.col("highest").cast("int"))
    stated = ranges.groupBy(F.col("stated_at").alias("since")).agg(
        *[F.max(F.when(F.col("measurement") == c, revision)).cast(RANGE).alias(c) for c in MEASUREMENT_COLUMNS]
    )
    so_far = Window.orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    return stated.select("since", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in MEASUREMENT_COLUMNS])


def judge_readings(sheets: DataFrame, ranges: DataFrame) -> DataFrame:
    """The sheets with ``in_force`` (each measurement's range when the bird was measured) and
    ``readings`` (the parsed values; NULL where there is none)."""
    values = [F.when(~F.isnan(parse_float(F.col(c))), parse_float(F.col(c))).alias(c) for c in MEASUREMENT_COLUMNS]
    judged = join_in_force(sheets, "observed_at", range_states(ranges), "since", "in_force")
    return judged.withColumn("readings", F.struct(*values))


def _implausible(name: str) -> Column:
    value, allowed = F.col(f"readings.{name}").cast("double"), F.col(f"in_force.{name}")
    return F.coalesce((value < allowed["lowest"]) | (value > allowed["highest"]), F.lit(False))


def implausible_readings(judged: DataFrame) -> DataFrame:
    """One row for each reading outside its range in force, with that range."""
    rows = [
        {"column_name": F.lit(c), "reading": F.col(f"readings.{c}")}
        | {k: F.col(f"in_force.{c}.{k}") for k in ("range_id", "lowest", "highest")}
        | {"found": _implausible(c)}
        for c in MEASUREMENT_COLUMNS
    ]
    entries = F.array(*[F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows])
    found = judged.select("sample_id", "observed_at", F.inline(F.filter(entries, lambda r: r["found"])))
    return found.select("sample_id", "column_name", "observed_at", "reading", "range_id", "lowest", "highest")


def quarantine_measurements(sheets: DataFrame, ranges: DataFrame, output_dir: str) -> list[str]:
    """Write ``quarantined``, ``measurements`` and ``not_judged`` under ``output_dir``; return their paths.

    ``measurements`` holds the sheets as stored, but with NULL for each quarantined reading.
    ``not_judged`` counts the readings of each measurement for which no range was in force.
    """
    paths = [f"{output_dir}/{name}" for name in ("quarantined", "measurements", "not_judged")]
    with scratch_table(judge_readings(sheets, ranges), "judged-sheets") as judged:
        implausible_readings(judged).write.parquet(paths[0])
        kept = {c: F.when(~_implausible(c), F.col(c)) for c in MEASUREMENT_COLUMNS}
        judged.select(*[kept[c].alias(c) if c in kept else col_ref(c) for c in sheets.columns]).write.parquet(paths[1])
        missed = {c: F.count_if(F.col(f"readings.{c}").isNotNull() & F.col(f"in_force.{c}").isNull()) for c in MEASUREMENT_COLUMNS}
        counts = judged.agg(*[n.alias(c) for c, n in missed.items()])
        struct_rows(counts, [{"column_name": F.lit(c), "n": F.col(c)} for c in missed]).write.parquet(paths[2])
    return paths


def measurement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the range in force when the bird was measured."""
    sheets, ranges = read_table(spark, tables_dir, MEASUREMENTS), read_table(spark, tables_dir, RANGES)
    return spark.read.parquet(quarantine_measurements(sheets, ranges, scratch_path(spark, "quarantine"))[0])


# The same result in DuckDB SQL; tests compare.
MEASUREMENT_QUARANTINE_SQL = (
    "WITH r AS ("
    + " UNION ALL ".join(
        f"SELECT sample_id, '{m}' AS column_name, observed_at, {m} AS reading FROM ({_q.CAST_MEASUREMENTS}) WHERE NOT isnan({m})"
        for m in MEASUREMENT_COLUMNS
    )
    + "), s AS (SELECT * FROM measurement_ranges QUALIFY row_number() OVER (PARTITION BY measurement, stated_at ORDER BY range_id DESC) = 1) "
    "SELECT r.sample_id, r.column_name, r.observed_at, r.reading, s.range_id, CAST(s.lowest AS INTEGER) AS lowest, "
    "CAST(s.highest AS INTEGER) AS highest FROM r ASOF JOIN s ON r.column_name = s.measurement AND r.observed_at >= s.stated_at "
    "WHERE r.reading < s.lowest OR r.reading > s.highest"
)
