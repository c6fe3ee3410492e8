"""Quality of the measurement sheets: late rows, implausible readings, biased observers.

Cleaning keeps readings as typed, however unlikely. These reports show how many lie
outside the range stated for their measurement, who reads high or low, and how long
after the observation rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_float
from fieldsheet.operators.rows import struct_rows
from fieldsheet.plans import sqltext as _q
from fieldsheet.plans.measurements import MEASUREMENT_COLUMNS
from fieldsheet.session import materialize
from fieldsheet.sources.tables import MEASUREMENTS, RANGES, read_table

DAY_US = 24 * 60 * 60 * 1_000_000
MISSING_SPECIES = ("NA", ".")


def late_rows(sheets: DataFrame) -> DataFrame:
    """Rows per delay between observation and loading: ``delay_bucket, n, longest_delay_s``.

    Delays are differences of instants, so the session's time zone doesn't matter.
    """
    delay = F.col("delay")
    bucket = (
        F.when(delay.isNull(), "unknown")
        .when(delay < 0, "before_observed")
        .when(delay < DAY_US, "hours")
        .when(delay < 30 * DAY_US, "days")
        .when(delay <= 400 * DAY_US, "30_to_400_days")
        .otherwise("over_400_days")
    )
    delays = sheets.select((F.unix_micros("loaded_at") - F.unix_micros("observed_at")).alias("delay"))
    return delays.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("n"), (F.max("delay") / 1e6).alias("longest_delay_s")
    )


def ranges_in_force(ranges: DataFrame) -> dict[str, tuple[int, int]]:
    """Lowest and highest plausible reading per measurement, by the latest revision.

    Revisions stated at the same time go to the greatest range_id. One row for each
    measurement column reaches the driver.
    """
    latest = F.max(F.struct("stated_at", "range_id", "lowest", "highest")).alias("r")
    rows = ranges.filter(F.col("measurement").isin(MEASUREMENT_COLUMNS)).groupBy("measurement").agg(latest).collect()
    return {r["measurement"]: (r["r"]["lowest"], r["r"]["highest"]) for r in rows}


def _reading(name: str) -> Column:
    """The reading as a number; NULL where there is none."""
    value = parse_float(F.col(name)).cast("double")
    return F.when(~F.isnan(value), value)


def outlier_counts(sheets: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Readings per measurement, and those below and above its range.

    Columns ``column_name, n_readings, n_below, n_above``. Without a range the last two
    are NULL. A reading equal to a bound is plausible. One scan answers all measurements.
    """
    readings = sheets.select(*[_reading(c).alias(c) for c in MEASUREMENT_COLUMNS])
    aggregates, rows = [], []
    for c in MEASUREMENT_COLUMNS:
        low, high = ranges.get(c, (None, None))
        counts = {"n_readings": F.count(c)}
        if c in ranges:
            counts |= {"n_below": F.count_if(F.col(c) < low), "n_above": F.count_if(F.col(c) > high)}
        aggregates += [n.alias(f"{c}_{k}") for k, n in counts.items()]
        none = F.lit(None).cast("bigint")
        rows.append(
            {"column_name": F.lit(c)}
            | {k: F.col(f"{c}_{k}") if k in counts else none for k in ("n_readings", "n_below", "n_above")}
        )
    return struct_rows(readings.agg(*aggregates), rows)


def observer_bias(sheets: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """How far each observer's plausible readings lie from everyone's of the same species.

    Columns ``observer, column_name, n, mean_deviation, standard_errors``. The sheets are
    summed once per (observer, species), before any shuffle; the means, deviations and
    their spread all follow from those sums.
    """
    known = sheets.filter(
        F.col("observer").isNotNull() & F.col("species").isNotNull() & ~F.col("species").isin(list(MISSING_SPECIES))
    )
    stated = [c for c in MEASUREMENT_COLUMNS if c in ranges]
    plausible = known.select(
        "observer", "species", *[F.when(_reading(c).between(*ranges[c]), _reading(c)).alias(c) for c in stated]
    )
    empty = "observer string, column_name string, n bigint, mean_deviation double, standard_errors double"
    if not stated:
        return sheets.sparkSession.createDataFrame([], empty)
    sums = plausible.groupBy("observer", "species").agg(
        *[f(c).alias(f"{c}_{k}") for c in stated for k, f in (("n", F.count), ("total", F.sum), ("var", F.var_pop))]
    )
    entries = struct_rows(
        sums,
        [
            {"observer": F.col("observer"), "species": F.col("species"), "column_name": F.lit(c)}
            | {k: F.col(f"{c}_{k}") for k in ("n", "total", "var")}
            for c in stated
        ],
    ).filter("n > 0")
    # three steps read these sums, so they are written once
    entries = materialize(entries, "observer-sums")
    means = entries.groupBy("column_name", "species").agg((F.sum("total") / F.sum("n")).alias("mean"))
    off = F.col("total") / F.col("n") - F.col("mean")
    observers = (
        entries.join(means, ["column_name", "species"])
        .groupBy("observer", "column_name")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * off).alias("deviation"),
            F.sum(F.col("n") * (F.col("var") + off * off)).alias("squares"),
        )
    )
    # all deviations of a measurement sum to 0, so their squares alone give the spread
    spread = observers.groupBy("column_name").agg(
        F.when((F.sum("n") > 1) & (F.sum("squares") > 0), F.sqrt(F.sum("squares") / (F.sum("n") - 1))).alias("s")
    )
    mean_deviation = F.col("deviation") / F.col("n")
    return observers.join(spread, "column_name").select(
        "observer",
        "column_name",
        "n",
        mean_deviation.alias("mean_deviation"),
        (mean_deviation / (F.col("s") / F.sqrt("n"))).alias("standard_errors"),
    )


# ---------------------------------------------------------------- jobs


def late_row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows per delay between observation and loading."""
    return late_rows(read_table(spark, tables_dir, MEASUREMENTS))


def measurement_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the range in force for their measurement."""
    ranges = ranges_in_force(read_table(spark, tables_dir, RANGES))
    return outlier_counts(read_table(spark, tables_dir, MEASUREMENTS), ranges)


def observer_bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observers' mean deviation from everyone's readings, per measurement."""
    ranges = ranges_in_force(read_table(spark, tables_dir, RANGES))
    return observer_bias(read_table(spark, tables_dir, MEASUREMENTS), ranges)


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

LATE_ROW_PROFILE_SQL = (
    "WITH d AS (SELECT epoch_us(loaded_at) - epoch_us(observed_at) AS us FROM bird_measurements) "
    "SELECT CASE WHEN us IS NULL THEN 'unknown' WHEN us < 0 THEN 'before_observed' "
    "WHEN us < 86400000000 THEN 'hours' WHEN us < 30 * 86400000000 THEN 'days' "
    "WHEN us <= 400 * 86400000000 THEN '30_to_400_days' ELSE 'over_400_days' END AS delay_bucket, "
    "count(*) AS n, max(us) / 1e6 AS longest_delay_s FROM d GROUP BY 1"
)

_READINGS = " UNION ALL ".join(
    f"SELECT observer, species, '{m}' AS column_name, CAST({m} AS DOUBLE) AS reading "
    f"FROM ({_q.CAST_MEASUREMENTS}) WHERE NOT isnan({m})"
    for m in MEASUREMENT_COLUMNS
)
_IN_FORCE = (
    "SELECT measurement AS column_name, lowest, highest FROM measurement_ranges "
    "QUALIFY row_number() OVER (PARTITION BY measurement ORDER BY stated_at DESC, range_id DESC) = 1"
)

MEASUREMENT_OUTLIER_COUNTS_SQL = (
    f"WITH r AS ({_READINGS}), f AS ({_IN_FORCE}), m AS (SELECT unnest({MEASUREMENT_COLUMNS}) AS column_name) "
    "SELECT m.column_name, count(r.reading) AS n_readings, "
    "CASE WHEN any_value(f.lowest) IS NOT NULL THEN count(*) FILTER (WHERE r.reading < f.lowest) END AS n_below, "
    "CASE WHEN any_value(f.lowest) IS NOT NULL THEN count(*) FILTER (WHERE r.reading > f.highest) END AS n_above "
    "FROM m LEFT JOIN r USING (column_name) LEFT JOIN f USING (column_name) GROUP BY m.column_name"
)

OBSERVER_BIAS_REPORT_SQL = (
    f"WITH p AS (SELECT r.* FROM ({_READINGS}) r JOIN ({_IN_FORCE}) f USING (column_name) "
    "WHERE reading BETWEEN lowest AND highest AND observer IS NOT NULL AND species NOT IN ('NA', '.')), "
    "d AS (SELECT *, reading - avg(reading) OVER (PARTITION BY column_name, species) AS deviation FROM p), "
    "s AS (SELECT column_name, nullif(stddev_samp(deviation), 0) AS s FROM d GROUP BY column_name) "
    "SELECT observer, column_name, count(*) AS n, avg(deviation) AS mean_deviation, "
    "avg(deviation) / (any_value(s) / sqrt(count(*))) AS standard_errors "
    "FROM d JOIN s USING (column_name) GROUP BY observer, column_name"
)
