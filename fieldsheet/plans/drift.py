"""How the sheets change from month to month, and how large each species usually is.

Both reports work on counts of distinct readings. The sheets are counted once, with a partial
count before the shuffle; everything after that handles a row for each distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_float
from fieldsheet.operators.rows import struct_rows
from fieldsheet.plans import sqltext as _q
from fieldsheet.plans.measurements import CATEGORY_COLUMNS, MEASUREMENT_COLUMNS
from fieldsheet.session import materialize, scratch_path
from fieldsheet.sources.tables import MEASUREMENTS, read_table

DAY_US = 24 * 60 * 60 * 1_000_000
MISSING_SPECIES = ("NA", ".")
#: Makes the median absolute difference comparable with a standard deviation.
NORMAL_SHARE = 0.6745
UNUSUAL = 3.5


def _number(name: str) -> Column:
    """The reading as a double, infinities included; NULL where there is none."""
    value = parse_float(F.col(name)).cast("double")
    return F.when(~F.isnan(value), value)


def monthly_value_counts(sheets: DataFrame) -> DataFrame:
    """Rows per month (UTC), column and value: ``month, column_name, number, text, n``.

    Measurements fill ``number``, categories ``text``, where NULL is a value too.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / DAY_US).cast("int"))
    dated = sheets.where("observed_at IS NOT NULL").withColumn("month", F.trunc(day, "month"))
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    rows = [{"month": F.col("month"), "column_name": F.lit(c)} | none | {"number": _number(c)} for c in MEASUREMENT_COLUMNS]
    rows += [{"month": F.col("month"), "column_name": F.lit(c)} | none | {"text": F.col(c)} for c in CATEGORY_COLUMNS]
    values = struct_rows(dated, rows).where(F.col("number").isNotNull() | F.col("column_name").isin(CATEGORY_COLUMNS))
    return values.groupBy("month", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def monthly_drift(sheets: DataFrame) -> DataFrame:
    """Difference between each month's values and those of the latest earlier month that has any.

    For a measurement it is the greatest difference between the shares of values up to any
    number, for a category half the sum of the differences of the values' shares. Equal
    shares give exactly 0. Columns ``month, column_name, n, previous_month, drift``.
    """
    counts = materialize(monthly_value_counts(sheets), "monthly-values")
    in_order = Window.partitionBy("column_name").orderBy("month")  # a row for each month
    months = materialize(
        counts.groupBy("column_name", "month").agg(F.sum("n").alias("n")).select(
            "*", F.lag("month").over(in_order).alias("previous_month"), F.lag("n").over(in_order).alias("previous_n")
        ),
        "months",
    )
    pairs = months.where("previous_month IS NOT NULL").select("column_name", "month", "previous_month")
    # every value counts for its own month and, as the earlier one, for the month after
    own = counts.select("column_name", "month", "number", "text", "n", F.lit(0).cast("bigint").alias("before"))
    earlier = counts.withColumnRenamed("month", "previous_month").join(pairs, ["column_name", "previous_month"])
    both = own.unionByName(earlier.select("column_name", "month", "number", "text", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before")))
    values = both.groupBy("column_name", "month", "number", "text").agg(F.sum("n").alias("here"), F.sum("before").alias("before"))
    up_to = Window.partitionBy("column_name", "month").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    measured = values.where("number IS NOT NULL").select(
        "column_name", "month", F.sum("here").over(up_to).alias("here"), F.sum("before").over(up_to).alias("before")
    )
    apart = F.abs(F.col("here") / F.col("n") - F.col("before") / F.col("previous_n"))
    keys = ["column_name", "month"]
    drift = measured.join(months, keys).groupBy(*keys).agg(F.max(apart).alias("drift")).union(
        values.where("number IS NULL").join(months, keys).groupBy(*keys).agg((F.sum(apart) / 2).alias("drift"))
    )
    return months.join(drift, keys, "left").select(
        "month", "column_name", "n", "previous_month", F.when(F.col("previous_month").isNotNull(), F.least("drift", F.lit(1.0))).alias("drift")
    )


def _sized(sheets: DataFrame) -> DataFrame:
    """Finite readings of known species, in long form; whole rows stay available through ``sample_id``."""
    known = sheets.where(F.col("species").isNotNull() & ~F.col("species").isin(list(MISSING_SPECIES)))
    rows = [{"sample_id": F.col("sample_id"), "species": F.col("species"), "column_name": F.lit(c), "reading": _number(c)} for c in MEASUREMENT_COLUMNS]
    return struct_rows(known, rows).where(F.abs("reading") < float("inf"))


def _is_unusual() -> Column:
    off = F.abs(F.col("reading") - F.col("median"))
    return F.when(F.col("spread") > 0, NORMAL_SHARE * off / F.col("spread") > UNUSUAL)


def species_sizes(sheets: DataFrame) -> DataFrame:
    """Median, median absolute difference and unusual readings of each species and measurement.

    The medians are exact and come from the counts of distinct readings. Columns ``species,
    column_name, n, median, spread, n_unusual``; the last is NULL where ``spread`` is 0.
    """
    keys = ["species", "column_name"]
    counts = materialize(_sized(sheets).groupBy(*keys, "reading").agg(F.count(F.lit(1)).alias("n")), "reading-counts")
    middle = counts.groupBy(*keys).agg(F.percentile("reading", F.lit(0.5), F.col("n")).alias("median"))
    off = counts.join(middle, keys).withColumn("off", F.abs(F.col("reading") - F.col("median")))
    spread = off.groupBy(*keys).agg(F.percentile("off", F.lit(0.5), F.col("n")).alias("spread"))
    judged = off.join(spread, keys).withColumn("unusual", _is_unusual())
    return judged.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.first("median").alias("median"),
        F.first("spread").alias("spread"),
        F.sum(F.when(F.col("unusual"), F.col("n")).when(~F.col("unusual"), 0)).cast("bigint").alias("n_unusual"),
    )


def write_size_report(sheets: DataFrame, output_dir: str) -> list[str]:
    """Write the ``sizes`` and the ``unusual_readings`` with their sample_id; return their paths."""
    spark, paths = sheets.sparkSession, [f"{output_dir}/sizes", f"{output_dir}/unusual_readings"]
    species_sizes(sheets).write.parquet(paths[0])
    sizes = spark.read.parquet(paths[0]).select("species", "column_name", "median", "spread")
    judged = _sized(sheets).join(sizes, ["species", "column_name"])
    judged.where(_is_unusual()).select("sample_id", "species", "column_name", "reading", "median", "spread").write.parquet(paths[1])
    return paths


# ---------------------------------------------------------------- jobs


def measurement_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's readings and categories differ from the month before."""
    return monthly_drift(read_table(spark, tables_dir, MEASUREMENTS))


def species_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual size of each species, and how many readings lie far from it."""
    return spark.read.parquet(write_size_report(read_table(spark, tables_dir, MEASUREMENTS), scratch_path(spark, "species-sizes"))[0])


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

_MONTHLY = " UNION ALL ".join(
    [
        f"SELECT CAST(date_trunc('month', observed_at) AS DATE) AS month, '{m}' AS column_name, CAST({m} AS DOUBLE) AS number, "
        f"NULL::VARCHAR AS text FROM ({_q.CAST_MEASUREMENTS}) WHERE observed_at IS NOT NULL AND NOT isnan({m})"
        for m in MEASUREMENT_COLUMNS
    ]
    + [
        f"SELECT CAST(date_trunc('month', observed_at) AS DATE), '{c}', NULL::DOUBLE, {c} FROM bird_measurements WHERE observed_at IS NOT NULL"
        for c in CATEGORY_COLUMNS
    ]
)

MEASUREMENT_DRIFT_REPORT_SQL = (
    f"WITH v AS ({_MONTHLY}), m AS (SELECT column_name, month, count(*) AS n, "
    "lag(month) OVER w AS previous_month, lag(count(*)) OVER w AS previous_n "
    "FROM v GROUP BY column_name, month WINDOW w AS (PARTITION BY column_name ORDER BY month)), "
    "e AS (SELECT column_name, month, number, text, 1 AS a, 0 AS b FROM v UNION ALL "
    "SELECT v.column_name, m.month, number, text, 0, 1 FROM v JOIN m ON v.column_name = m.column_name AND v.month = m.previous_month), "
    "c AS (SELECT column_name, month, number, text, sum(a) AS a, sum(b) AS b FROM e GROUP BY ALL), "
    "k AS (SELECT column_name, month, number, a, b, sum(a) OVER w AS ca, sum(b) OVER w AS cb FROM c "
    "WINDOW w AS (PARTITION BY column_name, month ORDER BY number ROWS UNBOUNDED PRECEDING)) "
    "SELECT m.month, m.column_name, any_value(m.n) AS n, any_value(m.previous_month) AS previous_month, "
    "CASE WHEN any_value(m.previous_month) IS NULL THEN NULL WHEN m.column_name IN ('species', 'island', 'sex') "
    "THEN sum(abs(a / m.n - b / previous_n)) / 2 ELSE max(abs(ca / m.n - cb / previous_n)) END AS drift "
    "FROM m JOIN k ON m.column_name = k.column_name AND m.month = k.month GROUP BY m.month, m.column_name"
)

SPECIES_SIZE_REPORT_SQL = (
    "WITH r AS ("
    + " UNION ALL ".join(
        f"SELECT species, '{m}' AS column_name, CAST({m} AS DOUBLE) AS reading FROM ({_q.CAST_MEASUREMENTS}) "
        f"WHERE isfinite({m}) AND species NOT IN ('NA', '.')"
        for m in MEASUREMENT_COLUMNS
    )
    + "), m AS (SELECT species, column_name, median(reading) AS median FROM r GROUP BY ALL), "
    "o AS (SELECT r.*, m.median, abs(reading - m.median) AS off FROM r JOIN m USING (species, column_name)), "
    "s AS (SELECT species, column_name, median(off) AS spread FROM o GROUP BY ALL) "
    "SELECT species, column_name, count(*) AS n, any_value(median) AS median, any_value(spread) AS spread, "
    "CASE WHEN any_value(spread) > 0 THEN count(*) FILTER (WHERE 0.6745 * off / spread > 3.5) END AS n_unusual "
    "FROM o JOIN s USING (species, column_name) GROUP BY species, column_name"
)
