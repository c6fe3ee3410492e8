"""The measurement job: cast, profile, repair and audit seabird measurement sheets.

Raw sheets carry the four measurements as text with sentinels, and the category
columns (species, island, sex) use 'NA' and '.' for a missing value. The job casts
the measurements to 32-bit floats, fills their gaps with rounded column means,
replaces category sentinels with each column's mode, and audits the result.
"""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsheet.functions.casting import parse_float
from fieldsheet.operators import approximate, profiling
from fieldsheet.operators.filters import null_or_empty_counts
from fieldsheet.operators.ordering import frequency_positions
from fieldsheet.operators.repair import (
    CATEGORY_SENTINELS,
    MeanFill,
    ModeRepair,
    fill_gaps,
    fit_mean_fill,
    fit_mode_repair,
    replace_values,
)
from fieldsheet.operators.selection import cast_columns, drop_columns, rename_columns, select_columns
from fieldsheet.plans import sqltext as _q
from fieldsheet.session import scratch_table
from fieldsheet.sources.csv import read_csv_text
from fieldsheet.sources.tables import MEASUREMENTS, read_table

MEASUREMENT_COLUMNS = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
CATEGORY_COLUMNS = ["species", "island", "sex"]
# Decimals kept of each fitted column mean before it fills that column's gaps.
MEAN_SCALE = 3
# Fixed fill values, one per measurement: the column means of a 344-bird sample
# (culmen length and depth in mm, flipper length in mm, body mass in g), to 3 decimals.
SHEET_FILL_CONSTANTS = {
    "culmen_length_mm": 43.922,
    "culmen_depth_mm": 17.151,
    "flipper_length_mm": 200.915,
    "body_mass_g": 4201.754,
}


def cast_measurements(raw: DataFrame) -> DataFrame:
    """The four text measurements as FLOAT in one projection; bad text becomes NULL."""
    return cast_columns(raw, MEASUREMENT_COLUMNS, parse_float)


@dataclass(frozen=True)
class MeasurementRepair:
    """Fitted repair of a cast measurement table: mean fills and category modes."""

    means: MeanFill
    modes: ModeRepair

    def transform(self, cast: DataFrame) -> DataFrame:
        return self.modes.transform(self.means.transform(cast))


def fit_measurement_repair(cast: DataFrame, category_counts: DataFrame | None = None) -> MeasurementRepair:
    """Fit the mean fills and the category modes over all rows of a cast table.

    Two aggregates: the means read only the measurement columns and the modes only
    the category columns, so on a columnar table the two scans together read each
    column once. With ``category_counts`` the modes come from these value counts.
    """
    return MeasurementRepair(
        fit_mean_fill(cast, MEASUREMENT_COLUMNS, scale=MEAN_SCALE),
        fit_mode_repair(cast, CATEGORY_COLUMNS, CATEGORY_SENTINELS, category_counts),
    )


@dataclass(frozen=True)
class CleaningRun:
    """Everything the cleaning job reports, as lazy tables."""

    cleaned: DataFrame
    null_counts: DataFrame
    cardinality: DataFrame
    value_counts: DataFrame
    audit: DataFrame
    repair: MeasurementRepair


def cleaning_run(raw: DataFrame) -> CleaningRun:
    """The full cleaning job over a raw measurement table.

    Before repair it profiles the cast table (NULLs per column, cardinality and
    frequencies of the category columns); after repair it audits the category
    columns for NULL or empty values.
    """
    cast = cast_measurements(raw)
    return _run_over(cast, profiling.long_value_counts(cast, CATEGORY_COLUMNS))


def _run_over(cast: DataFrame, category_counts: DataFrame) -> CleaningRun:
    """:func:`cleaning_run` over a cast table and the value counts of its category columns."""
    repair = fit_measurement_repair(cast, category_counts)
    cleaned = repair.transform(cast)
    return CleaningRun(
        cleaned=cleaned,
        null_counts=profiling.null_counts(cast),
        cardinality=profiling.cardinality_profile(cast, CATEGORY_COLUMNS, category_counts),
        value_counts=category_counts,
        audit=null_or_empty_counts(cleaned, CATEGORY_COLUMNS),
        repair=repair,
    )


def write_cleaning_run(run: CleaningRun, output_dir: str, mode: str = "errorifexists") -> list[str]:
    """Write every output of :func:`cleaning_run` as its own parquet table.

    Tables ``cleaned``, ``null_counts``, ``cardinality``, ``value_counts`` and
    ``audit`` go under ``output_dir``; the paths are returned in that order.
    """
    outputs = {
        "cleaned": run.cleaned,
        "null_counts": run.null_counts,
        "cardinality": run.cardinality,
        "value_counts": run.value_counts,
        "audit": run.audit,
    }
    paths = []
    for name, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        paths.append(path)
    return paths


def clean_measurement_sheets(
    spark: SparkSession, source: str, output_dir: str, csv: bool = False, multi_line: bool = True
) -> list[str]:
    """The cleaning job from stored sheets (parquet) or a headed CSV export to its
    output tables: the cleaned sheets, the profiles before repair and the audit.

    Every fit and profile is a pass of its own, so a CSV export is first written as a
    columnar table of typed rows: its text is parsed once, and each pass then reads only
    its columns. The category values are counted once for the modes and both profiles.
    """
    raw = read_measurement_csv(spark, source, multi_line) if csv else spark.read.parquet(source)
    cast = cast_measurements(raw)
    with scratch_table(cast, "typed-sheets") if csv else nullcontext(cast) as typed:
        with scratch_table(profiling.long_value_counts(typed, CATEGORY_COLUMNS), "category-counts") as counts:
            return write_cleaning_run(_run_over(typed, counts), output_dir)


def clean_measurements(raw: DataFrame) -> DataFrame:
    """Cast, fill and repair a raw measurement table; one row per input row."""
    cast = cast_measurements(raw)
    return fit_measurement_repair(cast).transform(cast)


def read_measurement_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A measurement sheet export, ready for :func:`cleaning_run`.

    Every column is read as text, '' kept apart from NULL; sample numbers and the two
    times then get their types back.
    """
    text = read_csv_text(spark, path, multi_line, keep_empty=True)
    types = {"sample_id": "bigint", "observed_at": "timestamp", "loaded_at": "timestamp"}
    return text.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in text.columns})


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MEASUREMENTS)


# ---------------------------------------------------------------- jobs


def measurement_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned measurement table: FLOAT measurements, gaps and sentinels repaired."""
    return clean_measurements(_raw(spark, tables_dir))


def species_sex_mass_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After repair: birds and mean body mass per (species, sex) as stored."""
    raw = _raw(spark, tables_dir).select("species", "sex", parse_float("body_mass_g").alias("body_mass_g"))
    filled = fit_mean_fill(raw, ["body_mass_g"], scale=MEAN_SCALE).transform(raw)
    cleaned = fit_mode_repair(raw, ["species", "sex"]).transform(filled)
    return cleaned.groupBy("species", "sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("body_mass_g").cast("double")).alias("mean_body_mass_g")
    )


def measurement_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of each category value plus per-column NULL and distinct counts.

    Rows of kind 'value' carry ``(column_name, value, is_null, n)``; rows of kind
    'column' carry ``n_null``, ``n_distinct`` and the row count ``n``.
    """
    cast = cast_measurements(_raw(spark, tables_dir))
    counts = profiling.long_value_counts(cast, CATEGORY_COLUMNS)
    no_count = F.lit(None).cast("bigint")
    values = counts.select(
        "column_name",
        F.lit("value").alias("kind"),
        "value",
        F.col("value").isNull().alias("is_null"),
        "n",
        no_count.alias("n_null"),
        no_count.alias("n_distinct"),
    )
    # The category columns' own rows come from the same value counts; the other
    # columns get one branch each.
    category_columns = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    others = profiling.column_summaries(cast, [c for c in cast.columns if c not in CATEGORY_COLUMNS])
    per_column = category_columns.unionByName(others).select(
        "column_name",
        F.lit("column").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("boolean").alias("is_null"),
        F.col("n_rows").alias("n"),
        "n_null",
        "n_distinct",
    )
    return values.unionByName(per_column)


def sentinel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing markers per category column, on the raw table and after repair."""
    raw = _raw(spark, tables_dir)
    cleaned = category_mode_repair(spark, tables_dir)
    before = profiling.marker_counts(raw, CATEGORY_COLUMNS).withColumn("stage", F.lit("raw"))
    after = profiling.marker_counts(cleaned, CATEGORY_COLUMNS).withColumn("stage", F.lit("repaired"))
    return before.unionByName(after).select(
        "column_name", "stage", "n_null", "n_empty", "n_blank", "n_na", "n_dot"
    )


def repaired_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of each category value after the sentinel repair."""
    return profiling.long_value_counts(category_mode_repair(spark, tables_dir), CATEGORY_COLUMNS)


def repaired_describe_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of the cleaned table: no numeric gaps remain."""
    cleaned = clean_measurements(_raw(spark, tables_dir))
    return profiling.describe_summary(cleaned, MEASUREMENT_COLUMNS + CATEGORY_COLUMNS)


def describe_cast_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of the cast measurements and the category columns."""
    cast = cast_measurements(_raw(spark, tables_dir))
    return profiling.describe_summary(cast, MEASUREMENT_COLUMNS + CATEGORY_COLUMNS)


def cast_measurement_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id and the four measurements as FLOAT."""
    cast = cast_measurements(_raw(spark, tables_dir))
    return cast.select("sample_id", *MEASUREMENT_COLUMNS)


def cast_measurement_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the cast measurement table, with the column types."""
    return profiling.null_counts(cast_measurements(_raw(spark, tables_dir)))


def category_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent stored value of species, island and sex; NULL and sentinels compete."""
    return profiling.column_modes(_raw(spark, tables_dir), CATEGORY_COLUMNS)


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of species, island and sex in one job."""
    return profiling.cardinality_profile(_raw(spark, tables_dir), CATEGORY_COLUMNS)


def island_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of the stored island names."""
    return profiling.value_counts(_raw(spark, tables_dir), "island")


def most_frequent_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent stored sex value and its count."""
    return profiling.top_value(_raw(spark, tables_dir), "sex")


def text_column_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of the raw sheets, rows that are NULL or ''."""
    return null_or_empty_counts(_raw(spark, tables_dir))


def sheet_constant_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast measurements with gaps filled by the sheets' fixed constants."""
    cast = cast_measurements(_raw(spark, tables_dir)).select("sample_id", *MEASUREMENT_COLUMNS)
    return fill_gaps(cast, SHEET_FILL_CONSTANTS)


def mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast measurements with gaps filled by each column's unrounded mean."""
    cast = cast_measurements(_raw(spark, tables_dir)).select("sample_id", *MEASUREMENT_COLUMNS)
    return fit_mean_fill(cast, MEASUREMENT_COLUMNS).transform(cast)


def sex_sentinels_marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id and sex with the sentinels 'NA' and '.' replaced by 'missing'."""
    raw = _raw(spark, tables_dir).select("sample_id", "sex")
    return replace_values(raw, "sex", {"NA": "missing", ".": "missing"})


def category_mode_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id and the category columns with sentinels replaced by each mode."""
    raw = _raw(spark, tables_dir).select("sample_id", *CATEGORY_COLUMNS)
    return fit_mode_repair(raw, CATEGORY_COLUMNS).transform(raw)


def without_observer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sheets without the remarks and observer columns."""
    return drop_columns(_raw(spark, tables_dir), ["remarks", "observer"])


def renamed_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample_id, species and island renamed to the training table's names."""
    raw = select_columns(_raw(spark, tables_dir), ["sample_id", "species", "island"])
    return rename_columns(raw, {"species": "label", "island": "site"})


def species_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored species values by descending count, the order carried in ``position``."""
    counts = profiling.value_counts(_raw(spark, tables_dir), "species", "species", "n")
    return frequency_positions(counts, "species")


# Columns whose distinct counts are estimated: ids, islands, observers and raw readings.
SKETCHED_COLUMNS = ["sample_id", "island", "observer", "culmen_length_mm"]


def approx_measurement_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of high-cardinality sheet columns, one pass."""
    return approximate.approx_distinct_counts(_raw(spark, tables_dir), SKETCHED_COLUMNS)


def approx_top_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent islands with estimated counts, from one sketch pass."""
    return approximate.approx_top_values(_raw(spark, tables_dir), "island", 10)


def measurement_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-job profile of every raw sheet column: missing, empty, distinct, most frequent."""
    return profiling.full_column_profile(_raw(spark, tables_dir))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row. Each value is led by its length, so NULL differs from ''
    and no text can pass for a column boundary."""
    values = [
        F.unix_micros(c).cast("string") if df.schema[c].dataType == T.TimestampType() else F.col(c).cast("string")
        for c in df.columns
    ]
    marked = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def repeat_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the sheets is repeated: exact copies of rows, and samples sent again.

    One row: ``n_rows``; ``n_distinct_rows``; ``n_repeated_rows`` (rows that are an
    exact copy of an earlier row); ``n_samples`` (distinct sample_id);
    ``n_resent_samples`` (sample_ids with more than one distinct row). Only each row's
    sample_id and digest are shuffled, and copies are counted before that, so neither
    long remarks nor a sample sent very often weigh on one task.
    """
    raw = _raw(spark, tables_dir)
    rows = raw.groupBy("sample_id", row_digest(raw).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    per_sample = rows.groupBy("sample_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
    return per_sample.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("versions"), F.lit(0))).cast("bigint").alias("n_repeated_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("versions") > 1).alias("n_resent_samples"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

MEASUREMENT_CLEANING_SQL = _q.CLEANED_MEASUREMENTS

SPECIES_SEX_MASS_SUMMARY_SQL = (
    f"SELECT species, sex, count(*) AS n, avg(CAST(body_mass_g AS DOUBLE)) AS mean_body_mass_g "
    f"FROM ({_q.CLEANED_MEASUREMENTS}) GROUP BY species, sex"
)

CAST_MEASUREMENT_FLOATS_SQL = f"SELECT sample_id, {', '.join(_q.MEASUREMENTS)} FROM ({_q.CAST_MEASUREMENTS})"

CAST_MEASUREMENT_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM ({_q.CAST_MEASUREMENTS})"
    for c, t in [
        ("sample_id", "bigint"), ("species", "string"), ("island", "string"),
        ("culmen_length_mm", "float"), ("culmen_depth_mm", "float"), ("flipper_length_mm", "float"),
        ("body_mass_g", "float"), ("sex", "string"), ("observed_at", "timestamp"), ("loaded_at", "timestamp"),
        ("observer", "string"), ("remarks", "string"),
    ]
)


def _describe_sql(source: str) -> str:
    num = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, "
        f"avg(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END) AS mean, "
        f"stddev_samp(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END) AS stddev, "
        f"min(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END) AS min_num, "
        f"max(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END) AS max_num, "
        f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM ({source})"
        for c in _q.MEASUREMENTS
    ]
    text = [f"SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, min({c}), max({c}) FROM ({source})" for c in _q.CATEGORIES]
    return " UNION ALL ".join(num + text)


DESCRIBE_CAST_MEASUREMENTS_SQL = _describe_sql(_q.CAST_MEASUREMENTS)
REPAIRED_DESCRIBE_SUMMARY_SQL = _describe_sql(_q.CLEANED_MEASUREMENTS)


def _value_counts_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM ({source}) GROUP BY {c}" for c in _q.CATEGORIES
    )


REPAIRED_VALUE_COUNTS_SQL = _value_counts_sql(_q.CLEANED_MEASUREMENTS)

CATEGORY_MODES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, {c} AS mode, {c} IS NULL AS mode_is_null, count(*) AS n "
    f"FROM bird_measurements GROUP BY {c} ORDER BY n DESC, {c} NULLS LAST LIMIT 1)"
    for c in _q.CATEGORIES
)

CATEGORY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM bird_measurements)) AS n_distinct"
    for c in _q.CATEGORIES
)

ISLAND_VALUE_COUNTS_SQL = "SELECT island AS value, count(*) AS n FROM bird_measurements GROUP BY island"

MOST_FREQUENT_SEX_SQL = (
    "SELECT sex, count(*) AS n FROM bird_measurements GROUP BY sex ORDER BY n DESC, sex NULLS LAST LIMIT 1"
)

SPECIES_BY_FREQUENCY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, species NULLS LAST) AS INTEGER) AS position, species, n "
    "FROM (SELECT species, count(*) AS n FROM bird_measurements GROUP BY species)"
)

_TEXT_COLUMNS = ["species", "island", *_q.MEASUREMENTS, "sex", "observer", "remarks"]

TEXT_COLUMN_GAPS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS n FROM bird_measurements"
    for c in _TEXT_COLUMNS
)

SHEET_CONSTANT_FILL_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN {m} IS NULL OR isnan({m}) THEN CAST({v} AS FLOAT) ELSE {m} END AS {m}"
    for m, v in SHEET_FILL_CONSTANTS.items()
) + f" FROM ({_q.CAST_MEASUREMENTS})"

MEAN_FILL_SQL = (
    f"WITH c AS ({_q.CAST_MEASUREMENTS}), f AS (SELECT "
    + ", ".join(f"CAST(avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS FLOAT) AS f_{m}" for m in _q.MEASUREMENTS)
    + " FROM c) SELECT sample_id, "
    + ", ".join(
        f"CASE WHEN ({m} IS NULL OR isnan({m})) AND (SELECT f_{m} FROM f) IS NOT NULL THEN (SELECT f_{m} FROM f) "
        f"ELSE {m} END AS {m}"
        for m in _q.MEASUREMENTS
    )
    + " FROM c"
)

SEX_SENTINELS_MARKED_SQL = (
    "SELECT sample_id, CASE WHEN sex IN ('NA', '.') THEN 'missing' ELSE sex END AS sex FROM bird_measurements"
)

CATEGORY_MODE_REPAIR_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN {c} IN ('NA', '.') AND {_q.mode_of('bird_measurements', c)} IS NOT NULL "
    f"THEN {_q.mode_of('bird_measurements', c)} ELSE {c} END AS {c}"
    for c in _q.CATEGORIES
) + " FROM bird_measurements"

WITHOUT_OBSERVER_COLUMNS_SQL = (
    "SELECT sample_id, species, island, culmen_length_mm, culmen_depth_mm, flipper_length_mm, body_mass_g, sex, "
    "observed_at, loaded_at FROM bird_measurements"
)

RENAMED_LABEL_COLUMNS_SQL = "SELECT sample_id, species AS label, island AS site FROM bird_measurements"


def _markers_sql(source: str, stage: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{stage}' AS stage, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {c} = '') AS n_empty, "
        f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]+')) AS n_blank, "
        f"count(*) FILTER (WHERE {c} = 'NA') AS n_na, count(*) FILTER (WHERE {c} = '.') AS n_dot FROM ({source})"
        for c in _q.CATEGORIES
    )


SENTINEL_AUDIT_SQL = _markers_sql("SELECT * FROM bird_measurements", "raw") + " UNION ALL " + _markers_sql(
    _q.CLEANED_MEASUREMENTS, "repaired"
)

MEASUREMENT_PROFILE_REPORT_SQL = (
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 'value' AS kind, {c} AS value, {c} IS NULL AS is_null, count(*) AS n, "
        f"CAST(NULL AS BIGINT) AS n_null, CAST(NULL AS BIGINT) AS n_distinct FROM ({_q.CAST_MEASUREMENTS}) GROUP BY {c}"
        for c in _q.CATEGORIES
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{c}', 'column', NULL, NULL, count(*), count(*) FILTER (WHERE {c} IS NULL), "
        f"(SELECT count(*) FROM (SELECT DISTINCT {c} FROM ({_q.CAST_MEASUREMENTS}))) FROM ({_q.CAST_MEASUREMENTS})"
        for c in [
            "sample_id", "species", "island", *_q.MEASUREMENTS, "sex", "observed_at", "loaded_at", "observer", "remarks"
        ]
    )
)

REPEAT_AUDIT_SQL = (
    "WITH r AS (SELECT *, count(*) AS copies FROM bird_measurements GROUP BY ALL), "
    "s AS (SELECT sample_id, count(*) AS versions, sum(copies) AS rows FROM r GROUP BY sample_id) "
    "SELECT CAST(sum(rows) AS BIGINT) AS n_rows, CAST(sum(versions) AS BIGINT) AS n_distinct_rows, "
    "CAST(sum(rows) - sum(versions) AS BIGINT) AS n_repeated_rows, count(*) AS n_samples, "
    "count(*) FILTER (WHERE versions > 1) AS n_resent_samples FROM s"
)

_SHEET_COLUMNS = [
    ("sample_id", "num", "CAST(sample_id AS VARCHAR)"), ("species", "text", "species"), ("island", "text", "island"),
    ("culmen_length_mm", "text", "culmen_length_mm"), ("culmen_depth_mm", "text", "culmen_depth_mm"),
    ("flipper_length_mm", "text", "flipper_length_mm"), ("body_mass_g", "text", "body_mass_g"), ("sex", "text", "sex"),
    ("observed_at", "ts", "strftime(observed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"),
    ("loaded_at", "ts", "strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"),
    ("observer", "text", "observer"), ("remarks", "text", "remarks"),
]

MEASUREMENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} = '')" if t == "text" else "CAST(0 AS BIGINT)")
    + f" AS n_empty, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM bird_measurements)) AS n_distinct, "
    + f"(SELECT v FROM (SELECT min({r}) AS v, count(*) AS k FROM bird_measurements WHERE {c} IS NOT NULL GROUP BY {c}) "
    + "ORDER BY k DESC, v LIMIT 1) AS top_value, "
    + f"(SELECT count(*) AS k FROM bird_measurements WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY k DESC LIMIT 1) AS top_n "
    + "FROM bird_measurements"
    for c, t, r in _SHEET_COLUMNS
)
