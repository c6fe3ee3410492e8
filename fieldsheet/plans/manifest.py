"""The passenger manifest jobs: exploration report, survival tables and profiles.

Booking-list exports keep every field as text: codes with stray spaces, ages with
fractions or words, fares with sentinels. These jobs cast only where a number is
needed (age to INT, fare to DOUBLE), and compare codes exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_double, parse_int
from fieldsheet.functions.recode import recode_zero
from fieldsheet.operators import approximate, profiling
from fieldsheet.operators.filters import count_equals_and_less_than, filter_less_than
from fieldsheet.operators.ordering import preview_rows
from fieldsheet.operators.selection import select_columns
from fieldsheet.plans import sqltext as _q
from fieldsheet.sources.csv import read_csv_text
from fieldsheet.sources.tables import MANIFEST, read_table

AGE_BOUND = 20
DIED, SURVIVED = "died", "survived"
# Sections of the exploration report that hold one number each.
SINGLE_NUMBERS = ["parents_children_distinct", "survivors_under_20", "deaths_under_20"]
SUMMARY_COLUMNS = ["passenger_id", "age", "fare", "survived", "pclass", "sex"]


def cast_manifest(raw: DataFrame) -> DataFrame:
    """Age as INT (fractions truncated) and fare as DOUBLE; bad text becomes NULL."""
    return raw.withColumns({"age": parse_int(F.col("age")), "fare": parse_double(F.col("fare"))})


@dataclass(frozen=True)
class ExplorationRun:
    """The exploration job's outputs: its report and the summary of the cast table."""

    report: DataFrame
    summary: DataFrame


def exploration_report(raw: DataFrame) -> DataFrame:
    """Class values, family-size cardinality, survival counts and under-20 cohorts.

    Rows ``(section, item, label, n)``. One scan of the manifest feeds a
    grouping-sets aggregate (by survived, by pclass, by parents_children). Each of
    its rows says which report rows it contributes to, and a second, tiny
    aggregate adds the contributions up, so the whole report costs one scan.
    """
    under = (parse_int(F.col("age")) < AGE_BOUND).cast("int")
    grouped = raw.groupingSets(
        [["survived"], ["pclass"], ["parents_children"]], "survived", "pclass", "parents_children"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(under), F.lit(0)).cast("bigint").alias("n_under"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits, highest first: survived, pclass, parents_children (1 = rolled up).
    by_survived, by_pclass, by_family = F.col("gid") == 3, F.col("gid") == 5, F.col("gid") == 6
    none_s, none_n = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def row(section, item, label, n, when):
        return F.struct(
            F.lit(section).alias("section"), item.alias("item"), label.alias("label"), n.alias("n"), when.alias("keep")
        )

    code = F.col("survived")
    contributions = grouped.select(
        F.inline(
            F.array(
                row("pclass_value", F.col("pclass"), none_s, none_n, by_pclass),
                row("parents_children_distinct", none_s, none_s, F.lit(1).cast("bigint"), by_family),
                row("survival", code, recode_zero(code, DIED, SURVIVED), F.col("n"), by_survived),
                row("under_20_by_survived", code, none_s, F.col("n_under"), by_survived & (F.col("n_under") > 0)),
                row("survivors_under_20", none_s, none_s, F.when(code == "1", F.col("n_under")).otherwise(0), by_survived),
                row("deaths_under_20", none_s, none_s, F.when(code == "0", F.col("n_under")).otherwise(0), by_survived),
            )
        )
    ).filter("keep").drop("keep")
    # the single numbers are stated for an empty manifest too
    zeros = raw.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, SINGLE_NUMBERS))).alias("section"),
        none_s.alias("item"),
        none_s.alias("label"),
        F.lit(0).cast("bigint").alias("n"),
    )
    contributions = contributions.unionByName(zeros)
    return contributions.groupBy("section", "item", "label").agg(F.sum("n").cast("bigint").alias("n"))


def exploration_run(raw: DataFrame) -> ExplorationRun:
    """The exploration job: the report, plus the typed summary of the cast manifest."""
    cast = cast_manifest(raw)
    return ExplorationRun(exploration_report(raw), profiling.describe_summary(cast, SUMMARY_COLUMNS))


def read_manifest_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A manifest export read as text, '' kept apart from NULL; its numbers of passengers
    and voyages get their type back."""
    text = read_csv_text(spark, path, multi_line, keep_empty=True)
    return text.withColumns({c: F.col(c).try_cast("bigint") for c in ("passenger_id", "voyage_id") if c in text.columns})


def explore_manifest_csv(spark: SparkSession, csv_path: str) -> ExplorationRun:
    """Run the exploration job on a headed CSV export of the manifest."""
    return exploration_run(read_manifest_csv(spark, csv_path))


def explore_manifest(
    spark: SparkSession, source: str, output_dir: str, csv: bool = True, multi_line: bool = True
) -> list[str]:
    """The exploration job from a headed CSV export (or stored parquet) to its
    tables: ``report`` and ``summary`` under ``output_dir``."""
    raw = read_manifest_csv(spark, source, multi_line) if csv else spark.read.parquet(source)
    run = exploration_run(raw)
    paths = []
    for name, df in (("report", run.report), ("summary", run.summary)):
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.parquet(path)
        paths.append(path)
    return paths


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST)


# ---------------------------------------------------------------- jobs


def passenger_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration report over the stored manifest, values compared as stored."""
    return exploration_report(_raw(spark, tables_dir))


def survival_by_class_and_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, survivors ('1') and deaths ('0') per raw (pclass, sex)."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("survived") == "1").alias("n_survived"),
        F.count_if(F.col("survived") == "0").alias("n_died"),
    )


def manifest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile of every manifest column."""
    return profiling.full_column_profile(_raw(spark, tables_dir))


def manifest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of the manifest after casting age and fare."""
    return profiling.describe_summary(cast_manifest(_raw(spark, tables_dir)), SUMMARY_COLUMNS)


def age_and_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age and sex columns of every passenger, in that order."""
    return select_columns(_raw(spark, tables_dir), ["age", "sex"])


def integer_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """passenger_id and age as INT, fractions truncated toward zero."""
    return _raw(spark, tables_dir).select("passenger_id", parse_int(F.col("age")).alias("age"))


def decimal_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """passenger_id and fare as DOUBLE."""
    return _raw(spark, tables_dir).select("passenger_id", parse_double(F.col("fare")).alias("fare"))


def survival_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw survived code, recoded after grouping to 'died' or 'survived'."""
    counts = profiling.value_counts(_raw(spark, tables_dir), "survived", "survived", "n")
    return counts.select("survived", recode_zero("survived", DIED, SURVIVED).alias("label"), "n")


def passengers_under_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest row whose age reads as an integer below 20."""
    return filter_less_than(_raw(spark, tables_dir), "age", AGE_BOUND)


def under_20_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows under 20 whose survived code is exactly '1', and exactly '0'."""
    return count_equals_and_less_than(_raw(spark, tables_dir), "survived", ["1", "0"], "age", AGE_BOUND)


def class_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw pclass values."""
    return profiling.distinct_values(_raw(spark, tables_dir), "pclass")


def family_size_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw parents_children values, NULL counting as one."""
    return profiling.distinct_count(_raw(spark, tables_dir), "parents_children")


def under_20_survival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw survived codes within the under-20 cohort and their rows."""
    cohort = filter_less_than(_raw(spark, tables_dir), "age", AGE_BOUND)
    return profiling.value_counts(cohort, "survived", "survived", "n")


def manifest_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty manifest rows, unchanged."""
    return preview_rows(_raw(spark, tables_dir), 20)


def approx_name_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct passenger names."""
    return approximate.approx_distinct_count(_raw(spark, tables_dir), "name")


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

_AGE = _q.int_of("age")

SURVIVAL_BY_CLASS_AND_SEX_SQL = (
    "SELECT pclass, sex, count(*) AS n, count(*) FILTER (WHERE survived = '1') AS n_survived, "
    "count(*) FILTER (WHERE survived = '0') AS n_died FROM passenger_manifest GROUP BY pclass, sex"
)

AGE_AND_SEX_SQL = "SELECT age, sex FROM passenger_manifest"

INTEGER_AGES_SQL = f"SELECT passenger_id, {_AGE} AS age FROM passenger_manifest"

DECIMAL_FARES_SQL = f"SELECT passenger_id, {_q.double_of('fare')} AS fare FROM passenger_manifest"

SURVIVAL_LABELS_SQL = (
    f"SELECT survived, CASE WHEN {_q.int_of('survived')} = 0 THEN 'died' ELSE 'survived' END AS label, "
    "count(*) AS n FROM passenger_manifest GROUP BY survived"
)

PASSENGERS_UNDER_20_SQL = f"SELECT * FROM passenger_manifest WHERE {_AGE} < 20"

UNDER_20_BY_CODE_SQL = (
    f"SELECT '1' AS code, count(*) FILTER (WHERE survived = '1' AND {_AGE} < 20) AS n FROM passenger_manifest "
    f"UNION ALL SELECT '0', count(*) FILTER (WHERE survived = '0' AND {_AGE} < 20) FROM passenger_manifest"
)

CLASS_VALUES_SQL = "SELECT DISTINCT pclass FROM passenger_manifest"

FAMILY_SIZE_CARDINALITY_SQL = (
    "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT parents_children FROM passenger_manifest)"
)

UNDER_20_SURVIVAL_COUNTS_SQL = (
    f"SELECT survived, count(*) AS n FROM passenger_manifest WHERE {_AGE} < 20 GROUP BY survived"
)

EXPLORATION_REPORT_SQL = (
    "SELECT 'pclass_value' AS section, pclass AS item, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS BIGINT) AS n "
    "FROM (SELECT DISTINCT pclass FROM passenger_manifest) "
    "UNION ALL SELECT 'parents_children_distinct', NULL, NULL, "
    "(SELECT count(*) FROM (SELECT DISTINCT parents_children FROM passenger_manifest)) "
    f"UNION ALL SELECT 'survival', survived, CASE WHEN {_q.int_of('survived')} = 0 THEN 'died' ELSE 'survived' END, "
    "count(*) FROM passenger_manifest GROUP BY survived "
    f"UNION ALL SELECT 'under_20_by_survived', survived, NULL, count(*) FROM passenger_manifest WHERE {_AGE} < 20 "
    "GROUP BY survived "
    f"UNION ALL SELECT 'survivors_under_20', NULL, NULL, count(*) FROM passenger_manifest WHERE survived = '1' AND {_AGE} < 20 "
    f"UNION ALL SELECT 'deaths_under_20', NULL, NULL, count(*) FROM passenger_manifest WHERE survived = '0' AND {_AGE} < 20"
)


def _summary_sql(source: str, numeric: list[str], text: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, "
        f"avg(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS mean, "
        f"stddev_samp(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS stddev, "
        f"min(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS min_num, "
        f"max(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS max_num, "
        f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM ({source})"
        for c in numeric
    ] + [
        f"SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, min({c}), max({c}) FROM ({source})" for c in text
    ]
    return " UNION ALL ".join(parts)


MANIFEST_SUMMARY_SQL = _summary_sql(
    f"SELECT passenger_id, {_AGE} AS age, {_q.double_of('fare')} AS fare, survived, pclass, sex FROM passenger_manifest",
    ["passenger_id", "age", "fare"],
    ["survived", "pclass", "sex"],
)

MANIFEST_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} = '')" if t == "text" else "CAST(0 AS BIGINT)")
    + f" AS n_empty, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM passenger_manifest)) AS n_distinct, "
    + f"(SELECT v FROM (SELECT {r} AS v, count(*) AS k FROM passenger_manifest WHERE {c} IS NOT NULL GROUP BY {c}) "
    + "ORDER BY k DESC, v LIMIT 1) AS top_value, "
    + f"(SELECT count(*) AS k FROM passenger_manifest WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY k DESC LIMIT 1) AS top_n "
    + "FROM passenger_manifest"
    for c, t, r in [
        ("passenger_id", "num", "CAST(passenger_id AS VARCHAR)"),
        ("voyage_id", "num", "CAST(voyage_id AS VARCHAR)"),
        ("survived", "text", "survived"),
        ("pclass", "text", "pclass"),
        ("name", "text", "name"),
        ("sex", "text", "sex"),
        ("age", "text", "age"),
        ("siblings_spouses", "text", "siblings_spouses"),
        ("parents_children", "text", "parents_children"),
        ("fare", "text", "fare"),
        ("booked_at", "ts", "strftime(booked_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"),
    ]
)
