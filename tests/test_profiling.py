"""Profiles on small hand-made tables, including NULLs, ties and sentinels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsheet.operators import profiling
from fieldsheet.operators.ordering import frequency_positions, with_positions


@pytest.fixture()
def letters(spark):
    return spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None]], "v string")


def test_distinct_count_counts_null_once(spark, letters):
    assert profiling.distinct_count(letters, "v").first()["n_distinct"] == 4
    empty = spark.createDataFrame([], "v string")
    assert profiling.distinct_count(empty, "v").first()["n_distinct"] == 0


def test_modes_let_null_win_and_break_ties_by_code_point(spark, letters):
    row = profiling.column_modes(letters, ["v"]).first()
    assert (row["mode"], row["mode_is_null"], row["n"]) == (None, True, 3)
    valid = profiling.column_modes(letters, ["v"], skip_null=True).first()
    assert (valid["mode"], valid["n"]) == ("a", 2)
    assert profiling.column_modes(spark.createDataFrame([], "v string"), ["v"]).count() == 0


def test_top_value_is_empty_for_an_empty_table(spark, letters):
    assert tuple(profiling.top_value(letters, "v").first()) == (None, 3)
    assert profiling.top_value(spark.createDataFrame([], "v string"), "v").count() == 0


def test_describe_summary_of_text_and_float_columns(spark):
    df = spark.createDataFrame(
        [("9", 1.0), ("10", float("nan")), ("NA", 3.0), (None, None)], "t string, x float"
    )
    rows = {r["column_name"]: r for r in profiling.describe_summary(df, ["t", "x"]).collect()}
    assert rows["t"]["n"] == 3 and rows["t"]["min_text"] == "10" and rows["t"]["max_text"] == "NA"
    assert rows["t"]["mean"] is None
    assert rows["x"]["n"] == 3
    assert rows["x"]["mean"] == pytest.approx(2.0)
    assert rows["x"]["stddev"] == pytest.approx(2**0.5)
    assert (rows["x"]["min_num"], rows["x"]["max_num"]) == (1.0, 3.0)


def test_null_counts_only_count_sql_null(spark):
    df = spark.createDataFrame([("NA", float("nan")), ("", None), (None, 1.0)], "s string, x double")
    got = {r["column_name"]: (r["data_type"], r["n_null"]) for r in profiling.null_counts(df).collect()}
    assert got == {"s": ("string", 1), "x": ("double", 1)}


def test_columns_with_dots_and_backticks(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None)], "`a.b` string, `c``d` string")
    got = {r["column_name"]: r["n_distinct"] for r in profiling.cardinality_profile(df, ["a.b", "c`d"]).collect()}
    assert got == {"a.b": 1, "c`d": 2}


def test_full_column_profile_renders_timestamps_in_utc(spark):
    df = spark.createDataFrame(
        [(1, "x", "2020-01-02 03:04:05.123456"), (2, "", "2020-01-02 03:04:05.123456"), (2, None, None)],
        "id long, s string, ts string",
    ).withColumn("ts", F.to_timestamp("ts"))
    rows = {r["column_name"]: r for r in profiling.full_column_profile(df).collect()}
    assert tuple(rows["id"])[1:] == (3, 0, 0, 2, "2", 2)
    assert tuple(rows["s"])[1:] == (3, 1, 1, 3, "", 1)
    assert tuple(rows["ts"])[1:] == (3, 1, 0, 2, "2020-01-02 03:04:05", 2)


def test_positions_match_a_brute_force_sort_across_partitions(spark):
    # Many partitions and many ties, so offsets between partitions matter.
    rows = [(f"v{i % 37:02d}", (i * 7919) % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "value string, n long").repartition(13)
    got = [tuple(r) for r in with_positions(df, [F.desc("n"), F.asc("value")]).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [g[2] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[0], g[1]) for g in got] == want


def test_frequency_positions_put_null_last_among_ties(spark):
    counts = spark.createDataFrame([("b", 2), (None, 2), ("a", 2), ("c", 5)], "value string, n long")
    got = [tuple(r) for r in frequency_positions(counts, "value").orderBy("position").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2), (4, None, 2)]


def test_marker_counts_tell_kinds_of_missing_apart(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", " ", "\t ", "NA", ".", "na", "x"]], "c string")
    row = profiling.marker_counts(df, ["c"]).first()
    assert tuple(row)[1:] == (1, 1, 2, 1, 1)


def test_empty_tables_give_zero_counts_and_null_statistics(spark):
    empty = spark.createDataFrame([], "s string, x float, t timestamp")
    summary = {r["column_name"]: r for r in profiling.describe_summary(empty, ["s", "x"]).collect()}
    assert summary["s"]["n"] == 0 and summary["s"]["min_text"] is None
    assert summary["x"]["n"] == 0 and summary["x"]["mean"] is None and summary["x"]["stddev"] is None
    assert {r["n_null"] for r in profiling.null_counts(empty).collect()} == {0}
    assert profiling.row_count(empty).first()["n"] == 0
    rows = {r["column_name"]: tuple(r)[1:] for r in profiling.full_column_profile(empty).collect()}
    assert rows == {"s": (0, 0, 0, 0, None, None), "x": (0, 0, 0, 0, None, None), "t": (0, 0, 0, 0, None, None)}
    assert {r["n_distinct"] for r in profiling.cardinality_profile(empty, ["s", "x"]).collect()} == {0}


def test_a_sentinel_can_be_the_profile_mode_but_not_the_repair_mode(spark):
    from fieldsheet.operators.repair import fit_mode_repair

    df = spark.createDataFrame([(v,) for v in ["NA", "NA", "NA", "x", "y", "y"]], "s string")
    assert profiling.column_modes(df, ["s"]).first()["mode"] == "NA"
    assert fit_mode_repair(df, ["s"]).modes == {"s": "y"}


def test_positions_and_sketches_of_an_empty_table(spark):
    from fieldsheet.operators.approximate import approx_distinct_counts, approx_top_values

    empty = spark.createDataFrame([], "value string, n long")
    assert frequency_positions(empty, "value").count() == 0
    assert approx_top_values(empty, "value").count() == 0
    assert {r[1] for r in approx_distinct_counts(empty, ["value"]).collect()} == {0}
