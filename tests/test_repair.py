"""Repair: constants, means and modes fill gaps exactly once and leave other values alone."""

from __future__ import annotations

import pytest

from fieldsheet.operators import profiling
from fieldsheet.operators.repair import fill_gaps, fit_mean_fill, fit_mode_repair, replace_values
from fieldsheet.plans.measurements import clean_measurements, fit_measurement_repair, cast_measurements


def test_constant_fill_is_stored_in_the_column_type(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.5,)], "x float")
    got = [r[0] for r in fill_gaps(df, {"x": 43.922}).collect()]
    assert got == [43.922000885009766, 43.922000885009766, 1.5]


def test_mean_fill_ignores_nan_and_leaves_an_empty_column_alone(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (None, None), (4.0, None)], "x float, y float")
    fill = fit_mean_fill(df, ["x", "y"], scale=3)
    assert fill.values == {"x": 2.5, "y": None}
    filled = fill.transform(df)
    assert [r[0] for r in filled.collect()] == [1.0, 2.5, 2.5, 4.0]
    assert fit_mean_fill(filled, ["x"]).transform(filled).collect() == filled.collect()


def test_replace_values_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", "na", ".", "", None, " NA"]], "s string")
    got = [r[0] for r in replace_values(df, "s", {"NA": "m", ".": "m"}).collect()]
    assert got == ["m", "na", "m", "", None, " NA"]


def test_mode_repair_skips_null_and_sentinels_in_the_vote(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None, "NA", "NA", "NA", "."]], "s string")
    repair = fit_mode_repair(df, ["s"])
    assert repair.modes == {"s": "a"}
    got = [r[0] for r in repair.transform(df).collect()]
    assert got == ["b", "b", "a", "a", "c", None, None, None, "a", "a", "a", "a"]
    assert fit_mode_repair(repair.transform(df), ["s"]).transform(repair.transform(df)).collect() == repair.transform(df).collect()


def test_column_without_valid_value_is_unchanged(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", ".", None]], "s string")
    repair = fit_mode_repair(df, ["s"])
    assert repair.modes == {"s": None}
    assert repair.transform(df).collect() == df.collect()


def test_cleaning_is_idempotent_and_keeps_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/bird_measurements.parquet")
    cleaned = clean_measurements(raw)
    again = fit_measurement_repair(cleaned).transform(cleaned)
    assert cleaned.count() == raw.count()
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)
    cast = cast_measurements(raw)
    assert cast.schema["body_mass_g"].dataType.typeName() == "float"


def test_cleaning_job_from_a_csv_export_matches_the_table_job(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from fieldsheet.plans.measurements import cleaning_run, read_measurement_csv
    from fieldsheet.sources.csv import write_csv

    raw = spark.read.parquet(f"{sf_dir.replace('sf0.01', 'sf0.001')}/bird_measurements.parquet")
    text_only = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    write_csv(text_only, str(tmp_path / "sheets"))
    run = cleaning_run(read_measurement_csv(spark, str(tmp_path / "sheets")))
    expected = clean_measurements(raw)  # quoted empty fields, ids and timestamps come back as they were
    key = lambda r: repr(tuple(r))
    assert sorted(run.cleaned.collect(), key=key) == sorted(expected.collect(), key=key)
    audit = {r["column_name"]: r["n"] for r in run.audit.collect()}
    rows = expected.collect()
    assert audit == {c: sum(r[c] in (None, "") for r in rows) for c in ["species", "island", "sex"]}
    assert {r["column_name"] for r in run.cardinality.collect()} == {"species", "island", "sex"}
    assert sum(r["n"] for r in run.value_counts.collect()) == 3 * raw.count()


def test_cleaning_job_writes_every_output_table(spark, sf_dir, tmp_path):
    from fieldsheet.plans.measurements import clean_measurement_sheets

    source = f"{sf_dir.replace('sf0.01', 'sf0.001')}/bird_measurements.parquet"
    paths = clean_measurement_sheets(spark, source, str(tmp_path / "out"))
    assert [p.rsplit("/", 1)[1] for p in paths] == ["cleaned", "null_counts", "cardinality", "value_counts", "audit"]
    assert spark.read.parquet(paths[0]).count() == spark.read.parquet(source).count()
    assert spark.read.parquet(paths[4]).count() == 3


# Made up for the test: gaps, sentinels, blanks, an unknown number and a row that comes twice.
SHEET_ROWS = [
    (1, "Adelie", "Dream", "39.1", "18.7", "181", "3750", "MALE", "seen from afar,\nthen caught"),
    (1, "Adelie", "Dream", "39.1", "18.7", "181", "3750", "MALE", "seen from afar,\nthen caught"),
    (2, "NA", ".", "NA", "NaN", "", None, "NA", None),
    (3, "Gentoo", "", "46,1", " 13.2 ", "211", "4500", None, ""),
    (4, None, "Biscoe", "50.0", "16.3", "230", "5700", ".", 'a "quoted" remark'),
]
SHEET_SCHEMA = (
    "sample_id bigint, species string, island string, culmen_length_mm string, culmen_depth_mm string, "
    "flipper_length_mm string, body_mass_g string, sex string, remarks string"
)


@pytest.mark.parametrize("rows", [SHEET_ROWS, []], ids=["odd rows", "no rows"])
def test_cleaning_job_parses_a_csv_export_once_and_reports_the_same(spark, tmp_path, monkeypatch, rows):
    from fieldsheet.plans import measurements
    from fieldsheet.sources.csv import write_csv

    raw = spark.createDataFrame(rows, SHEET_SCHEMA)
    outputs = ["cleaned", "null_counts", "cardinality", "value_counts", "audit"]
    plain = measurements.cleaning_run(raw)
    expected = {name: sorted(map(repr, getattr(plain, name).collect())) for name in outputs}
    write_csv(raw, str(tmp_path / "sheets"))
    read = []

    def noting_inputs(fit_or_write):
        def noted(given, *args):
            tables = [getattr(given, name) for name in outputs] if isinstance(given, measurements.CleaningRun) else [given]
            read.extend(f for df in tables for f in df.inputFiles())
            return fit_or_write(given, *args)

        return noted

    for name in ["fit_measurement_repair", "write_cleaning_run"]:
        monkeypatch.setattr(measurements, name, noting_inputs(getattr(measurements, name)))
    paths = measurements.clean_measurement_sheets(spark, str(tmp_path / "sheets"), str(tmp_path / "out"), csv=True)
    assert {n: sorted(map(repr, spark.read.parquet(p).collect())) for n, p in zip(outputs, paths, strict=True)} == expected
    assert read and not [f for f in read if f.endswith(".csv")]


def test_modes_and_cardinality_from_value_counts_equal_those_from_rows(spark):
    values = [("b", None), ("b", None), ("a", "NA"), ("a", "x"), (None, ""), ("NA", "."), ("NA", "."), ("NA", ".")]
    for df in [spark.createDataFrame(values, "s string, t string"), spark.createDataFrame([], "s string, t string")]:
        counts = profiling.long_value_counts(df, ["s", "t"])
        assert fit_mode_repair(df, ["s", "t"], counts=counts) == fit_mode_repair(df, ["s", "t"])
        from_counts, from_rows = (profiling.cardinality_profile(df, ["s", "t"], c) for c in (counts, None))
        assert sorted(from_counts.collect()) == sorted(from_rows.collect())
