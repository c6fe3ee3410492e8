"""Dictionaries, vectors and scaling on small tables."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import SparseVector

from fieldsheet.operators.features import as_array, assemble, fit_category_index, fit_scaler


def test_dictionary_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", "é", "Z"]], "v string")
    index = fit_category_index(df, ["v"])
    assert index.labels["v"] == ["a", "b", "Z", "c", "é"]
    got = {r["v"]: r["v_index"] for r in index.transform(df).collect()}
    assert got == {"a": 0.0, "b": 1.0, "Z": 2.0, "c": 3.0, "é": 4.0}


def test_dictionary_fails_or_skips_null_and_unseen_values(spark):
    train = spark.createDataFrame([("a",), ("b",)], "v string")
    index = fit_category_index(train, ["v"])
    other = spark.createDataFrame([("a",), (None,), ("zz",)], "v string")
    with pytest.raises(Exception):
        index.transform(other).collect()
    assert index.transform(other, handle_invalid="skip").count() == 1


def test_assembler_keeps_order_and_fails_on_null(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double, e double, f double")
    row = assemble(df, ["a", "b", "c", "d", "e", "f"], "v").first()
    assert isinstance(row["v"], SparseVector)
    assert assemble(df, ["f", "a"], "v").select(as_array("v")).first()[0] == [1.0, 0.0]
    bad = spark.createDataFrame([(None, 1.0)], "a double, b double")
    with pytest.raises(Exception):
        assemble(bad, ["a", "b"], "v").collect()


def test_scaler_uses_sample_deviation_and_zero_for_constant_slots(spark):
    df = assemble(spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double"), ["x", "y"], "v")
    model = fit_scaler(df, "v", "z")
    got = sorted(r[0] for r in model.transform(df).select(as_array("z")).collect())
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
