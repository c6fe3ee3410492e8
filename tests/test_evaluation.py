"""Metrics read from the confusion table."""

from __future__ import annotations

import pytest

from fieldsheet.operators.evaluation import confusion_counts, weighted_precision


def test_weighted_precision_gives_zero_to_a_class_never_predicted(spark):
    pairs = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (1.0, 1.0), (0.0, 2.0)], "prediction double, label double"
    )
    assert weighted_precision(pairs).first()[0] == pytest.approx(5 / 9)
    assert sum(r["n"] for r in confusion_counts(pairs).collect()) == 6


def test_weighted_precision_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "prediction double, label double")
    assert weighted_precision(empty).first()[0] is None
