"""The regularised fit, its warm start, and cross-validation on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from fieldsheet.operators import newton
from fieldsheet.plans import model_selection, modelling


def made_up(n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 3, n)
    x = rng.normal(0, 1, (n, 2)) + np.column_stack([y, -y])
    x[:5] = [[900.0, 0.0]] * 5  # a few mistyped readings
    return x, y


def frame(spark, x, y):
    rows = [(float(c), v.tolist(), i % 5) for i, (v, c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "label double, features array<double>, fold int")
    return df.withColumn("features", array_to_vector("features"))


def plain_optimum(x, y, strength, k=3):
    """Gradient descent on the standardised rows, by plain Newton steps over all of them in memory."""
    fit = newton.Fit(x.mean(axis=0), x.std(axis=0, ddof=1), np.bincount(y, minlength=k).astype(float), 1e-9, strength)
    for _ in range(500):
        fit.take(newton.batch_sums(fit.standard(x), y, fit.trial))
        if fit.done:
            return fit
    raise AssertionError("no optimum")


@pytest.mark.parametrize("strength", [0.0, 0.1])
def test_fit_reaches_the_penalised_optimum(spark, strength):
    x, y = made_up(900)
    slopes, intercepts = newton.fit_softmax(frame(spark, x, y), "features", "label", tolerance=1e-7, strength=strength)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    margin = x @ slopes.T + intercepts
    p = np.exp(margin - margin.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    pull = strength * slopes * x.std(axis=0, ddof=1)
    assert np.abs((p - np.eye(3)[y]).T @ z / len(x) + pull).max() < 1e-6
    assert np.abs((p - np.eye(3)[y]).sum(axis=0)).max() < 1e-3


def test_warm_start_saves_passes_over_all_rows(spark, monkeypatch):
    x, y = made_up(20000)
    rows, k, d = newton.narrow_rows(frame(spark, x, y), "features", "label")
    rows = rows.cache()
    count, mean, scale = newton.pooled(list(newton.fold_moments(rows, k, d).values()))
    assert mean == pytest.approx(x.mean(axis=0)) and scale == pytest.approx(x.std(axis=0, ddof=1))
    warm = newton.run_to_optimum(rows, [newton.Fit(mean, scale, count, 1e-4)])
    monkeypatch.setattr(newton, "sample_optimum", lambda *_: None)
    cold = newton.run_to_optimum(rows, [newton.Fit(mean, scale, count, 1e-4)])
    assert warm <= 6 and warm < cold


def test_cross_validation_equals_one_fit_per_fold(spark):
    x, y = made_up(500)
    found = model_selection.cross_validated_confusions(frame(spark, x, y), "features", "label", "fold", (0.0, 0.1), tolerance=1e-7)
    for strength, got in zip((0.0, 0.1), found):
        want, fold = np.zeros((3, 3), int), np.arange(500) % 5
        for f in range(5):
            fit = plain_optimum(x[fold != f], y[fold != f], strength)
            np.add.at(want, (y[fold == f], (fit.standard(x[fold == f]) @ fit.weights.T).argmax(axis=1)), 1)
        assert (got == want).all() and got.sum() == 500


def test_one_strength_is_chosen_and_its_model_kept(spark, sf_dir, tmp_path):
    small = sf_dir.replace("sf0.01", "sf0.001")
    rows = model_selection.select_species_model(spark, small, str(tmp_path)).collect()
    assert [r["strength"] for r in rows] == [0.0, 0.001, 0.01, 0.1]
    assert [r["is_chosen"] for r in rows].count(True) == 1
    assert max(rows, key=lambda r: (r["weighted_precision"], r["strength"]))["is_chosen"]
    sides = modelling.split_sides(spark, small)
    assert len({r["n"] for r in rows}) == 1 and rows[0]["n"] <= sides.where("NOT is_test").count()
    scorer = modelling.SpeciesScorer.load(spark, f"{tmp_path}/scorer")
    raw = spark.read.parquet(f"{small}/bird_measurements.parquet")
    assert modelling.score_unlabeled(raw, scorer).count() > 0
