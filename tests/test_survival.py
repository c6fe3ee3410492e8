"""The survival model against its own scored rows, counted pair by pair."""

from __future__ import annotations

import pytest

from fieldsheet.plans import survival
from fieldsheet.session import scratch_path


def test_survival_model_ranks_and_classifies_held_out_passengers(spark, sf_dir):
    model, scored_path, evaluation = survival.evaluate_survival_model(spark, sf_dir, scratch_path(spark, "survival"))
    row = spark.read.parquet(evaluation).first()
    manifest = spark.read.parquet(f"{sf_dir}/passenger_manifest.parquet")
    assert row["n_train"] + row["n_test"] + row["n_set_aside"] == manifest.count()
    scored = spark.read.parquet(scored_path).toPandas()
    assert len(scored) == row["n_test"]
    alive = scored[scored.label == 1].probability.to_numpy()
    dead = scored[scored.label == 0].probability.to_numpy()
    wins = (alive[:, None] > dead).mean() + (alive[:, None] == dead).mean() / 2
    assert row["area_under_roc"] == pytest.approx(wins, abs=1e-9)
    shares = scored.label.value_counts(normalize=True)
    assert row["weighted_precision"] > shares.max() ** 2 + 0.05
    again = survival.score_survival(survival.passenger_features(manifest), survival.PipelineModel.load(model))
    assert again.count() == manifest.count()


def test_roc_area_is_null_without_both_outcomes(spark):
    scored = spark.createDataFrame([(1.0, 0.3), (1.0, 0.6)], "label double, probability double")
    assert survival.area_under_roc(scored) is None
