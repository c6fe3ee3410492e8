"""The classifier job: split laws, fit optimality, scoring laws and held-out quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fieldsheet.operators import classification, evaluation, splitting
from fieldsheet.operators.features import as_array
from fieldsheet.operators.newton import NotConverged, fit_softmax
from fieldsheet.plans import modelling


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/bird_measurements.parquet")
    return modelling.train_classifier(raw)


def test_keyed_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "sample_id")
    flag = splitting.is_test_row("sample_id")
    one = {r[0] for r in df.coalesce(1).filter(flag).collect()}
    many = {r[0] for r in df.repartition(17).filter(flag).collect()}
    assert one == many
    train, test = splitting.keyed_split(df, "sample_id")
    assert train.count() + test.count() == 5000
    assert 0.17 < len(one) / 5000 < 0.23


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 3000)
    train, test = splitting.random_split(df)
    a, b = {r[0] for r in train.collect()}, {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 3000


def test_scores_are_probabilities_and_predictions_are_argmax(trained):
    scored = classification.scored_table(trained.model.transform(trained.test), ["sample_id", "label"]).collect()
    k = len(trained.data.species_labels)
    for r in scored[:500]:
        p = np.array(r["probability"])
        assert len(p) == k and len(r["raw_prediction"]) == k
        assert abs(p.sum() - 1.0) < 1e-9 and (p >= 0).all()
        assert r["prediction"] == float(np.argmax(p))


def test_refit_gives_the_same_predictions(trained):
    again = classification.fit_scaled_classifier(trained.train)
    a = trained.model.transform(trained.test).select("sample_id", "prediction").collect()
    b = again.transform(trained.test).select("sample_id", "prediction").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_held_out_precision_beats_the_majority_class(trained):
    pairs = evaluation.prediction_label_pairs(trained.model.transform(trained.test))
    precision = evaluation.weighted_precision(pairs).first()[0]
    majority = trained.train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = evaluation.weighted_precision(pairs.withColumn("prediction", F.lit(majority))).first()[0]
    assert 0.0 <= precision <= 1.0
    assert precision > baseline + 0.2


def test_fit_satisfies_the_moment_conditions(trained):
    """At the optimum, predicted class totals and probability-weighted feature sums
    equal the observed ones on the training rows (after scaling)."""
    scored = trained.model.transform(trained.train).select(
        "label", as_array("scaled_features").alias("x"), as_array("probability").alias("p")
    )
    rows = scored.collect()
    labels = np.array([r["label"] for r in rows], dtype=int)
    x = np.array([r["x"] for r in rows])
    p = np.array([r["p"] for r in rows])
    onehot = np.eye(p.shape[1])[labels]
    counts = onehot.sum(axis=0)
    # Classes of a handful of rows converge last; they are held to an absolute bound.
    big = counts >= 10
    np.testing.assert_allclose(p.sum(axis=0)[big], counts[big], rtol=1e-3)
    np.testing.assert_allclose(p.sum(axis=0)[~big], counts[~big], atol=5e-3)
    scale = onehot.T @ np.abs(x)
    assert (np.abs(p.T @ x - onehot.T @ x)[big] <= 1e-3 * scale[big] + 1e-6).all()


def test_unlabeled_scores_name_a_known_species(spark, sf_dir, trained):
    raw = spark.read.parquet(f"{sf_dir}/bird_measurements.parquet")
    rows = modelling.score_unlabeled(raw, trained).collect()
    k = len(trained.data.species_labels)
    assert rows
    for r in rows:
        assert r["predicted_species"] in trained.data.species_labels
        assert 1.0 / k - 1e-12 <= r["probability"] <= 1.0


def test_scaled_slots_have_mean_zero_and_unit_sample_deviation(spark, sf_dir):
    scaled = modelling.scaled_measurements(spark, sf_dir)
    stats = scaled.select(
        *[F.avg(F.col("scaled")[i]).alias(f"m{i}") for i in range(4)],
        *[F.stddev_samp(F.col("scaled")[i]).alias(f"s{i}") for i in range(4)],
    ).first()
    for i in range(4):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0, rel=1e-9)


def test_keyed_split_keeps_copies_of_a_sample_together(spark, sf_dir):
    sides = modelling.split_sides(spark, sf_dir)
    assert sides.groupBy("sample_id").agg(F.count_distinct("is_test").alias("k")).filter("k > 1").count() == 0


def _assert_optimal(coefficients: list, rows: list, k: int):
    """Predicted class totals and feature sums equal the observed ones to 1e-3."""
    x = np.array([r["features"] for r in rows], float)
    y = np.eye(k)[[int(r["label"]) for r in rows]]
    w = np.zeros((k, x.shape[1] + 1))
    for c, slot, value in coefficients:
        w[int(c), slot] = value  # slot -1 is the intercept
    margin = np.column_stack([x, np.ones(len(x))]) @ w.T
    p = np.exp(margin - margin.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    n = y.sum(axis=0)
    assert (np.abs(p.sum(axis=0) - n) <= 1e-3 * n).all()
    assert (np.abs((p - y).T @ x) <= 1e-3 * n[:, None] * x.std(axis=0) + 1e-9).all()
    assert (p.argmax(axis=1) == y.argmax(axis=1)).mean() > n.max() / n.sum()


def test_fit_of_all_usable_rows_is_optimal(spark, sf_dir):
    got = [tuple(r) for r in modelling.logistic_coefficients(spark, sf_dir).collect()]
    rows = modelling.labeled_scaled(spark, sf_dir).collect()
    _assert_optimal(got, rows, len({r["label"] for r in rows}))


def test_unscaled_fit_is_optimal(spark, sf_dir, trained):
    got = [tuple(r) for r in modelling.unscaled_logistic_coefficients(spark, sf_dir).collect()]
    rows = trained.train.select("label", as_array("features").alias("features")).collect()
    _assert_optimal(got, rows, len(trained.data.species_labels))


def test_fit_with_extreme_readings_and_two_classes(spark):
    rng = np.random.default_rng(1)
    label = rng.integers(0, 2, 600)
    values = rng.normal(40 + 4 * label, 4)
    values[:9], label[:9] = [9999, -1, 0] * 3, [1, 0, 0] * 3  # readings as they are sometimes mistyped
    data = [(float(y), [float(v)]) for y, v in zip(label, values)]
    df = spark.createDataFrame(data, "label double, features array<double>")
    df = df.withColumn("features", array_to_vector("features"))
    model = classification.fit_logistic(df)
    rows = classification.coefficient_rows(model)
    assert [(k, j) for k, j, _ in rows] == [(0.0, -1), (0.0, 0), (1.0, -1), (1.0, 0)]
    _assert_optimal(rows, [{"label": y, "features": x} for y, x in data], 2)


def test_fit_that_cannot_finish_raises(spark, trained):
    with pytest.raises(NotConverged):
        fit_softmax(trained.train, "features", "label", most_steps=1)


def test_saved_scorer_scores_like_the_fitted_one(spark, sf_dir, trained, tmp_path):
    raw = spark.read.parquet(f"{sf_dir}/bird_measurements.parquet")
    path = str(tmp_path / "scorer")
    trained.scorer.save(spark, path)
    loaded = modelling.SpeciesScorer.load(spark, path)
    a = sorted(map(tuple, modelling.score_unlabeled(raw, trained).collect()))
    b = sorted(map(tuple, modelling.score_unlabeled(raw, loaded).collect()))
    assert a == b and a


def test_modelling_job_writes_its_outputs(spark, sf_dir, tmp_path):
    small = sf_dir.replace("sf0.01", "sf0.001")
    paths = modelling.evaluate_species_classifier(spark, small, str(tmp_path / "run"))
    evaluation_row = spark.read.parquet(paths[3]).first()
    assert 0.0 <= evaluation_row["weighted_precision"] <= 1.0
    rows = spark.read.parquet(f"{small}/bird_measurements.parquet").count()
    assert evaluation_row["n_train"] + evaluation_row["n_test"] + evaluation_row["n_set_aside"] == rows
    assert spark.read.parquet(paths[2]).count() == evaluation_row["n_test"]
    assert modelling.SpeciesScorer.load(spark, paths[1]).species_labels


def test_exploration_job_writes_report_and_summary(spark, sf_dir, tmp_path):
    from fieldsheet.plans.manifest import explore_manifest
    from fieldsheet.sources.csv import write_csv

    small = sf_dir.replace("sf0.01", "sf0.001")
    csv = str(tmp_path / "manifest")
    write_csv(spark.read.parquet(f"{small}/passenger_manifest.parquet").drop("booked_at"), csv)
    report, summary = explore_manifest(spark, csv, str(tmp_path / "out"))
    sections = {r["section"] for r in spark.read.parquet(report).collect()}
    assert {"pclass_value", "parents_children_distinct", "survival", "survivors_under_20", "deaths_under_20"} <= sections
    assert spark.read.parquet(summary).count() == 6


def test_scaled_fit_reports_its_scaler_and_is_optimal(spark, sf_dir, trained):
    rows = modelling.scaled_model_coefficients(spark, sf_dir).collect()
    train = [(r["label"], list(r["features"])) for r in trained.train.select("label", "features").collect()]
    x = np.array([f for _, f in train])
    for r in rows:
        if r["slot"] < 0:
            assert r["scale_mean"] is None and r["scale_std"] is None
        else:
            assert r["scale_mean"] == pytest.approx(x[:, r["slot"]].mean(), rel=1e-6)
            assert r["scale_std"] == pytest.approx(x[:, r["slot"]].std(ddof=1), rel=1e-6)
    assert len(rows) == len({label for label, _ in train}) * 7


def test_unkeyed_split_covers_the_training_table(spark, sf_dir):
    sides = {r["is_test"]: r["count"] for r in modelling.unkeyed_random_split(spark, sf_dir).groupBy("is_test").count().collect()}
    total = modelling.labeled_raw(spark, sf_dir).count()
    assert sum(sides.values()) == total
    assert abs(sides[True] / total - 0.2) < 0.03


def test_classifier_evaluation_counts_every_row(spark, sf_dir):
    row = modelling.species_classifier_evaluation(spark, sf_dir).first()
    raw = spark.read.parquet(f"{sf_dir}/bird_measurements.parquet")
    assert row["n_train"] + row["n_test"] + row["n_set_aside"] == raw.count()
    assert 0.5 < row["weighted_precision"] <= 1
