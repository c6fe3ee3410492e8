"""Choosing how strongly the species classifier is regularised, by cross-validation.

All models, one for each strength and fold, are fitted together: every pass over the
training rows moves each of them a step on. Only training rows take part; the test rows
stay unseen for the final evaluation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.operators import classification, newton, splitting
from fieldsheet.plans.modelling import SPLIT_SEED, SpeciesScorer, prepare, split_labeled
from fieldsheet.session import scratch_path, scratch_table
from fieldsheet.sources.tables import MEASUREMENTS, read_table

STRENGTHS = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5


def _fold_fit(moments: dict, fold: int, strength: float, k: int, d: int, tolerance: float) -> newton.Fit:
    others = [m for f, m in moments.items() if f != fold]
    if others:
        return newton.Fit(*(newton.pooled(others)[i] for i in (1, 2, 0)), tolerance, strength, fold)
    nothing = newton.Fit(np.zeros(d), np.ones(d), np.zeros(k), tolerance, strength, fold, done=True)
    nothing.weights = nothing.trial  # without rows to learn from every class is as likely as the next
    return nothing


def cross_validated_confusions(
    rows: DataFrame, features: str, label: str, fold: str, strengths: Sequence[float] = STRENGTHS, tolerance: float = 1e-5
) -> np.ndarray:
    """Confusion table (true class by predicted class) of each strength, every row predicted once.

    Each row is predicted by the model that was fitted without its fold.
    """
    narrow, k, d = newton.narrow_rows(rows, features, label, fold)
    with scratch_table(narrow, "fold-rows") as written:
        moments = newton.fold_moments(written, k, d)
        fits = {(s, f): _fold_fit(moments, f, strength, k, d, tolerance) for s, strength in enumerate(strengths) for f in moments}
        newton.run_to_optimum(written, list(fits.values()))

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(strengths), k, k), np.int64)
            for batch in batches:
                x, y, own = batch.iloc[:, 2:].to_numpy(float), batch["y"].to_numpy(), batch["fold"].to_numpy()
                for (s, f), fit in fits.items():
                    at = own == f
                    if at.any():
                        np.add.at(total[s], (y[at], (fit.standard(x[at]) @ fit.weights.T).argmax(axis=1)), 1)
            yield pd.DataFrame({"i": np.arange(total.size), "n": total.ravel()})

        found = written.mapInPandas(predict, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    return found.sort_values("i")["n"].to_numpy().reshape(len(strengths), k, k)


def weighted_precision(confusion: np.ndarray) -> float:
    """Precision of each class, weighted by its share of the rows; 0 for a class never predicted."""
    predicted = confusion.sum(axis=0)
    precision = np.diag(confusion) / np.where(predicted > 0, predicted, 1)
    return float((confusion.sum(axis=1) * precision).sum() / confusion.sum())


def select_species_model(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Compare the strengths, then fit the best one on all training rows and keep it.

    Writes ``comparison`` (``strength, n, weighted_precision, is_chosen``) and the saved
    ``scorer`` under ``output_dir``, and returns the comparison. Of equally good strengths the
    greatest is chosen.
    """
    data = prepare(read_table(spark, tables_dir, MEASUREMENTS))
    train = split_labeled(data).where(~F.col("is_test"))
    fold = splitting.hash_bucket("sample_id", SPLIT_SEED) % FOLDS
    confusions = cross_validated_confusions(train.withColumn("fold", fold), "features", "label", "fold")
    scores = [weighted_precision(c) for c in confusions]
    chosen = max(range(len(STRENGTHS)), key=lambda i: (scores[i], STRENGTHS[i]))
    rows = [(s, int(c.sum()), score, i == chosen) for i, (s, c, score) in enumerate(zip(STRENGTHS, confusions, scores))]
    model = classification.fit_scaled_classifier(train.drop("is_test"), strength=STRENGTHS[chosen])
    SpeciesScorer(data.repair, data.indexer, model).save(spark, f"{output_dir}/scorer")
    comparison = spark.createDataFrame(rows, "strength double, n bigint, weighted_precision double, is_chosen boolean")
    comparison.coalesce(1).write.parquet(f"{output_dir}/comparison")
    return spark.read.parquet(f"{output_dir}/comparison")


def species_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strengths of regularisation compared by cross-validation, and the one that was chosen."""
    return select_species_model(spark, tables_dir, scratch_path(spark, "model-selection"))
