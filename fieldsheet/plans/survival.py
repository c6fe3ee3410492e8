"""The survival model: who survives a voyage, learnt from the passenger manifest.

Labelled passengers are split by a hash of their number. Gaps in a feature take its mean
over the training rows. The fitted steps are Spark ML stages saved as one model, so that
later passengers can be scored with it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_double, parse_int
from fieldsheet.operators import classification, evaluation, splitting
from fieldsheet.operators.features import as_array
from fieldsheet.plans.modelling import SPLIT_SEED, TEST_FRACTION
from fieldsheet.session import materialize, scratch_path
from fieldsheet.sources.tables import MANIFEST, read_table

COUNTED = ["pclass", "age", "siblings_spouses", "parents_children"]
FEATURES = [*COUNTED, "fare", "is_female"]


def passenger_features(manifest: DataFrame) -> DataFrame:
    """``passenger_id``, the features as numbers (NULL where missing) and ``label`` (1, 0 or NULL)."""
    fare, survived = parse_double("fare"), parse_int("survived")
    return manifest.select(
        "passenger_id",
        *[parse_int(c).cast("double").alias(c) for c in COUNTED],
        F.when(F.abs(fare) < float("inf"), fare).alias("fare"),
        F.coalesce(F.col("sex") == "female", F.lit(False)).cast("double").alias("is_female"),
        F.when(survived.isin(0, 1), survived.cast("double")).alias("label"),
    )


def fit_survival(train: DataFrame) -> PipelineModel:
    """Mean fill, vector and logistic regression, fitted on labelled :func:`passenger_features`."""
    filled = [f"{c}_filled" for c in FEATURES]
    imputer = Imputer(inputCols=FEATURES, outputCols=filled, strategy="mean").fit(train)
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    return PipelineModel([imputer, assembler, classification.fit_logistic(assembler.transform(imputer.transform(train)))])


def score_survival(passengers: DataFrame, model: PipelineModel) -> DataFrame:
    """``passenger_id, label, probability`` of survival and ``prediction`` (1.0 above one half)."""
    probability = F.element_at(as_array("probability"), 2)
    scored = model.transform(passengers).select("passenger_id", "label", probability.alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Share of (survivor, death) pairs that the scores rank rightly, ties counting half.

    NULL without such pairs. Every distinct score is a point of the curve.
    """
    if scored.select("label").distinct().count() < 2:
        return None
    exact = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    return exact.evaluate(scored)


def evaluate_survival_model(spark: SparkSession, tables_dir: str, output_dir: str) -> list[str]:
    """Fit, score and evaluate; write ``model``, ``scored_test`` and ``evaluation`` under ``output_dir``."""
    side = splitting.is_test_row("passenger_id", SPLIT_SEED, TEST_FRACTION)
    passengers = passenger_features(read_table(spark, tables_dir, MANIFEST)).withColumn("is_test", side)
    passengers = materialize(passengers, "passenger-features")
    labelled = passengers.filter(F.col("label").isNotNull())
    paths = [f"{output_dir.rstrip('/')}/{name}" for name in ("model", "scored_test", "evaluation")]
    fit_survival(labelled.filter(~F.col("is_test"))).save(paths[0])
    score_survival(labelled.filter("is_test"), PipelineModel.load(paths[0])).write.parquet(paths[1])
    scored = spark.read.parquet(paths[1])
    known = F.col("label").isNotNull()
    counts = passengers.agg(
        F.count_if(known & ~F.col("is_test")).alias("n_train"),
        F.count_if(known & F.col("is_test")).alias("n_test"),
        F.count_if(~known).alias("n_set_aside"),
    )
    precision = evaluation.weighted_precision(evaluation.prediction_label_pairs(scored)).first()[0]
    spark.createDataFrame(
        [(*counts.first(), area_under_roc(scored), precision)],
        "n_train bigint, n_test bigint, n_set_aside bigint, area_under_roc double, weighted_precision double",
    ).write.parquet(paths[2])
    return paths


def survival_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, area under the ROC curve and weighted precision of the survival model."""
    return spark.read.parquet(evaluate_survival_model(spark, tables_dir, scratch_path(spark, "survival-model"))[-1])
