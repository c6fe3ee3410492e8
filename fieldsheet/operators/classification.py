"""Multinomial logistic regression, alone or behind a scaler, and its fitted state."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.util import Identifiable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

from fieldsheet.operators.features import as_array
from fieldsheet.operators.newton import fit_softmax


def logistic_model(
    spark: SparkSession, coefficients: np.ndarray, intercepts: np.ndarray, features: str
) -> LogisticRegressionModel:
    """Spark's own multinomial model with the given coefficients, to score and to save."""
    sc, (k, d) = spark.sparkContext, coefficients.shape
    matrix = _py2java(sc, DenseMatrix(k, d, coefficients.ravel(order="F").tolist()))
    name = Identifiable()._randomUID()
    java = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", name, matrix, _py2java(sc, DenseVector(intercepts)), k, True
    )
    java.set(java.getParam("featuresCol"), features)
    return LogisticRegressionModel(java)


def fit_logistic(
    df: DataFrame, features: str = "features", label: str = "label", strength: float = 0.0
) -> LogisticRegressionModel:
    """Multinomial logistic regression at its optimum, with intercepts; not regularised unless ``strength`` is given."""
    return logistic_model(df.sparkSession, *fit_softmax(df, features, label, strength=strength), features)


def fit_scaled_classifier(
    df: DataFrame, features: str = "features", label: str = "label", scaled: str = "scaled_features", strength: float = 0.0
) -> PipelineModel:
    """A scaler (mean 0, sample deviation 1 per slot) feeding logistic regression, fitted as one model."""
    scaler = StandardScaler(inputCol=features, outputCol=scaled, withMean=True, withStd=True).fit(df)
    return PipelineModel([scaler, fit_logistic(scaler.transform(df), scaled, label, strength)])


def coefficient_rows(model: LogisticRegressionModel) -> list[tuple[float, int, float]]:
    """``(class_label, slot, coefficient)`` with slot -1 the class intercept."""
    weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    rows = []
    for k, (w, b) in enumerate(zip(weights, intercepts)):
        rows.append((float(k), -1, float(b)))
        rows += [(float(k), j, float(x)) for j, x in enumerate(w)]
    return rows


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model), "class_label double, slot int, coefficient double")


def scored_table(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Scored rows with margins and probabilities as ``array<double>``."""
    return scored.select(
        *keep,
        as_array("rawPrediction").alias("raw_prediction"),
        as_array("probability").alias("probability"),
        "prediction",
    )
