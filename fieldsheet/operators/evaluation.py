"""Multiclass evaluation from (prediction, label) pairs.

Every metric is read from the confusion table, which an aggregate with a map-side
partial step builds: its size is the square of the number of classes, whatever the
number of scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prediction_label_pairs(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return scored.select(F.col(prediction).alias("prediction"), F.col(label).alias("label"))


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """Rows per (label, prediction) that occur: ``(label, prediction, n)``."""
    return pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def weighted_precision_from_confusion(confusion: DataFrame) -> DataFrame:
    """One row: sum over true classes k of (n_k / N) * TP_k / P_k, 0 where P_k is 0.

    NULL when there are no rows.
    """
    by_label = confusion.groupBy(F.col("label").alias("k")).agg(
        F.sum("n").alias("n_k"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("tp")
    )
    by_prediction = confusion.groupBy(F.col("prediction").alias("k")).agg(F.sum("n").alias("p_k"))
    per_class = by_label.join(by_prediction, "k", "left")
    precision = F.when(F.col("p_k") > 0, F.coalesce(F.col("tp"), F.lit(0)) / F.col("p_k")).otherwise(F.lit(0.0))
    return per_class.agg(
        (F.sum(F.col("n_k") * precision) / F.sum("n_k")).cast("double").alias("weighted_precision")
    )


def weighted_precision(pairs: DataFrame) -> DataFrame:
    return weighted_precision_from_confusion(confusion_counts(pairs))
