"""Scoring arriving measurement sheets with a classifier fitted beforehand."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsheet.plans.modelling import SpeciesScorer, TrainedClassifier, score_unlabeled


def stream_unlabeled_scores(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    trained: SpeciesScorer | TrainedClassifier,
    output: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Predict the species of arriving rows whose species is missing; append to a table.

    The fill values, modes, dictionaries, scaler and classifier are those of
    ``trained`` (a fitted classifier, or a scorer saved by a batch job and loaded
    with ``SpeciesScorer.load``) and stay fixed. The parquet sink commits each micro-batch with the
    checkpoint, so a restart neither loses nor repeats predictions.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    scored = score_unlabeled(stream, trained)
    writer = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
