"""Publishing whole-result snapshots from a streaming aggregate or a table that batches update.

A complete-mode aggregate emits its full, small result every micro-batch. Each
snapshot is written to ``<output>/epoch=<n>``; rewriting the same epoch after a
retry replaces it. Readers take the newest epoch whose write has finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def snapshot_writer(output: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{output}/epoch={epoch_id:012d}")

    return write


def start_snapshots(
    aggregate: DataFrame,
    output: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``aggregate`` in complete mode, writing every snapshot under ``output``.

    ``available_now`` processes what has arrived (in several micro-batches) and
    stops; otherwise the query runs every ``processing_time``.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(output, shape))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def finished_epochs(spark: SparkSession, output: str) -> list[int]:
    """Epochs under ``output`` whose write has finished, which Spark marks with a ``_SUCCESS`` file."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/epoch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(f.getPath().getParent().getName().removeprefix("epoch=")) for f in found or []]


def read_epoch(spark: SparkSession, output: str, epoch: int, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{output}/epoch={epoch:012d}")


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest finished snapshot under ``output``."""
    epochs = finished_epochs(spark, output)
    if not epochs:
        raise FileNotFoundError(f"no finished snapshot under {output}")
    return read_epoch(spark, output, max(epochs))


def keep_table(
    stream: DataFrame, merge: Callable[[DataFrame, DataFrame | None], DataFrame], output: str, checkpoint: str
) -> StreamingQuery:
    """Update a table with every batch of ``stream``, then stop when none is left.

    ``merge`` gets the batch and the table as the batches before it left it, None at first, and
    returns the whole next version. It is written as a new snapshot, so readers never see half a
    batch. A batch that runs again after a failure starts from the same version and replaces its own.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        earlier = [e for e in finished_epochs(session, output) if e < epoch]
        merged = merge(batch, read_epoch(session, output, max(earlier)) if earlier else None)
        merged.write.mode("overwrite").parquet(f"{output}/epoch={epoch:012d}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
