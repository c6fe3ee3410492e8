"""Counts kept current over arriving files: text line counts, NULL counts, species counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsheet.functions.names import col_ref
from fieldsheet.operators.rows import struct_rows
from fieldsheet.plans.measurements import cast_measurements
from fieldsheet.plans.text import REPORT_NEEDLES
from fieldsheet.session import session_with
from fieldsheet.streaming.publish import start_snapshots


def stream_line_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    needles: Iterable[str] = REPORT_NEEDLES,
    files_per_batch: int = 100_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Lines holding each needle, and all lines, over text files arriving in ``source``.

    A file that arrives twice counts twice. Snapshots have the columns
    ``needle, n_lines, n_total``. The query runs in a session of its own, so
    ``spark.streams`` doesn't list it.
    """
    needles = list(dict.fromkeys(needles))
    # Spark looks up the files of a batch before it reads them, by default in one task per file
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    session = session_with(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks})
    lines = session.readStream.option("maxFilesPerTrigger", files_per_batch).text(source)
    agg = lines.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("value").contains(F.lit(n))).alias(f"_{i}") for i, n in enumerate(needles)],
    )

    def shape(batch: DataFrame) -> DataFrame:
        return struct_rows(
            batch,
            [{"needle": F.lit(n), "n_lines": F.col(f"_{i}"), "n_total": F.col("_total")} for i, n in enumerate(needles)],
        )

    return start_snapshots(agg, output, checkpoint, shape, available_now)


def _measurement_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def stream_null_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """NULLs per column of the cast measurements as sheets arrive; late rows count too.

    There is no watermark: a count never closes, so no row is dropped for
    lateness, and the state is one counter per column. Snapshots have the columns
    ``column_name, data_type, n_null``.
    """
    cast = cast_measurements(_measurement_stream(spark, source, schema, files_per_batch))
    fields = cast.schema.fields
    agg = cast.agg(*[F.count_if(col_ref(f.name).isNull()).alias(f"_{i}") for i, f in enumerate(fields)])

    def shape(batch: DataFrame) -> DataFrame:
        return struct_rows(
            batch,
            [
                {"column_name": F.lit(f.name), "data_type": F.lit(f.dataType.simpleString()), "n_null": F.col(f"_{i}")}
                for i, f in enumerate(fields)
            ],
        )

    return start_snapshots(agg, output, checkpoint, shape, available_now)


def stream_species_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Rows per stored species value (NULL its own value) as sheets arrive.

    State is one counter per distinct species. Snapshots have ``species, n``.
    """
    stream = _measurement_stream(spark, source, schema, files_per_batch)
    agg = stream.groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    return start_snapshots(agg, output, checkpoint, available_now=available_now)
