"""Feature preparation with Spark ML stages: category dictionaries, vectors, scaling.

Category dictionaries are fitted with one frequency aggregate over all category
columns; the dictionary (a few labels per column) is the model and is the only
thing that reaches the driver. Applying it, assembling vectors and scaling are
JVM-side projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.operators.ordering import with_positions
from fieldsheet.operators.profiling import long_value_counts


def index_column_name(column: str) -> str:
    return f"{column}_index"


@dataclass(frozen=True)
class CategoryIndex:
    """Fitted category dictionaries, one ``StringIndexerModel`` per column.

    ``labels[c][i]`` is the value that gets index ``i`` in column ``c``.
    """

    labels: dict[str, list[str]]
    output_cols: dict[str, str]
    handle_invalid: str = "error"

    def stages(self, columns: Sequence[str] | None = None, handle_invalid: str | None = None) -> list[StringIndexerModel]:
        return [
            StringIndexerModel.from_labels(
                self.labels[c],
                inputCol=c,
                outputCol=self.output_cols[c],
                handleInvalid=handle_invalid or self.handle_invalid,
            )
            for c in (columns or list(self.labels))
        ]

    def model(self, columns: Sequence[str] | None = None, handle_invalid: str | None = None) -> PipelineModel:
        return PipelineModel(self.stages(columns, handle_invalid))

    def transform(
        self, df: DataFrame, columns: Sequence[str] | None = None, handle_invalid: str | None = None
    ) -> DataFrame:
        return self.model(columns, handle_invalid).transform(df)

    def table(self, spark: SparkSession) -> DataFrame:
        """The dictionaries as rows ``(column_name, value, index)``."""
        rows = [(c, v, float(i)) for c, labels in self.labels.items() for i, v in enumerate(labels)]
        return spark.createDataFrame(rows, "column_name string, value string, index double")


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The dictionaries of several columns as rows ``(column_name, value, index)``.

    In each column the most frequent value gets index 0.0, the next 1.0 and so on, ties by
    code point. NULL is not a category. The values are counted and ranked by Spark and
    never gathered, so a column may have any number of them.
    """
    counts = long_value_counts(df, list(columns)).where(F.col("value").isNotNull())
    placed = with_positions(counts, [F.asc("column_name"), F.desc("n"), F.asc("value")])
    # one row for each column
    first = placed.groupBy("column_name").agg(F.min("position").alias("first"))
    index = (F.col("position") - F.col("first")).cast("double")
    return placed.join(F.broadcast(first), "column_name").select("column_name", "value", index.alias("index"))


def fit_category_index(
    df: DataFrame, columns: Sequence[str], handle_invalid: str = "error", output_cols: Sequence[str] | None = None
) -> CategoryIndex:
    """Learn one dictionary per column: index 0.0 for the most frequent value, then 1.0, ...

    Ties go to the smallest value by code point. NULL is not a category. One
    frequency aggregate answers every column; only the dictionaries reach the
    driver. ``handle_invalid`` chooses what happens to NULL or unseen values when
    applying them: 'error' fails the job, 'skip' sets the row aside, 'keep' gives
    them an extra index.
    """
    columns = list(columns)
    counts = long_value_counts(df, columns).filter(F.col("value").isNotNull()).collect()
    labels = {}
    for c in columns:
        pairs = sorted(((r["n"], r["value"]) for r in counts if r["column_name"] == c), key=lambda p: (-p[0], p[1]))
        labels[c] = [v for _, v in pairs]
    outputs = list(output_cols or [index_column_name(c) for c in columns])
    return CategoryIndex(labels, dict(zip(columns, outputs)), handle_invalid)


def assemble(df: DataFrame, columns: Iterable[str], output: str, handle_invalid: str = "error") -> DataFrame:
    """Pack numeric (or vector) columns into one vector column, in argument order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid).transform(df)


def as_array(column: str):
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(column), "float64")


def fit_scaler(df: DataFrame, input_col: str, output_col: str) -> StandardScalerModel:
    """Mean and sample (n - 1) deviation of each vector slot; output ``(x - mean) / std``."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True).fit(df)


def scaler_table(spark: SparkSession, model: StandardScalerModel) -> DataFrame:
    """A fitted scaler as rows ``(slot, mean, std)``."""
    rows = [(i, float(m), float(s)) for i, (m, s) in enumerate(zip(model.mean.toArray(), model.std.toArray()))]
    return spark.createDataFrame(rows, "slot int, mean double, std double")
