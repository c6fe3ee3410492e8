"""Text as lines.

A line ends at a line feed, a carriage return followed by a line feed, or a lone
carriage return; the terminator is not part of the line. A final terminator adds no
empty line, an empty text has no lines, and blank lines are lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.names import as_col

LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(\r\n|\r|\n)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``value``.

    Spark's line reader already recognises LF, CR LF and lone CR, keeps bytes
    unchanged and splits large files across tasks.
    """
    return spark.read.text(path)


def body_lines(body: Column | str) -> Column:
    """The lines of a whole-text column as ``array<string>`` (NULL text: no lines)."""
    body = as_col(body)
    trimmed = F.regexp_replace(body, _FINAL_BREAK, "")
    return F.when(body.isNull() | (body == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_BREAK, -1)
    )


def bodies_to_lines(df: DataFrame, body: str = "body", value: str = "value") -> DataFrame:
    """One row per line of every stored text, repeated texts counted again."""
    return df.select(F.explode(body_lines(body)).alias(value))
