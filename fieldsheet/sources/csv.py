"""Headed CSV exports, read with every column as text.

Exports from booking lists and field sheets keep numbers as text with sentinels and
padding, so the reader never infers types: casting is a separate, explicit step.
Quoting follows RFC 4180 (a quote inside a quoted field is doubled), values keep
their leading and trailing white space, and empty fields read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.names import col_ref

_QUOTING = {"quote": '"', "escape": '"'}
# What the parser gives for a quoted empty field, to tell it from a missing one.
_EMPTY = "\x00empty\x00"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True, keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV file or directory; every column is a nullable string.

    Column names come from the header line in order. A short line gets NULL for the
    missing fields and extra fields are dropped. An empty field becomes NULL, and so does
    a quoted empty field (``""``) unless ``keep_empty`` is set. ``multi_line`` lets quoted fields hold line
    breaks; each file is then parsed by one task, so exports should be written as
    many part files rather than one large file.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _EMPTY)
        .options(**_QUOTING)
        .csv(path)
    )
    empty = F.lit("" if keep_empty else None)
    return raw.select(*[F.when(col_ref(c) == _EMPTY, empty).otherwise(col_ref(c)).alias(c) for c in raw.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV that :func:`read_csv_text` reads back unchanged.

    NULL becomes an empty field; fields holding a comma, quote or line break are
    quoted; white space is kept, and timestamps keep their microseconds and offset.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .options(**_QUOTING)
        .csv(path)
    )
