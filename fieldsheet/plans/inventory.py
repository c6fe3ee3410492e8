"""Row counts of the raw tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.operators.profiling import row_count
from fieldsheet.sources.tables import MANIFEST, MEASUREMENTS, TEXT_FILES, read_table

RAW_TABLES = [MEASUREMENTS, MANIFEST, TEXT_FILES]


def raw_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw table: ``table_name`` and its number of rows ``n``."""
    counts = [
        row_count(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "n") for t in RAW_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


RAW_TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in RAW_TABLES)
