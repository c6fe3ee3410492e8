"""Misspelt species, island and sex names, merged with the name that was meant.

A rare name one slip away from a much more frequent one is taken for a misspelling of it.
Names that differ by one inserted, removed or replaced character share a text that
remains when one character is taken out of either, so candidates meet on equal keys
instead of being compared in pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.functions.names import col_ref
from fieldsheet.operators.profiling import long_value_counts
from fieldsheet.plans.measurements import CATEGORY_COLUMNS
from fieldsheet.session import materialize, scratch_path
from fieldsheet.sources.tables import MEASUREMENTS, read_table

#: How many times as frequent as a misspelling the name that was meant must be, at least.
RATIO = 10
WHITE = " \t\r\n"


def _slips(words: DataFrame) -> DataFrame:
    """Each word and each text that remains of it without one character, by hash."""
    without = F.transform(
        F.sequence(F.lit(1), F.char_length("word")),
        lambda i: F.xxhash64(F.concat(F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.char_length("word")))),
    )
    return words.select("*", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("word")), without))).alias("slip"))


def meant_words(words: DataFrame) -> DataFrame:
    """``column_name``, ``word`` and ``meant`` for each word that is a misspelling of another.

    ``words`` has ``column_name``, ``word`` and ``weight``. If the meant word is a
    misspelling too, its own correction applies. Each correction is over ten times as
    frequent as the word before, so chains are short.
    """
    slips = _slips(words)
    a, b = slips.alias("a"), slips.alias("b")
    near = (
        (F.col("a.column_name") == F.col("b.column_name"))
        & (F.col("a.slip") == F.col("b.slip"))
        & (F.col("b.weight") > RATIO * F.col("a.weight"))
        & (F.levenshtein("a.word", "b.word") == 1)
    )
    # the smallest of (-weight, word) is the heaviest word, ties by code point
    best = F.min(F.struct((-F.col("b.weight")).alias("w"), F.col("b.word").alias("word")))["word"].alias("meant")
    direct = materialize(a.join(b, near).groupBy("a.column_name", "a.word").agg(best), "misspelt-words")
    found = direct
    while True:
        step = direct.select("column_name", F.col("word").alias("meant"), F.col("meant").alias("next"))
        moved = found.join(step, ["column_name", "meant"], "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return found
        found = materialize(moved.select("column_name", "word", F.coalesce("next", "meant").alias("meant")), "misspelt-words")


def name_corrections(sheets: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Each distinct stored name with its correction: ``column_name, value, corrected, n``.

    Names that differ only in case or outer white space are one word, and all get its most
    frequent spelling. Missing values, blank text and the sentinels 'NA' and '.' are no names.
    """
    trimmed = F.btrim(F.col("value"), F.lit(WHITE))
    names = long_value_counts(sheets, list(columns)).withColumn("trimmed", trimmed).where(~F.col("trimmed").isin("", "NA", "."))
    names = materialize(names.select("column_name", "value", "trimmed", F.lower("trimmed").alias("word"), "n"), "names")
    words = materialize(names.groupBy("column_name", "word").agg(F.sum("n").alias("weight")), "words")
    spellings = names.groupBy("column_name", "word", "trimmed").agg(F.sum("n").alias("n"))
    usual = spellings.groupBy("column_name", F.col("word").alias("meant")).agg(
        F.min(F.struct((-F.col("n")).alias("w"), F.col("trimmed").alias("text")))["text"].alias("corrected")
    )
    meant = names.join(meant_words(words), ["column_name", "word"], "left").withColumn("meant", F.coalesce("meant", "word"))
    return meant.join(usual, ["column_name", "meant"]).select("column_name", "value", "corrected", "n")


def correct_names(sheets: DataFrame, corrections: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The sheets with every name replaced by its correction; all else stays as stored.

    Only names that change enter the joins, so the frequent names meet no partner there.
    """
    changed = corrections.where("value != corrected")
    for c in columns:
        own = changed.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("corrected").alias("_corrected"))
        joined = sheets.join(own, c, "left")
        sheets = joined.select(*[F.coalesce("_corrected", c).alias(c) if x == c else col_ref(x) for x in sheets.columns])
    return sheets


def write_corrected_sheets(sheets: DataFrame, output_dir: str) -> list[str]:
    """Write the ``corrections`` and the ``measurements`` with corrected names; return their paths."""
    spark, paths = sheets.sparkSession, [f"{output_dir}/corrections", f"{output_dir}/measurements"]
    name_corrections(sheets).write.parquet(paths[0])
    correct_names(sheets, spark.read.parquet(paths[0])).write.parquet(paths[1])
    return paths


def category_name_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored species, island and sex name is corrected to."""
    sheets = read_table(spark, tables_dir, MEASUREMENTS)
    return spark.read.parquet(write_corrected_sheets(sheets, scratch_path(spark, "corrected-names"))[0])


# The same result in DuckDB SQL; tests compare.
CATEGORY_NAME_CORRECTION_SQL = (
    "WITH RECURSIVE v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM bird_measurements GROUP BY {c}" for c in CATEGORY_COLUMNS)
    + "), t AS (SELECT *, trim(value, E' \\t\\r\\n') AS trimmed FROM v WHERE value IS NOT NULL), "
    "names AS (SELECT *, lower(trimmed) AS word FROM t WHERE trimmed NOT IN ('', 'NA', '.')), "
    "words AS (SELECT column_name, word, sum(n) AS weight FROM names GROUP BY ALL), "
    "direct AS (SELECT a.column_name, a.word, b.word AS meant FROM words a JOIN words b ON a.column_name = b.column_name "
    "AND b.weight > 10 * a.weight AND levenshtein(a.word, b.word) = 1 "
    "QUALIFY row_number() OVER (PARTITION BY a.column_name, a.word ORDER BY b.weight DESC, b.word) = 1), "
    "chain AS (SELECT column_name, word, word AS meant, 0 AS hops FROM words UNION ALL "
    "SELECT c.column_name, c.word, d.meant, hops + 1 FROM chain c JOIN direct d ON c.column_name = d.column_name AND c.meant = d.word), "
    "final AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY column_name, word ORDER BY hops DESC) = 1), "
    "usual AS (SELECT column_name, word, trimmed FROM names GROUP BY column_name, word, trimmed "
    "QUALIFY row_number() OVER (PARTITION BY column_name, word ORDER BY sum(n) DESC, trimmed) = 1) "
    "SELECT n.column_name, n.value, u.trimmed AS corrected, n.n FROM names n JOIN final f USING (column_name, word) "
    "JOIN usual u ON u.column_name = f.column_name AND u.word = f.meant"
)
