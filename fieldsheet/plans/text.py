"""The text job: count the lines of stored files that hold given letters or words.

Stored files are rows of ``text_files`` (whole bodies) or files on disk. Both become
one row per line and are counted with one aggregate, whatever the number of
needles: every needle is a conditional count over the same read of the lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.operators.filters import filter_contains
from fieldsheet.operators.rows import struct_rows
from fieldsheet.session import materialize
from fieldsheet.sources.tables import TEXT_FILES, read_table
from fieldsheet.sources.text import bodies_to_lines, read_lines

# The needles of the line-count report and of the shared-scan example.
REPORT_NEEDLES = ["a", "b"]
SHARED_SCAN_NEEDLES = ["a", "b", "Spark", "ü", " "]
PAIR_NEEDLE = "ab"
# Most words that keyword scoring sends to every task, however large the vocabulary.
WIDESPREAD_WORDS = 10_000


def count_lines_containing(lines: DataFrame, needles: Iterable[str], column: str = "value") -> DataFrame:
    """Per distinct needle, the lines holding it as a literal, case-sensitive substring.

    A line counts once per needle however often the needle occurs, and may count
    for several needles. Columns ``needle, n_lines, n_total`` (``n_total`` is the
    number of lines). One pass over the lines answers every needle.
    """
    needles = list(dict.fromkeys(needles))
    line = F.col(column)
    agg = lines.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(line.contains(F.lit(n))).alias(f"_{i}") for i, n in enumerate(needles)],
    )
    return struct_rows(
        agg, [{"needle": F.lit(n), "n_lines": F.col(f"_{i}"), "n_total": F.col("_total")} for i, n in enumerate(needles)]
    )


def table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every stored file, one row each (column ``value``)."""
    return bodies_to_lines(read_table(spark, tables_dir, TEXT_FILES), "body")


def line_counts_of_files(spark: SparkSession, path: str, needles: Iterable[str] = REPORT_NEEDLES) -> DataFrame:
    """The line-count report over text files on disk."""
    return count_lines_containing(read_lines(spark, path), needles)


# ---------------------------------------------------------------- jobs


def text_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding 'a' and lines holding 'b', with the total line count."""
    return count_lines_containing(table_lines(spark, tables_dir), REPORT_NEEDLES)


def shared_scan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding each of several needles, all from one read of the lines."""
    return count_lines_containing(table_lines(spark, tables_dir), SHARED_SCAN_NEEDLES).drop("n_total")


def lines_with_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines holding 'ab'."""
    return filter_contains(table_lines(spark, tables_dir), PAIR_NEEDLE)


def count_words(texts: DataFrame, column: str = "body") -> DataFrame:
    """Per distinct word, its occurrences and the texts that hold it: ``word, n, n_files``.

    A word is a longest run of characters other than space, tab and line breaks, compared
    exactly. Each text gives its words, then its distinct words, so one aggregate with a
    map-side partial step counts both.
    """
    words = F.filter(F.split(F.col(column), "[ \\t\\n\\r]+"), lambda w: w != "")
    seen = texts.select(words.alias("words")).select(
        F.inline(
            F.concat(
                F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("n_files"))),
                F.transform(
                    F.array_distinct("words"),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("n_files")),
                ),
            )
        )
    )
    return seen.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_files").alias("n_files"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs in the stored files, and in how many of them."""
    return count_words(read_table(spark, tables_dir, TEXT_FILES))


def _occurrences(texts: DataFrame) -> DataFrame:
    """``key``, ``word`` and its occurrences ``n`` in one text, from rows of ``key`` and its sorted ``words``.

    Equal words stand side by side, so each row is counted where it lies: from the first
    of a word to the first of the next.
    """
    place = F.sequence(F.lit(0), F.size("words") - 1)
    firsts = F.filter(place, lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    counted = F.transform(
        "firsts",
        lambda i, k: F.struct(
            F.get("words", i).alias("word"),
            (F.coalesce(F.get("firsts", k + 1), F.size("words")) - i).cast("bigint").alias("n"),
        ),
    )
    return texts.withColumn("firsts", firsts).select("key", F.inline(counted))


def keywords(texts: DataFrame, key: str = "file_id", column: str = "body", most: int = 10) -> DataFrame:
    """The words that most set each text apart: ``key``, ``rank``, ``word``, ``n`` and ``score``.

    A word's score is its occurrences in the text times the logarithm of all texts per text
    that holds it. Words are those of :func:`count_words`; one that every text holds is
    left out. Ties go to the smallest word by code point. Texts need different keys.

    Most words of a text are also in many other texts. A bounded table of the most
    widespread words goes to every task, so only the other words are shuffled to be scored.
    """
    words = F.filter(F.split(F.col(column), "[ \\t\\n\\r]+"), lambda w: w != "")
    total, keys = texts.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    found = _occurrences(texts.select(F.col(key).alias("key"), F.sort_array(words).alias("words")))
    if keys < total:  # texts that share a key, or have none, count as one
        found = found.groupBy("key", "word").agg(F.sum("n").alias("n"))
    # written once, since widespread and other words are scored in passes of their own
    found = materialize(found, "words-of-texts")
    spread = materialize(found.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "texts-of-words")
    widespread = F.broadcast(spread.orderBy(F.desc("n_files"), "word").limit(WIDESPREAD_WORDS))
    others = found.join(widespread, "word", "left_anti").join(spread, "word")
    score = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("n_files")), 6)
    scored = found.join(widespread, "word").unionByName(others).where(F.col("n_files") < total).withColumn("score", score)
    best = Window.partitionBy("key").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select(F.col("key").alias(key), "rank", "word", "n", "score")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each stored file apart from the others."""
    return keywords(read_table(spark, tables_dir, TEXT_FILES))


# ---------------------------------------------------------------- the same results in DuckDB SQL (tests compare)

# Lines of every body: split at CR LF, lone CR or LF after dropping one final break.
LINES_SQL = (
    "SELECT unnest(CASE WHEN body IS NULL OR body = '' THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(regexp_replace(body, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END) AS value "
    "FROM text_files"
)


def _needle_sql(needles: list[str], with_total: bool) -> str:
    total = ", (SELECT count(*) FROM lines) AS n_total" if with_total else ""
    return "WITH lines AS (" + LINES_SQL + ") " + " UNION ALL ".join(
        f"SELECT '{n}' AS needle, (SELECT count(*) FROM lines WHERE contains(value, '{n}')) AS n_lines{total}"
        for n in needles
    )


TEXT_LINE_COUNTS_SQL = _needle_sql(REPORT_NEEDLES, True)
SHARED_SCAN_COUNTS_SQL = _needle_sql(SHARED_SCAN_NEEDLES, False)
LINES_WITH_PAIR_SQL = f"SELECT value FROM ({LINES_SQL}) WHERE contains(value, '{PAIR_NEEDLE}')"

WORD_COUNTS_SQL = (
    "WITH files AS (SELECT row_number() OVER () AS file, body FROM text_files), "
    "words AS (SELECT file, unnest(regexp_split_to_array(body, '[ \\t\\n\\r]+')) AS word FROM files) "
    "SELECT word, count(*) AS n, count(DISTINCT file) AS n_files FROM words WHERE word <> '' GROUP BY word"
)

FILE_KEYWORDS_SQL = (
    "WITH words AS (SELECT file_id, unnest(regexp_split_to_array(body, '[ \\t\\n\\r]+')) AS word FROM text_files), "
    "c AS (SELECT file_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY file_id, word), "
    "s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files, (SELECT count(*) FROM text_files) AS total FROM c), "
    "k AS (SELECT *, round(n * ln(total / n_files), 6) AS score FROM s WHERE n_files < total) "
    "SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score FROM k "
    "QUALIFY rank <= 10"
)
