"""A positional inverted index of a corpus, and phrase search in it for benchmark leaks.

The index stores one posting (term, document, position) for every word that any phrase
holds. A phrase is looked up by its rarest word first. Each of that word's postings says
where the phrase would have to begin, and the postings of the next rarer words, moved by
their offsets, confirm or drop it. Frequent words are only read for documents that are
still in question.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.llm.ranks import row_identity
from fieldsheet.session import last_table, materialize
from fieldsheet.sources import read_table

#: What stands between words: all of ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Term number that marks the end of a document in the index.
END = 0
#: A table of this many narrow rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def words_of(text: Column | str) -> Column:
    """Words of a text in order, A to Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def _beside(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it is small enough."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def number_terms(phrases: DataFrame, words: str) -> DataFrame:
    """Number the distinct words of an array column from 1: ``word``, ``term``."""
    distinct = phrases.select(F.explode(words).alias("word")).distinct()
    # the order is arbitrary, and the table is written so that every reader sees the same
    return materialize(distinct.select("word", (F.monotonically_increasing_id() + 1).alias("term")), "terms")


def build_index(docs: DataFrame, text: str, key: str, terms: DataFrame) -> DataFrame:
    """Write and return the postings ``term``, ``doc`` and ``pos`` of every listed word.

    Every task writes the postings of the documents that it reads, so nothing is shuffled.
    The posting of term ``END`` stands behind a document's last word. Rows that share a key
    count as one document; rows without a key have no posting.
    """
    split = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), words_of(text).alias("words"))
    closed = split.select("doc", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("pos", "word"))
    closing = terms.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    listed = _beside(materialize(terms.union(closing), "terms"))
    postings = closed.join(listed, "word")
    return materialize(postings.select("term", "doc", "pos"), "postings")


def _confirm(found: DataFrame, parts: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """Keep the places in ``found`` where the index has every one of a phrase's ``parts``."""
    expected = found.join(_beside(parts), "phrase").select(
        "phrase", "doc", "start", "term", "offset", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off_by")
    )
    expected = expected.withColumn("pos", (F.col("start") + F.col("offset") + F.col("off_by")).cast("int"))
    there = expected.join(index, ["doc", "term", "pos"]).select("phrase", "doc", "start", "offset").distinct()
    counted = there.groupBy("phrase", "doc", "start").agg(F.count("*").alias("n"))
    needed = parts.groupBy("phrase").agg(F.count("*").alias("needed"))
    whole = counted.join(_beside(needed), "phrase").where("n = needed").select("phrase", "doc", "start")
    return whole.union(found.join(_beside(needed), "phrase", "left_anti").select("phrase", "doc", "start"))


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Return ``phrase``, ``doc`` and ``start`` of every match.

    ``phrases`` has ``phrase``, an id, and ``terms``, the numbers of its words in order.
    With ``slack`` 0 only exact phrases match. Otherwise every word may stand up to
    ``slack`` places from where the phrase has it, counted from its rarest word.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    parts = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    parts = parts.join(_beside(frequency), "term", "left").fillna(0, ["n"])
    rarity = Window.partitionBy("phrase")  # holds one phrase
    ranked = parts.withColumns(
        {"rank": F.row_number().over(rarity.orderBy("n", "offset")), "least": F.min("n").over(rarity)}
    )
    ranked = materialize(ranked.where("least > 0").select("phrase", "offset", "term", "rank"), "phrases")
    rarest = _beside(ranked.where("rank = 1"))
    found = index.join(rarest, "term").select("phrase", "doc", (F.col("pos") - F.col("offset")).alias("start"))
    if not slack:
        found = found.where("start >= 0")
    second = ranked.where("rank = 2")
    seconds = index.join(_beside(second.select("term").distinct()), "term", "left_semi")
    found = materialize(_confirm(found, second, seconds, slack), "candidates")
    in_question = index.join(_beside(found.select("doc").distinct()), "doc", "left_semi")
    return materialize(_confirm(found, ranked.where("rank > 2"), in_question, slack), "matches")


def leaked_words(
    docs: DataFrame, items: DataFrame, text: str, key: str, item_text: str, item_key: str, width: int = 10
) -> DataFrame:
    """Return ``doc``, ``n_words``, ``n_hit`` and ``items`` for every document with a key.

    An item's windows are its runs of ``width`` words, or all its words if there are fewer.
    A document's words inside any window that occurs in it count once each in ``n_hit``.
    ``items`` lists the keys, as text, of the items with such a window. Items without
    words or without a key match nothing.
    """
    split = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).cast("string").alias("item"), words_of(item_text).alias("words"))
    split = split.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    windows = materialize(
        split.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), F.lit(width)).alias("words")),
        "windows",
    )
    terms = number_terms(windows, "words")
    distinct = windows.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words")
    distinct = materialize(distinct, "windows")
    numbered = distinct.select("phrase", F.posexplode("words").alias("at", "word")).join(terms, "word")
    phrases = numbered.groupBy("phrase").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "term"))), lambda x: x["term"]).alias("terms")
    )
    index = build_index(docs, text, key, terms)
    matches = find_phrases(index, phrases)
    lengths = distinct.select("phrase", F.size("words").alias("length"))
    spans = matches.join(_beside(lengths), "phrase").select("doc", "start", (F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hits = spans.distinct().withColumn("fresh", fresh).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    owners = distinct.join(windows, "words").select("phrase", "item").distinct()
    leaked = matches.select("doc", "phrase").distinct().join(_beside(owners), "phrase").groupBy("doc")
    named = leaked.agg(F.array_sort(F.collect_set("item")).alias("items"))
    sizes = index.where(F.col("term") == END).groupBy("doc").agg(F.max("pos").cast("long").alias("n_words"))
    return sizes.join(hits.join(named, "doc"), "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words it shares with passages of the benchmark, and of which items."""
    docs = read_table(spark, tables_dir, "documents")
    found = leaked_words(docs, read_table(spark, tables_dir, "benchmark"), "text", "doc_id", "text", "item_id")
    every = docs.select("doc_id").join(found, F.col("doc_id") == F.col("doc"), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return every.select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Different texts are judged apart even if they share an id or have none.
    """
    items = read_table(spark, tables_dir, "benchmark")
    row = "_leak_row"
    named = docs.withColumn(row, row_identity("doc_id", "text"))
    found = lambda: leaked_words(named, items, "text", row, "text", "item_id").where("n_hit > 0").select(F.col("doc").alias(row))
    return named.join(_beside(last_table(found, "leaked-documents")), row, "left_anti").select(docs.columns)
