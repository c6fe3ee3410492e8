"""Quality rules for texts: repetition counts and divergence from a language's usual make-up.

Each text gets two histograms, of its character classes and of common words. Their
Jensen-Shannon distances to the nearest language's references say how unlike ordinary prose the
text is. A language's common words are those that most of its texts hold. Its references are means
over all its texts that pass the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.session import materialize
from fieldsheet.sources import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: Character classes in the order in which they are counted and taken out of the text.
CLASSES = ["[a-z]+", SPACE, r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+", r"\p{L}+"]


def learn_common_words(docs: DataFrame, text: str, lang: str, most: int) -> list[str]:
    """The ``most`` words of letters that most texts of each language hold, in lower case.

    Every text counts a word once, so repetition within a text adds nothing. Ties go to the
    word that sorts first. Rows without a language are left out.
    """
    held = F.array_distinct(F.split(F.lower(text), SPACE))
    counts = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.explode(held).alias("word")).groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    first = counts.where(F.col("word").rlike(r"^\p{L}+$")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return sorted({r["word"] for r in first.select("word").collect()})


def _measured(docs: DataFrame, text: str, key: str, common_words: list[str]) -> DataFrame:
    """Counts of each text that the rules and the histograms need.

    ``classes`` has the characters of every class. ``common`` has only the common words that the
    text holds: each one's place in ``common_words``, from 1, and how often it occurs.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("rest"))
    rows = rows.withColumn("words", F.array_remove(F.split("rest", SPACE), ""))
    lines = F.filter(F.split("rest", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    both_cases = [*common_words, *(w.capitalize() for w in common_words)]
    rows = rows.select(
        "id", "rest", lines.alias("lines"), F.size("words").alias("n_words"),
        F.filter("words", lambda w: w.isin(both_cases)).alias("common"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # windows of three words as hashes; equal ones meet when sorted
    turned = lambda h, by: F.shiftleft(h, by).bitwiseOR(F.shiftrightunsigned(h, 64 - by))
    two = F.zip_with("hashes", F.slice("hashes", 2, 1 << 30), lambda a, b: a.bitwiseXOR(turned(b, 21)))
    three = F.zip_with(two, F.slice("hashes", 3, 1 << 30), lambda a, b: a.bitwiseXOR(turned(b, 42)))
    listed = F.array(*map(F.lit, common_words)).cast("array<string>")
    found = lambda w: F.struct(F.array_position(listed, w).cast("int").alias("word"), (F.size("common") - F.size(F.array_remove("common", w))).alias("n"))
    rows = rows.withColumn("common", F.transform("common", lambda w: F.lower(w))).select(
        "id", "rest", "n_words", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(F.array_distinct("common"), found).alias("common"),
        F.slice(three, 1, F.greatest(F.col("n_words") - 2, F.lit(0))).alias("runs"),
    )
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("runs", F.when(repeats, placed).otherwise(F.array().cast("array<struct<h: long, i: int>>")))
    equal = F.zip_with("runs", F.slice("runs", 2, 1 << 30), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("runs", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))))
    covered = F.zip_with("runs", F.slice("runs", 2, 1 << 30), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    rows = rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, n: total + n)).drop("runs")
    rows = rows.withColumn("n_chars", F.char_length("rest"))
    counts = []
    for i, kind in enumerate(CLASSES):
        rows = rows.withColumn(f"left{i}", F.regexp_replace("rest", kind, ""))
        rows = rows.withColumn(f"class{i}", F.char_length("rest") - F.char_length(f"left{i}")).drop("rest").withColumnRenamed(f"left{i}", "rest")
        counts.append(f"class{i}")
    rows = rows.withColumn("n_symbols", F.char_length("rest") - F.char_length(F.regexp_replace("rest", r"[#*$%&|<>]", "")))
    return rows.select(
        "id", F.col("n_words").cast("long"), (F.col("n_chars") - F.col("class1")).cast("long").alias("word_chars"), F.col("n_symbols").cast("long"),
        F.col("n_dup_lines").cast("long"), F.col("n_repeat_words").cast("long"),
        F.array(*[F.col(c).cast("double") for c in counts], F.char_length("rest").cast("double")).alias("classes"),
        "common",
    )


def _total(numbers: Column | str) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _distance(found: Column | str, usual: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms that sum to one.

    ``found`` lists the places in ``usual``, from 1, whose ``share`` is not zero. Each of the
    other places adds its usual share to the divergence, so the sum starts from all of them.
    """
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    expected = F.array(*map(F.lit, usual)).cast("array<double>")
    more = lambda p, q: part(p, q) + part(q, p) - q
    divergence = F.aggregate(found, F.lit(float(sum(usual))), lambda total, x: total + more(x["share"], F.get(expected, x["at"] - 1)))
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def _usual_shares(rows: DataFrame, lang: str, name: str, size: int) -> dict[str, list[float]]:
    """Mean histogram ``name`` of each language's texts."""
    texts = rows.groupBy(lang).agg(F.count("*").alias("texts"))
    sums = rows.select(lang, F.explode(name).alias("x")).groupBy(lang, "x.at").agg(F.sum("x.share").alias("share"))
    usual = {r[lang]: [0.0] * size for r in texts.collect()}
    for r in sums.join(F.broadcast(texts), lang).select(lang, "at", F.col("share") / F.col("texts")).collect():
        usual[r[0]][r[1] - 1] = r[2]
    return usual


def judge_quality(
    docs: DataFrame, text: str, key: str, lang: str, least_words: int = 50, guard_words: int = 100,
    most_class_distance: float = 0.25, most_word_distance: float = 0.65, common_words: int = 20,
) -> DataFrame:
    """Return the counts, ``base_failed``, both distances and ``kept`` for every row.

    A text fails the base rules with fewer than ``least_words`` words, or with more than
    half of its words in repeated runs of three. Any other text is kept if some language
    has both distances within their limits; the distances returned are those to the language
    that the text fits best. The common words of a text shorter than ``guard_words`` say too
    little and are not judged. ``common_words`` are learned for each language in ``lang``.
    Without any language, the base rules decide alone. NULL texts count as empty.
    """
    listed = learn_common_words(docs, text, lang, common_words)
    measured = _measured(docs.withColumn(key, F.struct(key, lang)), text, key, listed)
    measured = materialize(measured.select("id.*", *[c for c in measured.columns if c != "id"]), "measured")
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = lambda at, n, total: F.struct(at.alias("at"), (n / F.greatest(total, F.lit(1))).alias("share"))
    all_chars, all_words = _total("classes"), _total(F.transform("common", lambda x: x["n"].cast("double")))
    classes = F.filter(F.transform("classes", lambda n, i: share(i + 1, n, F.col("chars"))), lambda x: x["share"] > 0)
    words = F.transform("common", lambda x: share(x["word"], x["n"], F.col("words")))
    rows = measured.withColumns({"base_failed": base_failed, "chars": all_chars, "words": all_words})
    rows = rows.withColumns({"classes": classes, "common": words}).drop("chars", "words")
    ordinary = rows.where(~F.col("base_failed") & F.col(lang).isNotNull())
    usual_classes = _usual_shares(ordinary, lang, "classes", len(CLASSES) + 1)
    usual_words = _usual_shares(ordinary, lang, "common", len(listed))
    to_each = [F.struct(_distance("classes", usual_classes[n]).alias("classes"), _distance("common", usual_words[n]).alias("common")) for n in sorted(usual_classes)]
    judged = F.when(F.col("n_words") >= guard_words, 1.0).otherwise(0.0)
    excess = lambda d: F.greatest(d["classes"] / most_class_distance, judged * d["common"] / most_word_distance)
    fits = F.transform(F.array(*to_each), lambda d: F.struct(excess(d).alias("excess"), d["classes"].alias("classes"), d["common"].alias("common")))
    none = F.struct(*[F.lit(0.0).alias(n) for n in ("excess", "classes", "common")])
    rows = rows.withColumn("fit", F.array_min(fits) if to_each else none)
    rows = rows.withColumns({"classes_distance": F.col("fit.classes"), "common_distance": F.col("fit.common")})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("fit.excess") <= 1)).drop("classes", "common", "fit", lang)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"), "text", "doc_id", "lang")
