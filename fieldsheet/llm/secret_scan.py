"""Secrets in texts: known forms by pattern, other random strings by character statistics.

Two first-order Markov models over characters are learned from labelled samples: the
values that the patterns confirm, and ordinary long words and identifiers of the same
texts. A long token is reported when random strings explain it better by a stated margin
for each character.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.sources import read_table

#: Kind, pattern, group that holds the value, and its least length.
KNOWN = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Long tokens that may be random strings.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Start and end, in code points, of the leftmost matches whose value is long enough."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern)
    pieces = F.arrays_zip(between.alias("gap"), whole.alias("hit"), value.alias("value"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = (state["at"] + F.char_length(piece["gap"])).cast("int")
        end = (start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(F.char_length(piece["value"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    found = F.aggregate(pieces, first, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _log_transitions(tokens: DataFrame, weight: float = 20.0, numbers: float = 0.0) -> list[float]:
    """Log-probability of each ASCII character after each other one, as a 128 by 128 table.

    Rarely seen pairs lean on how frequent the second character is, as if that had been
    seen ``weight`` times. After a digit, each digit has a probability of ``numbers`` at least.
    """
    shifted = F.arrays_zip(F.split("token", "").alias("a"), F.split(F.substring("token", 2, 1 << 30), "").alias("b"))
    pairs = tokens.select(F.explode(shifted).alias("p")).select(F.ascii("p.a").alias("a"), F.ascii("p.b").alias("b"))
    seen = pairs.where("a > 0 AND b > 0 AND a < 128 AND b < 128").groupBy("a", "b").count().collect()
    first, second, counts = [0] * 128, [0.5] * 128, {}
    for a, b, n in seen:
        first[a] += n
        second[b] += n
        counts[a, b] = n
    share = [n / sum(second) for n in second]
    least = lambda a, b: numbers if chr(a).isdigit() and chr(b).isdigit() else 0.0
    return [log(max(least(a, b), (counts.get((a, b), 0) + weight * share[b]) / (first[a] + weight))) for a in range(128) for b in range(128)]


def train_random_string_model(docs: DataFrame, text: str, key: str, most_texts: int = 20_000, seed: int = 5) -> list[float]:
    """Log-likelihood ratio of each character pair, random strings against ordinary words.

    At most about ``most_texts`` texts, picked by a hash of ``key``, supply both samples.
    Values that a pattern confirms are the random ones; long words, numbers and identifiers
    in the rest of the text are the ordinary ones, digits included.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < (1 << 30) * min(1.0, most_texts / max(docs.count(), 1))
    texts = docs.where(drawn & F.col(text).isNotNull()).select(F.col(text).alias("t"))
    values = [F.when(F.col("t").rlike(p), F.regexp_extract_all("t", F.lit(p), F.lit(g))).otherwise(F.array().cast("array<string>")) for _, p, g, _ in KNOWN]
    random = texts.select(F.explode(F.concat(*values)).alias("token")).where("length(token) >= 16")
    rest = F.col("t")
    for _, pattern, _, _ in KNOWN:
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.filter(F.split(rest, r"[^A-Za-z0-9+/_=-]+"), lambda w: F.char_length(w).between(8, 19))  # longer ones are judged and must not vouch for themselves
    # dates and order numbers are ordinary also where the texts show few of them
    ordinary = _log_transitions(texts.select(F.explode(words).alias("token")), numbers=0.09)
    # names and random strings alike have separators, so pairs with one tell nothing
    return [0.0 if {chr(i // 128), chr(i % 128)} & set("_-") else r - o for i, (r, o) in enumerate(zip(_log_transitions(random), ordinary))]


def find_secrets(docs: DataFrame, text: str, ratios: list[float], margin: float = 0.5) -> DataFrame:
    """Add ``secrets``: every span as ``start``, ``rank``, ``end`` and ``kind``, in order.

    ``kind`` is ``assign``, ``access`` or ``hex`` for the known forms. It is ``random`` for a
    token outside them that has eight different characters and a log-likelihood ratio
    above ``margin`` for each pair of characters. Offsets count code points, and the end is exclusive. NULL texts count as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # folds into one literal
    known = F.concat(*[_spans(body, kind, i, p, g, n) for i, (kind, p, g, n) in enumerate(KNOWN)])
    rows = docs.withColumn("secrets", known).withColumn("_others", _spans(body, "random", len(KNOWN), CANDIDATE, 0, 20))

    def characters(span: Column) -> Column:
        return F.split(body.substr(span["start"] + 1, span["end"] - span["start"]), "")

    def ratio(span: Column) -> Column:
        codes = F.transform(characters(span), lambda c: F.ascii(c))
        pairs = F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: F.get(table, a * 128 + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) / (span["end"] - span["start"] - 1)

    apart = lambda span: ~F.exists("secrets", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
    varied = lambda span: F.size(F.array_distinct(characters(span))) >= 8  # rulers and padding repeat a few characters
    others = F.filter("_others", lambda span: apart(span) & varied(span) & (ratio(span) > margin))
    others = F.when(F.size("_others") > 0, others).otherwise(F.array().cast(SPAN))
    return rows.withColumn("secrets", F.array_sort(F.concat("secrets", others))).drop("_others")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, "text", train_random_string_model(docs, "text", "doc_id")).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN],
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(KNOWN))), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )
