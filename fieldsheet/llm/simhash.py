"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has a bit set where more than half of its shingles' hashes have it.
Two texts are linked when their fingerprints differ in at most ``radius`` bits. Every
table of the index keeps a structured half of the bits: whichever bits two linked
fingerprints differ in, some table keeps none of them, so no link is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.llm.batches import small_batches
from fieldsheet.llm.components import connected_components
from fieldsheet.session import last_table, materialize
from fieldsheet.sources import read_table

BITS = 64
#: Shingles hashed at a time, which bounds the memory that one long text takes.
BLOCK = 1 << 18
#: A bucket with more members is linked through shared neighbours instead of in pairs.
PAIRWISE = 32


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, width: int, seed: int = 42) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([digest(line[s:e], seed) for s, e in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, width: int = 3, seed: int = 42) -> Column:
    """SimHash of the lower-cased words of each whole text in runs of ``width`` words.

    Only A to Z change case. A text of fewer words is one shingle. A NULL text or one
    without a word has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, width, seed) for t in batch], dtype="int64")

    return hashed(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one is zero on any ``radius`` bits.

    Bit i gets a non-zero vector of ``radius + 1`` binary digits, and each non-zero vector
    v makes a mask of the bits whose vector has an odd overlap with v. Any ``radius``
    vectors leave some v without an odd overlap with all of them.
    """
    vectors = (1 << (radius + 1)) - 1
    overlap = lambda i, v: (i % vectors + 1 & v).bit_count() % 2
    return [sum(1 << i for i in range(BITS) if overlap(i, v)) for v in range(1, vectors + 1)]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect exactly the fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints in column ``f``. ``radius`` is even. Buckets of up to
    ``PAIRWISE`` members are compared in pairs. The members of larger ones meet at the
    values that lie within half the radius of them: all that share such a value are
    within the radius of each other, so one link each to the smallest joins them.
    """
    if radius % 2 or not 0 < radius <= 6:
        raise ValueError("radius must be 2, 4 or 6")
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    keyed = prints.select("f", F.posexplode(masks).alias("t", "mask")).select("f", "t", F.col("f").bitwiseAND(F.col("mask")).alias("k"))
    sizes = keyed.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(keyed.join(sizes, ["t", "k"]), "buckets")
    small = shared.where(F.col("n") <= PAIRWISE)
    near = F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= radius
    same = (F.col("x.t") == F.col("y.t")) & (F.col("x.k") == F.col("y.k")) & (F.col("x.f") < F.col("y.f"))
    pairs = small.alias("x").join(small.alias("y"), same & near).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))
    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    around = F.explode(F.array(*[F.lit(_signed(m)) for m in flips])).alias("flip")
    crowded = shared.where(F.col("n") > PAIRWISE).select("f").distinct().select("f", around)
    met = crowded.select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("z"))
    first = F.min("f").over(Window.partitionBy("z"))  # few fingerprints lie that near to one value
    return pairs.union(met.select(first.alias("a"), F.col("f").alias("b")).where("a != b")).distinct()


def near_duplicate_groups(docs: DataFrame, text: str, key: str, width: int = 3, radius: int = 2) -> DataFrame:
    """Return ``key``, ``fingerprint`` (signed) and ``component_id`` of every row.

    ``component_id`` is the smallest key that links reach, the row's own included. Texts
    without words share fingerprint 0 and are linked like any others. Equal fingerprints
    collapse into one node before any comparison, so a group of copies of any size costs
    one row. Rows with a NULL key keep a NULL component unless their group has another key.
    """
    prints = materialize(docs.select(F.col(key).alias("id"), fingerprint(text, width).alias("f")), "fingerprints")
    nodes = prints.groupBy("f").agg(F.min("id").alias("least"))
    grouped = connected_components(fingerprint_links(nodes.select("f"), radius), "a", "b")
    linked = nodes.join(grouped.withColumnRenamed("node", "f"), "f", "left")
    linked = linked.withColumn("component", F.coalesce("component", "f"))
    roots = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    found = linked.join(roots, "component").select("f", "component_id")
    return prints.join(found, "f").select(F.col("id").alias(key), F.col("f").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), "text", "doc_id")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Different texts are different documents even if they share an id or have none.
    """
    copy, rank = "_copy", "_copy_rank"
    named = docs.withColumn(copy, F.struct("doc_id", F.xxhash64("text").alias("text")))

    def first() -> DataFrame:
        groups = near_duplicate_groups(named, "text", copy)
        return groups.where(F.col(copy) == F.col("component_id")).select(copy).distinct()

    with small_batches(spark):
        kept = last_table(first, "first-copies")
    order = Window.partitionBy(copy).orderBy(copy)
    return named.join(kept, copy, "left_semi").withColumn(rank, F.row_number().over(order)).where(f"{rank} = 1").select(docs.columns)
