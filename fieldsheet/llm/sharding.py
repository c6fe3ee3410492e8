"""A uniform shuffle into shards of exact sizes.

Rows start in hash partitions. How many rows of each partition go to each shard is drawn
beforehand from the distribution that a true shuffle would give. Each partition then
deals out its rows in a random order of its own, and each shard orders what it received at
random. The result is a uniform shuffle, yet no task ever sorts more than one range.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.llm.ranks import range_bits, running_total
from fieldsheet.sources import read_table


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """Number of good ones among ``draws`` without replacement, for populations of any size."""
    lowest, highest = max(0, draws - bad), min(good, draws)
    total = good + bad
    if lowest == highest:
        return lowest
    mean = draws * (good / total)
    spread = (mean * (bad / total)) ** 0.5
    a, b = max(lowest, int(mean - 12 * spread - 20)), min(highest, int(mean + 12 * spread + 20))
    k = np.arange(a, b, dtype=float)
    ratio = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(ratio)))
    mass = np.cumsum(np.exp(weight - weight.max()))
    return a + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        sent, remaining = [], sum(left)
        for s in range(shards):
            take = hypergeometric(left[s], remaining - left[s], count, rng)
            remaining -= left[s]
            left[s] -= take
            count -= take
            sent.append(take)
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 17, rows_per_range: int = 50_000) -> DataFrame:
    """Add ``shard`` and ``slot``: a place for every row in a uniform shuffle.

    Shards hold equally many rows, or one more. Slots run from 0 in each shard. The places
    depend on the rows and the seed, not on how the table is partitioned. Equal rows are
    told apart by their place alone. ``df`` is read twice; pass only the columns to move.
    The caller's own columns ``shard`` and ``slot`` are replaced.
    """
    moved = df.drop("shard", "slot")
    identity = F.xxhash64(F.lit(seed), *moved.columns)
    bits = range_bits(moved.count(), rows_per_range)
    start, first, second, rank, cuts = "_sh_start", "_sh_first", "_sh_second", "_sh_rank", "_sh_cuts"
    placed = (
        moved.withColumn(second, identity)
        .withColumn(start, F.pmod(F.xxhash64(F.lit("start"), second), F.lit(1 << bits)))
        .withColumn(first, F.xxhash64(F.lit("first"), second))
    )
    counts = sorted(map(tuple, placed.groupBy(start).count().collect()))
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    table = json.dumps([{"p": p, "c": np.cumsum(sent).tolist()} for (p, _), sent in zip(counts, matrix)])
    dealt = (
        df.sparkSession.range(1)
        .select(F.inline(F.from_json(F.lit(table), "array<struct<p: long, c: array<long>>>")))
        .select(F.col("p").alias(start), F.col("c").alias(cuts))
    )
    local = Window.partitionBy(start).orderBy(first, second)
    sent = (
        placed.withColumn(rank, F.row_number().over(local))
        .join(F.broadcast(dealt), start)  # one row for each range, made above
        .withColumn("shard", F.size(F.filter(cuts, lambda c: c < F.col(rank))))
    )
    ordered = running_total(sent, ["shard"], second, [first], F.lit(1), "slot", bits)
    return ordered.drop(start, first, second, rank, cuts).withColumn("slot", F.col("slot").cast("long"))


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards with equally many rows."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sized, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
