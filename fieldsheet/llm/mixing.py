"""Mixing overlapping sources to target weights.

Documents that belong to the same sources are interchangeable for the mix, so they are
summed into one pattern. A minimum-cost flow routes the words of each pattern to the
sources' quotas. Repeating a pattern costs more with each pass, so fresh words are used
first. Documents are then drawn by a seeded hash until each pattern's share is filled.
"""

from __future__ import annotations

import json
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.llm.ranks import range_bits, row_identity, running_total
from fieldsheet.session import last_table, materialize
from fieldsheet.sources import read_table


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source getting over ``most`` times its size.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    target, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            target[i] = float(most * sizes[i] if full else unit * weights[i])
        left -= sum(target[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return target


def route_words(patterns: dict[tuple[str, ...], int], quotas: dict[str, int], passes: int) -> dict[tuple[str, ...], int]:
    """Words to take from each pattern by a minimum-cost flow.

    A pattern of n words offers n words in each of ``passes`` passes, pass p at cost p.
    Its words may fill the quota of any source in it. The flow fills the quotas as far
    as possible at the lowest total cost.
    """
    names, sources = sorted(patterns), sorted(quotas)
    node = {("p", n): i + 2 for i, n in enumerate(names)} | {("s", s): i + 2 + len(names) for i, s in enumerate(sources)}
    to, room, cost, out = [], [], [], [[] for _ in range(len(node) + 2)]

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    offers = {}
    for n in names:
        offers[n] = [len(to) + 2 * p for p in range(passes)]
        for p in range(passes):
            arc(0, node["p", n], patterns[n], p)
    for n in names:
        for s in n:
            if s in quotas:
                arc(node["p", n], node["s", s], sum(quotas.values()), 0)
    for s in sources:
        arc(node["s", s], 1, quotas[s], 0)
    while True:
        distance, via, waiting, queued = {0: 0}, {}, deque([0]), {0}
        while waiting:
            a = waiting.popleft()
            queued.discard(a)
            for e in out[a]:
                if room[e] and distance[a] + cost[e] < distance.get(to[e], float("inf")):
                    distance[to[e]], via[to[e]] = distance[a] + cost[e], e
                    if to[e] not in queued:
                        queued.add(to[e])
                        waiting.append(to[e])
        if 1 not in distance:
            break
        path, at = [], 1
        while at:
            path.append(via[at])
            at = to[via[at] ^ 1]
        pushed = min(room[e] for e in path)
        for e in path:
            room[e] -= pushed
            room[e ^ 1] += pushed
    return {n: sum(room[e ^ 1] for e in offers[n]) for n in names}


def draw_documents(docs: DataFrame, wanted: dict[str, tuple[int, int]], seed: int, rounds: int = 4) -> DataFrame:
    """Add ``copies``: how often the mix takes each document.

    ``docs`` has ``pattern``, ``size`` and ``id``; ``wanted`` holds (words to take, words
    there) by pattern. Every document is taken as often as the whole pattern is needed.
    The rest is filled in the order of a seeded hash. A document that no longer fits ends
    a round, and the next round goes on with those that do, so what stays open is small.
    """
    spark = docs.sparkSession
    spread = F.xxhash64(F.lit(seed), "id", "size")
    state = materialize(docs.withColumns({"spread": spread, "row": F.monotonically_increasing_id(), "extra": F.lit(0)}), "mix")
    bits = range_bits(state.count())
    whole = {p: take // there if there else 0 for p, (take, there) in wanted.items()}
    rest = {p: take - whole[p] * there for p, (take, there) in wanted.items()}
    left = rest
    for _ in range(rounds):
        fits = state.join(_by_pattern(spark, left, "open"), "pattern").where("extra = 0 AND size > 0 AND size <= open")
        ordered = running_total(fits, ["pattern"], "spread", ["id", "row"], F.col("size"), "before", bits)
        chosen = ordered.where("before + size <= open").select("row", F.lit(1).alias("now"))
        state = materialize(
            state.join(chosen, "row", "left").withColumn("extra", F.greatest("extra", F.coalesce("now", F.lit(0)))).drop("now"),
            "mix",
        )
        taken = dict(map(tuple, state.where("extra = 1").groupBy("pattern").agg(F.sum("size")).collect()))
        left = {p: words - taken.get(p, 0) for p, words in rest.items()}
    copies = F.col("whole") + F.col("extra")
    return state.join(_by_pattern(spark, whole, "whole"), "pattern").withColumn("copies", copies).drop("whole", "extra", "spread", "row")


def _by_pattern(spark: SparkSession, values: dict[str, int], name: str) -> DataFrame:
    """A broadcast table of one value for each pattern, of which the caller holds as many."""
    # from Arrow, a table reaches the executors without Python workers
    return F.broadcast(spark.createDataFrame(pa.table({"pattern": list(values), name: pa.array(values.values(), pa.int64())})))


def mix_sources(
    docs: DataFrame, text: str, key: str, sources: Column, weights: list[float], budget: float = 1.5, most: int = 2, seed: int = 23
) -> DataFrame:
    """Return ``id``, ``size``, ``sources``, ``targets``, ``source_sizes`` and ``copies`` of every row.

    ``sources`` is the array of sources that a row belongs to; NULL in it is a source of
    its own. Sources in code point order, NULL last, weigh ``weights`` over and over. They
    share ``budget`` times the words of all documents, but none gets over ``most`` times
    its own, and no document is taken more than ``most`` times. ``size`` counts words
    between white space. ``targets`` and ``source_sizes`` follow the order of ``sources``.
    An empty table gives an empty result.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    named = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))))
    sized = docs.select(F.col(key).alias("id"), words.cast("long").alias("size"), F.to_json(named).alias("pattern"))
    sized = materialize(sized, "sized")
    there = {r["pattern"]: r["n"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("n")).collect()}
    if not there:
        return sized.select("id", "size", *[F.lit(None).cast(t).alias(n) for n, t in RESULT_ARRAYS.items()], F.lit(0).alias("copies"))
    members = {p: tuple(json.loads(p)) for p in there}
    names = sorted({s for m in members.values() for s in m})
    sizes = [sum(n for p, n in there.items() if s in members[p]) for s in names]
    shares = share_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], budget * sum(there.values()), most)
    routed = route_words({members[p]: n for p, n in there.items()}, {s: round(t) for s, t in zip(names, shares)}, most)
    drawn = draw_documents(sized, {p: (routed[members[p]], n) for p, n in there.items()}, seed)
    facts = {s: (n, t) for s, n, t in zip(names, sizes, shares)}
    columns = {
        "pattern": pa.array(members, pa.string()),
        "sources": pa.array([[None if s == "~" else s[1:] for s in m] for m in members.values()], pa.list_(pa.string())),
        "targets": pa.array([[facts[s][1] for s in m] for m in members.values()], pa.list_(pa.float64())),
        "source_sizes": pa.array([[facts[s][0] for s in m] for m in members.values()], pa.list_(pa.int64())),
    }
    table = F.broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))
    return drawn.join(table, "pattern").select("id", "size", *RESULT_ARRAYS, "copies")


RESULT_ARRAYS = {"sources": "array<string>", "targets": "array<double>", "source_sizes": "array<long>"}
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, "text", "doc_id", F.array("source"), SOURCE_WEIGHTS)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def repeat_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its share of the mix.

    Different texts are drawn apart even if they share an id or have none; rows with the
    same id, text and source are drawn together.
    """
    row = "_mix_row"
    named = docs.withColumn(row, row_identity("doc_id", "text", "source"))

    def drawn() -> DataFrame:
        mixed = mix_sources(named, "text", row, F.array("source"), SOURCE_WEIGHTS)
        return mixed.groupBy(F.col("id").alias(row)).agg(F.max("copies").alias("_mix_copies")).where("_mix_copies > 0")

    copies = last_table(drawn, "drawn-documents")
    again = F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int"))).alias("_mix_copy")
    return named.join(copies, row).select(*[named[c] for c in docs.columns], again).drop("_mix_copy")
