"""Groups of similar vectors, found by sorting along random projections.

Each pass puts the vectors in the order of their concatenated random hashes and compares
every vector with those up to ``reach`` places ahead. Similar vectors share long
prefixes, so they stand close together in some pass. The number of passes follows from
the table's size and the share of pairs at the threshold that may be missed.

Before the passes, vectors that lie within half the threshold's angle of a common centre
form a ball. All members of a ball are similar to each other by the triangle inequality,
so a group of a million near copies costs a few rows instead of all its pairs. Two balls are
compared by their centres and radii, and member by member only where those leave it open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.llm.components import connected_components
from fieldsheet.llm.vectors import is_finite, matrix, neighbour_blocks, same_width, side_of_planes
from fieldsheet.session import materialize
from fieldsheet.sources import read_table

BLOCK = 4096
REACH = 512
#: Vectors compared at a time within a task.
SLICE = 512
#: Members of a ball that travel together when two balls are compared member by member.
CHUNK = 256
#: Angles this close to a limit count as undecided.
ROUNDING = 1e-7


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def gather_balls(x: np.ndarray, angle: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ball of each unit vector, and centre and radius of each ball.

    Members lie within half of ``angle`` of their centre. A vector without a neighbour
    within ``angle`` is a ball of its own with radius 0.
    """
    n, half = len(x), angle / 2 - ROUNDING
    alone = np.ones(n, bool)
    for at in range(0, n, SLICE):
        near = x[at : at + SLICE] @ x.T >= math.cos(angle)
        alone[at : at + SLICE] = near.sum(axis=1) <= 1
    ball = np.where(alone, np.arange(n), -1)
    centre, radius = x.copy(), np.zeros(n)
    open_rows = np.flatnonzero(~alone)
    while len(open_rows):
        first, rest = open_rows[0], x[open_rows]
        middle = rest[rest @ x[first] >= math.cos(angle)].sum(axis=0)
        middle /= np.sqrt(middle @ middle)
        off = _angle(rest @ middle)
        if off[0] > half:  # the first row must go into a ball in every turn
            middle, off = x[first], _angle(rest @ x[first])
            off[0] = 0
        inside = off <= half
        ball[open_rows[inside]] = first
        if inside.sum() > 1:
            centre[first], radius[first] = middle, off[inside].max()
        open_rows = open_rows[~inside]
    return ball, centre, radius


def _lists(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())


def _balls_of(nodes: DataFrame, angle: float, seed: int) -> DataFrame:
    """``node``, ``ball`` and, in the ball's first row, its ``centre`` and ``radius``."""

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ball, centre, radius = gather_balls(unit(matrix(table["v"])), angle)
        node = table["node"].to_numpy()
        leads = pa.array(ball == np.arange(len(ball)))
        return pa.table({
            "node": node,
            "ball": node[ball],
            "centre": pa.compute.if_else(leads, _lists(centre), None),
            "radius": radius,
        })

    keyed = nodes.select("node", "v", side_of_planes("v", seed).alias("side"))
    with neighbour_blocks(keyed, ["side", "node"], BLOCK, 0) as blocks:
        found = blocks.select("block", "place", "node", "v").groupBy("block")
        return materialize(found.applyInArrow(gather, "node long, ball long, centre array<double>, radius double"), "balls")


def close_pairs(centre: np.ndarray, radius: np.ndarray, ahead: int, reach: int, least: float) -> tuple[np.ndarray, ...]:
    """Pairs of rows up to ``reach`` places apart whose balls may hold linked vectors, and
    whether all of their vectors are linked. Pairs within the first ``ahead`` rows are left out."""
    angle, found = math.acos(least), []
    for at in range(ahead, len(centre), SLICE):
        start, end = max(0, at - reach), min(at + SLICE, len(centre))
        cosine = centre[at:end] @ centre[start:end].T
        later, earlier = np.nonzero(cosine >= math.cos(min(math.pi, angle + 2 * radius.max() + ROUNDING)))
        i, j, c = later + at, earlier + start, cosine[later, earlier]
        both, apart = radius[i] + radius[j], _angle(c)
        linked = (j < i) & (i - j <= reach) & np.where(both > 0, apart <= angle + both + ROUNDING, c >= least)
        sure = (both == 0) | (apart + both <= angle - ROUNDING)
        found.append((i[linked], j[linked], sure[linked]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
    return tuple(np.concatenate(part) for part in zip(*found))


def passes_needed(balls: int, least: float, missed: float, reach: int = REACH) -> int:
    """Passes after which a pair exactly at the threshold is missed with probability ``missed``.

    Two neighbours must agree in as many hashes as it takes to cut the table down to ``reach`` rows.
    """
    agree = 1 - math.acos(least) / math.pi
    if balls <= reach:
        return 1
    meet = agree ** (math.log2(balls / reach) + 1)
    return math.ceil(math.log(missed) / math.log1p(-meet))


def _ball_links(balls: DataFrame, least: float, missed: float, seed: int) -> DataFrame:
    """Pairs of balls (``a`` < ``b``) that are linked for ``sure`` or may be, over all passes."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ahead = sum(table["ahead"].to_pylist())
        i, j, sure = close_pairs(matrix(table["centre"]), table["radius"].to_numpy(), ahead, REACH, least)
        ball = table["ball"].to_numpy()
        return pa.table({"a": np.minimum(ball[i], ball[j]), "b": np.maximum(ball[i], ball[j]), "sure": sure})

    found = None
    for turn in range(passes_needed(balls.count(), least, missed)):
        keyed = balls.select("ball", "centre", "radius", side_of_planes("centre", seed + 1 + turn).alias("side"))
        with neighbour_blocks(keyed, ["side", "ball"], BLOCK, REACH) as blocks:
            pairs = blocks.drop("side").groupBy("block").applyInArrow(compare, "a long, b long, sure boolean")
            pairs = materialize(pairs, "close-balls")
        found = pairs if found is None else found.union(pairs)
    # passes may round the same angle differently; each pair is counted once
    return materialize(found.groupBy("a", "b").agg(F.max("sure").alias("sure")), "ball-links")


def _member_links(members: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Links of single vectors between two balls: ``a``, ``b``, ``node`` and its number of links.

    Members travel in chunks, so two large balls meet in many tasks, and only a count for
    each member leaves a task.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    chunk = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / CHUNK)).alias("chunk")
    chunks = members.join(wanted, "ball").groupBy("ball", chunk).agg(F.collect_list(F.struct("node", "v")).alias("rows"))
    one, two = chunks.select(F.col("ball").alias("a"), F.col("rows").alias("x")), chunks.select(F.col("ball").alias("b"), F.col("rows").alias("y"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (nx, x), (ny, y) = (
                    (side.field("node").to_numpy(), unit(matrix(side.field("v")))) for side in (batch[c][row].values for c in ("x", "y"))
                )
                linked = x @ y.T >= least
                n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                node, some = np.concatenate([nx, ny]), n > 0
                a, b = (np.full(some.sum(), batch[c][row].as_py()) for c in ("a", "b"))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b, "node": node[some], "n": n[some]})

    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(count, "a long, b long, node long, n long")


def similar_vectors(rows: DataFrame, key: str, vector: str, least: float = 0.95, missed: float = 0.01, seed: int = 12) -> DataFrame:
    """Link vectors whose cosine is at least ``least``; one row for every input row.

    Returns ``key``, ``n_links`` (other rows linked directly), ``component_id`` (smallest key
    that links reach) and ``kept`` (the key is its component's). Every reported link is
    checked in double precision; a pair exactly at the threshold is missed with
    probability ``missed``, a closer one less often. Repeated rows are linked like any
    others. A vector that is NULL, zero, or holds NULL or a non-finite component has no
    links and is its own component. Shorter vectors count as ending in zeros. Rows with a
    NULL key keep a NULL component unless their group has another key.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    nodes = materialize(rows.select(F.col(key).alias("id"), F.col(vector).alias("v")), "vectors")
    # numbered in a table of its own: a second read of the input could number rows otherwise
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "numbered-vectors")
    usable = same_width(nodes.where(is_finite(F.col("v")) & F.exists("v", lambda x: x != 0)), "v")
    member = _balls_of(usable, math.acos(least), seed)
    sizes = member.groupBy("ball").agg(F.count(F.lit(1)).alias("size"))
    balls = materialize(member.where("centre IS NOT NULL").drop("node").join(sizes, "ball"), "ball-centres")
    links = _ball_links(balls, least, missed, seed)
    sized = member.select("node", "ball").join(balls.select("ball", "size"), "ball")
    single = materialize(_member_links(sized.join(usable.select("node", "v"), "node"), links.where("NOT sure"), least), "member-links")

    sure = links.where("sure").select("a", "b")
    both = sure.union(sure.select("b", "a"))
    beside = both.join(balls.select(F.col("ball").alias("b"), "size"), "b").groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("beside"))
    apart = single.groupBy("node").agg(F.sum("n").alias("apart"))
    joined = connected_components(sure.union(single.select("a", "b")), "a", "b")
    found = balls.select("ball", "size").join(beside, "ball", "left").join(joined.withColumnRenamed("node", "ball"), "ball", "left")
    found = materialize(
        found.select("ball", (F.col("size") - 1 + F.coalesce("beside", F.lit(0))).alias("together"), F.coalesce("component", "ball").alias("component")),
        "linked-balls",
    )
    # a large ball's members meet its one row in a plain join, whose large partitions Spark can split
    placed = materialize(member.select("node", "ball").join(found, "ball").drop("ball"), "placed-vectors")
    counted = placed.join(apart, "node", "left").select(
        "node", (F.col("together") + F.coalesce("apart", F.lit(0))).alias("n_links"), "component"
    )
    full = materialize(
        nodes.select("id", "node").join(counted, "node", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", -1 - F.col("node")).alias("component")),
        "linked-vectors",
    )
    least_key = full.groupBy("component").agg(F.min("id").alias("component_id"))
    return full.join(least_key, "component").select(
        F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
