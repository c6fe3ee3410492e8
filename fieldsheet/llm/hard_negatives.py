"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors are searched in blocks. The anchors of a block form a minimum spanning tree, and
each candidate is scored against the root first. The score of a child differs from its
parent's by at most the length of the edge between them times the candidate's length, so
the parent's score bounds the child's. Only candidates whose bounds overlap a range that
the anchor still asks for are scored in full. All scores are whole numbers, so ties and
ranges are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.llm.vectors import is_finite, matrix, neighbour_blocks, same_width, side_of_planes, whole_numbers
from fieldsheet.session import materialize, scratch_path
from fieldsheet.sources import read_table

#: Anchors searched in one pass over the candidates; one block reaches the driver at a time.
BLOCK = 4096
#: Candidates scored at a time within a task.
SLICE = 512
#: Found candidates that a task keeps before it reduces them to the best of each range.
PENDING = 1 << 19


def spanning_tree(q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which rows join their minimum spanning tree, each one's parent (as a place in
    that order, -1 for the root), and the length of the edge between them."""
    n, x = len(q), q.astype(np.float64)
    squares = (x * x).sum(axis=1)
    order, parent, edge = np.zeros(n, int), np.full(n, -1), np.zeros(n)
    away, via, waiting = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    at = 0
    for place in range(n):
        order[place], parent[place], waiting[at] = at, via[at], False
        edge[place] = np.sqrt(((x[at] - x[order[via[at]]]) ** 2).sum()) if place else 0
        apart = np.maximum(squares + squares[at] - 2 * (x @ x[at]), 0)
        closer = waiting & (apart < away)
        away[closer], via[closer] = apart[closer], place
        at = np.where(waiting, away, np.inf).argmin()
    return order, parent, edge


def depths(parent: np.ndarray) -> np.ndarray:
    found = np.zeros(len(parent), int)
    for i in range(1, len(parent)):
        found[i] = found[parent[i]] + 1
    return found


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number matrix product; in floating point where that is exact and faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class AnchorSearch:
    """The best candidates of each anchor and score range, over any number of batches.

    ``low`` and ``high`` hold the ranges of each anchor, one column for each range, both ends
    included. A range with ``low`` above ``high`` asks for nothing. ``same`` chooses candidates
    of the anchor's own label, otherwise those of other labels.
    """

    def __init__(self, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.q = np.stack(anchors["q"].to_numpy()).astype(np.int64)
        self.id, self.label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.parent, self.edge = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
        depth = depths(self.parent)
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        self.low, self.high, self.same, self.keep = low.copy(), high, same, keep
        self.pending: list[tuple[np.ndarray, ...]] = []
        self.n_pending = self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, q: np.ndarray) -> None:
        for at in range(0, len(ids), SLICE):
            part = slice(at, at + SLICE)
            self._slice(ids[part], labels[part], q[part])
            if self.n_pending > PENDING:
                self.reduce()

    def _slice(self, ids: np.ndarray, labels: np.ndarray, q: np.ndarray) -> None:
        length = np.sqrt((q.astype(np.float64) ** 2).sum(axis=1))
        asked = self.low <= self.high
        least = np.where(asked, self.low, np.iinfo(np.int64).max).min(axis=1)
        most = np.where(asked, self.high, np.iinfo(np.int64).min).max(axis=1)
        lower, upper = np.empty((len(self.q), len(q))), np.empty((len(self.q), len(q)))
        for depth, level in enumerate(self.levels):
            if depth:
                reach = self.edge[level][:, None] * length
                reach += 1e-9 * (reach + np.abs(upper[self.parent[level]])) + 1e-6  # above any rounding
                lower[level] = lower[self.parent[level]] - reach
                upper[level] = upper[self.parent[level]] + reach
                wanted = (upper[level] >= least[level][:, None]) & (lower[level] <= most[level][:, None])
                wanted &= (self.label[level][:, None] == labels) == self.same
            else:
                wanted = np.ones((len(level), len(q)), bool)
            a, x = np.nonzero(wanted)
            if 4 * len(a) > wanted.size:
                score = _exact(self.q[level], q)[a, x]
            else:
                score = (self.q[level[a]] * q[x]).sum(axis=1)
            self.scored += len(a)
            anchor = level[a]
            lower[anchor, x] = upper[anchor, x] = score
            fits = ((self.label[anchor] == labels[x]) == self.same) & (self.id[anchor] != ids[x])
            fits &= (score >= least[anchor]) & (score <= most[anchor])
            anchor, score, found = anchor[fits], score[fits], ids[x[fits]]
            for r in range(self.low.shape[1]):
                within = (score >= self.low[anchor, r]) & (score <= self.high[anchor, r])
                if within.any():
                    self.pending.append((anchor[within] * self.low.shape[1] + r, score[within], found[within]))
                    self.n_pending += int(within.sum())

    def reduce(self) -> tuple[np.ndarray, ...]:
        """Keep the best of each range: range number, score and id. Later candidates must reach the worst kept."""
        if not self.pending:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
        group, score, found = (np.concatenate(part) for part in zip(*self.pending))
        order = np.lexsort((found, -score, group))
        group, score, found = group[order], score[order], found[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        full = rank == self.keep - 1
        width = self.low.shape[1]
        self.low[group[full] // width, group[full] % width] = score[full]
        best = tuple(part[rank < self.keep] for part in (group, score, found))
        self.pending, self.n_pending = [best], len(best[0])
        return best


def _search(candidates: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same: bool, keep: int) -> DataFrame:
    """The ``keep`` best candidates of every range: ``range``, ``rank``, ``score`` and ``id``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = AnchorSearch(anchors, low, high, same, keep)
        for batch in batches:
            if batch.num_rows:
                search.add(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["q"], np.int64))
        group, score, found = search.reduce()
        yield pa.RecordBatch.from_pydict({"range": group, "score": score, "id": found})

    best = candidates.mapInArrow(scan, "range long, score long, id long")
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    rows: DataFrame, key: str, vector: str, label: str, is_anchor: Column,
    positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a range of scores.

    Scores are inner products of ``floor(scale * x)``. An anchor's positives are the
    ``positives`` rows of its own label with the highest scores, itself left out. A negative
    scores at least ``least_percent`` and at most ``most_percent`` of the positive. Ties go to
    the smaller key. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL key, label or vector, or with
    a NULL or non-finite component, take no part. Keys are whole numbers. Shorter vectors count
    as ending in zeros. Rows that share an anchor's key count as the anchor itself.

    Every anchor meets every row, so the work grows with both; memory does not.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    proper = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("v")) & (F.size("v") > 0))
    usable = same_width(proper, "v").withColumn("q", whole_numbers(F.col("v"), scale))
    usable = materialize(usable.select("id", "label", "q", "anchor"), "scored-vectors")

    def grow(table: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(matrix(table["q"], np.int64))
        grown = table.select(["block", "id", "label", "q"]).take(order)
        return grown.append_column("place", pa.array(np.arange(len(order)))).append_column("parent", pa.array(parent)).append_column("edge", pa.array(edge))

    # similar anchors share a block, which makes the tree's edges short
    keyed = usable.where("anchor").select("id", "label", "q", side_of_planes("q", 11).alias("side"))
    with neighbour_blocks(keyed, ["side", "id"], BLOCK, 0) as blocks:
        grown = blocks.select("block", "id", "label", "q").groupBy("block").applyInArrow(
            grow, "block long, id long, label long, q array<int>, place long, parent long, edge double"
        )
        trees = materialize(grown, "anchor-trees")

    # a task returns the best of each range once, so a few long tasks return less than many short ones
    candidates = usable.select("id", "label", "q").coalesce(4 * spark.sparkContext.defaultParallelism)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range((trees.agg(F.max("block")).first()[0] or 0) + 1 if not trees.isEmpty() else 0):
        anchors = trees.where(F.col("block") == block).toPandas().sort_values("place", ignore_index=True)
        no_limit = np.iinfo(np.int64)
        everything = np.full((len(anchors), 1), no_limit.min), np.full((len(anchors), 1), no_limit.max)
        best = _search(candidates, anchors, *everything, True, positives).toPandas()
        low, high = np.ones((len(anchors), positives), np.int64), np.zeros((len(anchors), positives), np.int64)
        at = best["range"].to_numpy(), best["rank"].to_numpy() - 1
        score = best["score"].to_numpy()
        low[at], high[at] = -((-least_percent * score) // 100), most_percent * score // 100
        found = _search(candidates, anchors, low, high, False, negatives)
        pairs = pd.DataFrame({
            "range": at[0] * positives + at[1], "anchor_id": anchors["id"].to_numpy()[at[0]], "positive_id": best["id"], "positive_score": score,
        })
        if len(pairs):
            # at most BLOCK anchors times their positives
            named_pairs = F.broadcast(spark.createDataFrame(pairs, "range long, anchor_id long, positive_id long, positive_score long"))
            result = found.join(named_pairs, "range").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            result.write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Labels of every seventh vector are moved to the next one first, which gives vectors that
    lie close to an anchor but carry another label.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
