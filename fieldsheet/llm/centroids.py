"""Exact k-means over whole-number vectors, with most distances ruled out by a PCA bound.

Each vector keeps its leading coordinates along the principal axes and the length of what
remains. The distance between those coordinates and the difference of the remaining
lengths never exceed the true distance together, so a centroid that is farther by this
bound than another is by its true distance needs no further look. The rest are compared
in whole numbers: the result is the same as without the bound, on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.llm.vectors import is_finite, matrix, whole_numbers
from fieldsheet.session import materialize
from fieldsheet.sources import read_table


def principal_axes(rows: DataFrame, width: int, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and the ``axes`` directions of greatest variance of column ``q``, from one pass."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            x = matrix(batch["q"])
            if len(x):
                total += np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "v": total})

    found = rows.select("q").mapInArrow(moments, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    flat = found.sort_values("i")["v"].to_numpy()
    mean = flat[1 : width + 1] / flat[0]
    spread = flat[width + 1 :].reshape(width, width) / flat[0] - np.outer(mean, mean)
    return mean, np.linalg.eigh(spread)[1][:, ::-1][:, :axes]


def rotated(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each row, and the length of what they leave out."""
    moved = x - mean
    lead = moved @ axes
    return lead, np.sqrt(np.maximum((moved * moved).sum(axis=1) - (lead * lead).sum(axis=1), 0))


def nearest(
    q: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each row (ties: the smallest number), its squared distance in whole
    numbers, and how many distances were computed in full."""
    own_lead, own_rest = rotated(centroids.astype(np.float64), mean, axes)
    squares = (lead * lead).sum(axis=1)[:, None] + (own_lead * own_lead).sum(axis=1)
    bound = squares - 2 * lead @ own_lead.T + (rest[:, None] - own_rest) ** 2
    each = np.arange(len(q))
    first = bound.argmin(axis=1)
    off = q - centroids[first]
    reached = (off * off).sum(axis=1)
    # rounding may lift the bound a little above the true distance
    rounding = 1e-9 * (squares + rest[:, None] ** 2 + own_rest**2) + 1e-6
    near = bound - rounding <= reached[:, None]
    near[each, first] = False
    exact = np.full(near.shape, np.iinfo(np.int64).max)
    exact[each, first] = reached
    i, c = np.nonzero(near)
    off = q[i] - centroids[c]
    exact[i, c] = (off * off).sum(axis=1)
    chosen = exact.argmin(axis=1)
    return chosen, exact[each, chosen], len(q) + len(i)


def exact_clusters(
    rows: DataFrame, key: str, vector: str, clusters: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, scale: int = 1024, axes: int = 16
) -> DataFrame:
    """Cluster each vector of ``width`` finite components, taken as ``floor(scale * x)``.

    The first centroids are the vectors whose ``sha256('<seed>:<key>')`` is smallest. Every
    round moves each centroid to the floor of its vectors' mean; one without vectors
    stays. Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``. Other vectors have no row. Repeated rows count
    each time. Fewer vectors than ``clusters`` make fewer centroids; an empty table gives
    an empty result. Rows with a NULL key are clustered but start no centroid while others can.
    """
    spark = rows.sparkSession
    proper = rows.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(is_finite(F.col("v")) & (F.size("v") == width))
    whole = materialize(proper.select("id", whole_numbers(F.col("v"), scale).alias("q")), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = whole.orderBy(F.asc_nulls_last(order), "q").limit(clusters).collect()
    kind = whole.schema["id"].dataType.simpleString()
    if not starts:
        empty = f"`{key}` {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], empty)
    centroids = np.array([r["q"] for r in starts], np.int64)
    mean, directions = principal_axes(whole, width, axes)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead, rest = rotated(matrix(batch["q"]), mean, directions)
                sides = pa.ListArray.from_arrays(np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32), lead.ravel())
                yield pa.RecordBatch.from_arrays([batch["id"], batch["q"], sides, pa.array(rest)], ["id", "q", "lead", "rest"])

    # every round reads these rows again
    turned = materialize(whole.mapInArrow(turn, f"id {kind}, q array<int>, lead array<double>, rest double"), "rotated-vectors")

    def placed(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q = matrix(batch["q"], np.int64)
        return q, *nearest(q, matrix(batch["lead"]), batch["rest"].to_numpy(), now, mean, directions)[:2]

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(now), width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    q, cluster, _ = placed(batch, now)
                    for c in range(len(now)):
                        own = q[cluster == c]
                        total[c] += np.append(own.sum(axis=0), len(own))
            yield pa.RecordBatch.from_pydict({"i": np.arange(total.size, dtype=np.int32), "v": total.ravel()})

        parts = turned.select("q", "lead", "rest").mapInArrow(sums, "i int, v bigint")
        found = parts.groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
        total = {r["i"]: int(r["v"]) for r in found}
        moved = centroids.copy()
        for c in range(len(centroids)):
            if n := total[c * (width + 1) + width]:
                moved[c] = [total[c * (width + 1) + i] // n for i in range(width)]
        if (moved == centroids).all():
            break  # later rounds would repeat this one
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = placed(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = materialize(turned.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), "assigned-vectors")
    summed = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()
    inertia = {r["cluster"]: int(r["s"]) for r in summed}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return assigned.select(
        F.col("id").alias(key),
        "cluster",
        "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digest).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every complete embedding."""
    return exact_clusters(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
