"""Embedding jobs against plain versions that compare every pair of rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fieldsheet.llm import centroids, hard_negatives, vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, q string, node string, block string"


def made_up_rows(n: int, width: int = 64, seed: int = 5) -> list[tuple]:
    """Random directions, groups of near and exact copies, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, width))
    x[n // 2 : n // 2 + n // 6] = x[0] + 0.12 * rng.standard_normal((n // 6, width))
    x[-n // 8 :] = x[3]
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist(), int(rng.integers(10)), "a", "b", "c") for i, v in enumerate(x.astype(np.float32))]
    odd = [None, [0.0] * width, [None] + [0.1] * (width - 1), [math.nan] * width, [math.inf] + [0.2] * (width - 1)]
    rows += [(n + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    rows.append((n + len(odd), rows[5][1], None, None, None, None))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(made_up_rows(700), SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    return path


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def whole(rows, scale):
    return np.floor(scale * np.array([r[1] for r in rows], np.float64)).astype(np.int64)


def test_clusters_equal_plain_k_means(spark, tables):
    rows = [r for r in made_up_rows(700) if usable(r[1])]
    q, ids = whole(rows, 1024), [r[0] for r in rows]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centre = q[order[:8]].copy()
    for turn in range(11):
        apart = np.stack([((q - c) ** 2).sum(axis=1) for c in centre], axis=1)
        own = apart.argmin(axis=1)
        for c in range(8):
            if turn < 10 and (own == c).any():
                centre[c] = q[own == c].sum(axis=0) // (own == c).sum()
    least = apart.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centre.tolist()]
    want = {(i, c, d, least[own == c].sum(), least.sum(), digest[c]) for i, c, d in zip(ids, own, least)}
    found = centroids.embedding_clusters(spark, tables)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in found.collect()} == want


def test_the_bound_rules_out_distances_but_no_nearest_centroid():
    rng = np.random.default_rng(1)
    centre = rng.integers(-900, 900, (8, 64))
    q = centre[rng.integers(8, size=400)] + rng.integers(-40, 40, (400, 64))
    axes = np.linalg.eigh(np.cov(q.T))[1][:, ::-1][:, :16]
    lead, rest = centroids.rotated(q.astype(float), q.mean(axis=0), axes)
    own, distance, computed = centroids.nearest(q, lead, rest, centre, q.mean(axis=0), axes)
    apart = ((q[:, None] - centre) ** 2).sum(axis=2)
    assert (own == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
    assert computed < 2 * len(q)


def test_groups_equal_all_pairs(spark, tables):
    rows = [r for r in made_up_rows(700) if usable(r[1]) and any(r[1])]
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    reach = linked
    while (wider := (reach.astype(int) @ reach) > 0).sum() > reach.sum():
        reach = wider
    ids = np.array([r[0] for r in rows])
    want = {r[0]: (0, r[0], True) for r in made_up_rows(700)}
    want |= {i: (n - 1, ids[r].min(), ids[r].min() == i) for i, n, r in zip(ids, linked.sum(axis=1), reach)}
    found = vector_groups.embedding_groups(spark, tables)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert max(n for n, *_ in want.values()) > 80


def test_groups_across_many_blocks_find_every_pair(spark, monkeypatch):
    """Small blocks and windows, and a chain of vectors whose balls must be compared member by member."""
    for name, value in {"BLOCK": 64, "REACH": 32, "SLICE": 16, "CHUNK": 8}.items():
        monkeypatch.setattr(vector_groups, name, value)
    angles = np.radians(np.concatenate([np.arange(0, 60, 0.5), np.arange(100, 360, 13)]))
    rows = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)]
    x = np.array([r[1] for r in rows])
    linked = x @ x.T >= 0.95
    found = vector_groups.similar_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v", missed=1e-6)
    got = {r["k"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    share = sum(n for n, _ in got.values()) / (linked.sum() - len(x))
    assert all(got[i][0] <= linked[i].sum() - 1 for i in range(len(x)))
    assert share > 0.97
    assert {got[i][1] for i in range(120)} == {0}


def test_hard_negatives_equal_all_scores(spark, tables, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 3)
    rows = [r for r in made_up_rows(700) if usable(r[1]) and r[2] is not None]
    q, ids = whole(rows, 256), np.array([r[0] for r in rows])
    label = np.array([(r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in rows])
    want = set()
    for a in np.flatnonzero(ids % 100 == 0):
        score = q @ q[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            fits = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(ids[a], ids[p], r, ids[i], score[p], score[i]) for r, i in enumerate(fits[:5], 1)}
    found = hard_negatives.embedding_negatives(spark, tables)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == want and want


def test_tree_bounds_skip_candidates_without_losing_any():
    import pandas as pd

    rng = np.random.default_rng(2)
    base = rng.integers(-200, 200, (4, 64))
    q = base[np.arange(80) % 4] + rng.integers(-3, 3, (80, 64))
    order, parent, edge = hard_negatives.spanning_tree(q)
    anchors = pd.DataFrame({"id": order, "label": 0, "q": list(q[order]), "parent": parent, "edge": edge})
    x, low = base[rng.integers(4, size=900)] + rng.integers(-30, 30, (900, 64)), 1_000_000
    search = hard_negatives.AnchorSearch(anchors, np.full((80, 1), low), np.full((80, 1), 1 << 60), False, 900)
    search.add(np.arange(1000, 1900), np.ones(900, int), x)
    group, score, found = search.reduce()
    exact = q[order] @ x.T
    assert set(zip(group, found - 1000, score)) == {(a, i, exact[a, i]) for a, i in zip(*np.nonzero(exact >= low))}
    assert search.scored < exact.size / 2


@pytest.mark.parametrize("job", [centroids.embedding_clusters, vector_groups.embedding_groups, hard_negatives.embedding_negatives])
def test_no_rows_give_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
