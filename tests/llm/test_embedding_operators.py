"""Clusters and whitening of embeddings against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from liftkit.llm import centroids, whitening

SCHEMA = "vec_id bigint, embedding array<float>, id string, v string, cluster string"


@pytest.fixture(scope="module")
def table():
    """Vectors in clumps, a third of them equal, with odd rows that take no part."""
    rng = np.random.default_rng(9)
    clumps = rng.normal(size=(12, 64))
    rows = [(i, (clumps[i % 12] + 0.3 * rng.normal(size=64)).astype(np.float32).tolist()) for i in range(2500)]
    rows = [(i, rows[5][1] if i % 3 == 0 else v) for i, v in rows]
    odd = [(9000, None), (9001, [float("nan")] * 64), (9002, [float("inf")] + [0.0] * 63), (9003, [None] + [0.0] * 63), (9004, []), (9005, [1.0, 2.0])]
    return rows, rows + odd


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    path = tmp_path_factory.mktemp("embeddings")
    spark.createDataFrame([(*row, "x", "y", "z") for row in table[1]], SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_clusters_equal_plain_k_means(spark, folder, table):
    ids = [i for i, _ in table[0]]
    x = np.floor(1024 * np.array([v for _, v in table[0]], dtype=np.float32).astype(float)).astype(np.int64)
    start = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest())[:8]
    centres = x[start]
    for turn in range(11):
        squared = ((x[:, None] - centres) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if turn < 10:
            centres = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(8)])
    got = {r.vec_id: r for r in centroids.embedding_clusters(spark, folder).collect()}
    assert sorted(got) == ids
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    best = squared.min(axis=1)
    for k, i in enumerate(ids):
        own = nearest[k]
        want = (own, best[k], best[nearest == own].sum(), best.sum(), digests[own])
        assert tuple(got[i])[1:] == want


def test_only_expired_gaps_are_compared_again(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-900, 900, size=(400, 8))
    block, centres, drift = centroids.BlockClusters(vectors, 5), vectors[:5].copy(), np.zeros(5)
    exact, compared = centroids.squared_distances, []
    monkeypatch.setattr(centroids, "squared_distances", lambda v, c: compared.append(len(v)) or exact(v, c))
    for _ in range(6):
        block.reassign(centres, drift)
        assert (block.clusters == exact(vectors, centres).argmin(axis=1)).all()
        centres[2, 0] += 1
        drift = drift + 1  # the moved centroid's own way, or the farthest of the others
    assert compared[0] == 400 and sum(compared[1:]) < 100


def test_blocks_and_heaps_meet_without_a_shuffle(spark):
    tables = centroids._Bucketed(spark)
    blocks = tables.write(spark.range(100).selectExpr("id block", "id cells").repartition(tables.buckets, "block"), "blocks")
    heaps = tables.write(blocks.selectExpr("block", "cells heap"), "heaps")
    joined = blocks.join(heaps.hint("merge"), "block")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 100
    tables.forget()


def test_whitening_equals_plain_components(spark, folder, table):
    ids = [i for i, _ in table[0]]
    x = np.floor(1024 * np.array([v for _, v in table[0]], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:8]
    white = centred @ directions[:, order] / np.sqrt(variances[order])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    got = sorted(whitening.whitened_embeddings(spark, folder).collect())
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in ids for c in range(1, 9)]
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert [r.deviation for r in got] == np.repeat(deviation, 8).tolist()
    found = np.array([r.whitened for r in got]).reshape(-1, 8)
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-8)
    assert np.allclose([r.explained for r in got[:8]], variances[order] / variances.sum())
    assert np.allclose(found.T @ found / n, np.eye(8), atol=1e-8)


def test_deviations_beyond_a_bigint_are_null():
    vectors = np.array([[1, 2], [2**40, 0], [3 * 10**9, 0]])
    assert whitening.squared_deviations(vectors, 1, np.array([0, 0])) == [5, None, 9 * 10**18]


def test_tables_without_usable_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("odd", [(1, None), (2, [])]), ("equal", [(1, [0.5] * 64), (2, [0.5] * 64), (None, [0.5] * 64)])):
        spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
        clusters = centroids.embedding_clusters(spark, f"{tmp_path}/{name}").collect()
        assert [(r.cluster, r.distance) for r in clusters] == ([(0, 0)] * 3 if name == "equal" else [])
