"""Top-k answers against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from liftkit.llm.top_k_search import BallTree, top_k


def plain_top(vectors: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int):
    out = set()
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [90, 10_000])
def test_answers_equal_a_full_comparison(spark, shard_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (6, 8))
    rows = [(i, (centres[i % 6] + rng.integers(-20, 20, 8)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # a vector that many rows share
    rows += [(2000 + i, [0] * 8) for i in range(100)] + [(3000 + i, [i, 1]) for i in range(3)]
    table = spark.createDataFrame(rows, "id bigint, v array<bigint>")
    asked = [r for r in rows if r[0] % 50 == 0]
    got = top_k(table, table.where("id % 50 = 0"), 5, shard_rows)
    assert {tuple(r) for r in got.collect()} == plain_top(rows, asked, 5)
    assert got.count() == len(plain_top(rows, asked, 5))


def test_bounds_skip_balls_that_cannot_win():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(0, 1, (2000, 4)), rng.normal(500, 1, (100, 4))]).round()
    tree = BallTree(np.arange(2100), vectors)
    found = tree.search(np.array([-1]), np.full((1, 4), 10.0), np.array([-np.inf]), 3)
    assert (found["vec_id"] >= 2000).all() and len(found) == 3
    assert tree.search(np.array([-1]), np.full((1, 4), 10.0), np.array([1e9]), 3).empty


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id bigint, v array<bigint>")
    assert top_k(none, none, 5).count() == 0
