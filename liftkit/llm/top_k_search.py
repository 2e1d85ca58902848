"""Exact top-k search by inner product.

Vectors are dealt into shards, and each shard is searched through a ball tree:
nodes are visited in the order of the largest inner product they could hold,
and a node is skipped once that bound falls below the query's k-th best score.
That score is shared: a first search in one shard gives every query a score to
beat, and it travels with the query to all the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table, staged

SHARD_ROWS = 8_192
LEAF_ROWS = 64
QUERY_BLOCK = 256
RESULT = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Vectors of one shard, halved along their widest coordinate into balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        node = len(self.nodes)
        self.nodes.append((centre, radius, np.sort(rows), -1, -1))
        if len(rows) > LEAF_ROWS and radius > 0:
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order = rows[np.argsort(own[:, widest], kind="stable")]
            left, right = self._build(order[: len(order) // 2]), self._build(order[len(order) // 2 :])
            self.nodes[node] = (centre, radius, None, left, right)
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, beat: np.ndarray, k: int) -> pd.DataFrame:
        """The shard's share in each query's top k, given k-th best scores found elsewhere.

        Rows that tie with that score are kept, because a smaller id may win.
        """
        lengths = np.sqrt((queries**2).sum(axis=1))
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        beat = beat.copy()

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            # a little slack for rounding; scores are whole numbers
            return queries[rows] @ centre + lengths[rows] * radius * (1 + 1e-9) + 0.5

        everyone = np.arange(len(queries))
        first = bound(0, everyone)
        waiting = [(-first.max(initial=-np.inf), 0, everyone, first)]
        while waiting:
            _, node, rows, upper = heapq.heappop(waiting)
            rows = rows[upper >= beat[rows]]
            if not len(rows):
                continue
            _, _, leaf, left, right = self.nodes[node]
            if leaf is None:
                for child in (left, right):
                    upper = bound(child, rows)
                    heapq.heappush(waiting, (-upper.max(), child, rows, upper))
                continue
            scores = queries[rows] @ self.vectors[leaf].T
            ids = np.broadcast_to(self.ids[leaf], scores.shape)
            scores = np.where(ids == query_ids[rows, None], -np.inf, scores)
            scores, ids = np.hstack([best[rows], scores]), np.hstack([best_ids[rows], ids])
            top = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
            beat[rows] = np.maximum(beat[rows], best[rows, -1])
        found = np.isfinite(best) & (best >= beat[:, None])
        query, place = np.nonzero(found)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": best_ids[query, place], "score": best[query, place].astype(np.int64)})


def _search_shards(k: int):
    """Search sorted partitions: of each shard first the vectors, then its queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, vectors, tree, asked = None, [], [], None, []

        def answer() -> Iterator[pd.DataFrame]:
            nonlocal tree
            if asked and ids:
                tree = tree or BallTree(np.concatenate(ids), np.concatenate(vectors))
                yield tree.search(*(np.concatenate(x) for x in zip(*asked)), k)
            asked.clear()

        for batch in batches:
            for (own, is_query), rows in batch.groupby(["shard", "is_query"], sort=True):
                if own != shard:
                    yield from answer()
                    shard, ids, vectors, tree = own, [], [], None
                values = np.stack(rows["v"].to_numpy()).astype(np.float64)
                if not is_query:
                    ids.append(rows["id"].to_numpy())
                    vectors.append(values)
                    continue
                for i in range(0, len(rows), QUERY_BLOCK):
                    part = slice(i, i + QUERY_BLOCK)
                    asked.append((rows["id"].to_numpy()[part], values[part], rows["beat"].to_numpy(dtype=float)[part]))
                    yield from answer()
        yield from answer()

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products per query.

    Both tables have ``id`` and ``v``, an array of whole numbers.  A query is
    never its own answer, ties go to the smaller id, and only vectors of the
    query's length are compared.  Products must stay below 2**53.  Of queries that
    share an id, the one with the smallest vector counts.
    """
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    count = vectors.count()
    shards = -(-count // shard_rows)
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def shard(n: Column) -> Column:
        return F.concat_ws(":", F.size("v"), n)

    rows = vectors.select(shard(F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"), F.lit(False).alias("is_query"), "id", "v", F.lit(None).cast("double").alias("beat"))

    def searched(asked: DataFrame) -> DataFrame:
        dealt = rows.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
        return dealt.mapInPandas(_search_shards(k), RESULT)

    # First every query looks into one shard; its k-th score there is the one to beat elsewhere.
    home = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards))
    asked = queries.select(home.alias("home"), "id", "v", F.lit(True).alias("is_query"))
    lowest = F.lit(float("-inf"))
    first = staged(searched(asked.select(shard(F.col("home")).alias("shard"), "is_query", "id", "v", lowest.alias("beat"))), "first-scores")
    beat = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("beat"))
    known = asked.join(beat, F.col("id") == F.col("query_id"), "left")
    others = known.withColumn("n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")))).where("n != home")
    rest = searched(others.select(shard(F.col("n")).alias("shard"), "is_query", "id", "v", F.coalesce("beat", lowest).alias("beat")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return first.unionByName(rest).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, by inner product in steps of 1/256."""
    table = read_corpus_table(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(table.where(sound & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), steps.alias("v")), "vectors")
    return top_k(vectors, vectors.where("id % 50 = 0"), 5)
