"""Exact k-means clusters with heap-ordered bounds.

Of every vector we know an upper bound of the distance to its own centroid and
a lower bound of that to any other.  While the gap between them stays open the
vector keeps its cluster without a look at it.  Centroids move from round to
round, which closes all gaps of a cluster alike, so the movements are added up
once per cluster as its drift.  A heap per cluster, ordered by the drift at
which each gap expires, yields just the vectors that have to be compared with
all centroids again.

Vectors are packed into blocks, which are written once, bucketed by block.  A
round writes only the heaps, in the same buckets, so that blocks and heaps meet
without a shuffle.  Centroids, and the changes of their sums, are all that
passes through the driver.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table, staged
from liftkit.llm.embeddings import in_steps
from liftkit.session import fresh_work_dir

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
BLOCK_ROWS = 1_024
# Distances are rounded; a gap this close to its end counts as expired.
SLACK = 1e-6
# Of each block: every vector's cluster, each cluster's heap as (expiry, place) entries in heap order,
# and how the round changed the clusters' sizes and sums.
HEAPS = "block bigint, clusters array<int>, expiry array<array<double>>, place array<array<int>>, changes array<bigint>"
RESULT = "id bigint, cluster int, distance bigint"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (row) to every centroid (column)."""
    apart = [vectors - centroid for centroid in centroids]
    return np.stack([np.einsum("ij,ij->i", a, a) for a in apart], axis=1)


class BlockClusters:
    """The clusters of one block's vectors, with a heap of expiring gaps for each."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.vectors = vectors
        self.clusters = np.full(len(vectors), -1)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]

    def restore(self, clusters: np.ndarray, expiry: list, place: list) -> "BlockClusters":
        self.clusters = np.array(clusters)
        self.heaps = [list(zip(e.tolist(), p.tolist())) for e, p in zip(expiry, place)]
        return self

    def reassign(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Compare the vectors whose gap has expired with all centroids.

        Returns how many vectors each cluster gained, and their sum per component.
        """
        expired = np.flatnonzero(self.clusters < 0).tolist()
        for own, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[own] * (1 + 1e-12) + SLACK:
                expired.append(heapq.heappop(heap)[1])
        changes = np.zeros((len(centroids), 1 + centroids.shape[1]), dtype=np.int64)
        if not expired:
            return changes
        places = np.array(expired)
        squared = squared_distances(self.vectors[places], centroids)
        nearest = squared.argmin(axis=1)  # of equal ones, the first
        ordered = np.sqrt(np.sort(squared, axis=1))
        gap = ordered[:, 1] - ordered[:, 0] if len(centroids) > 1 else np.full(len(places), np.inf)
        for entry, cluster in zip(zip((gap + drift[nearest]).tolist(), expired), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], entry)
        before = self.clusters[places]
        moved = before != nearest
        counted = np.column_stack([np.ones(moved.sum(), dtype=np.int64), self.vectors[places[moved]]])
        np.add.at(changes, nearest[moved], counted)
        left = before[moved] >= 0
        np.subtract.at(changes, before[moved][left], counted[left])
        self.clusters[places] = nearest
        return changes


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            columns = [part.column("id"), part.column("v").flatten()]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            yield pa.RecordBatch.from_arrays(lists, names=["ids", "cells"])


def _assign(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = BlockClusters(row.cells.reshape(-1, centroids.shape[1]), len(centroids))
                if hasattr(row, "clusters"):
                    block.restore(row.clusters, row.expiry, row.place)
                changes = block.reassign(centroids, drift)
                yield pd.DataFrame({
                    "block": [row.block], "clusters": [block.clusters],
                    "expiry": [[[e for e, _ in heap] for heap in block.heaps]],
                    "place": [[[p for _, p in heap] for heap in block.heaps]], "changes": [changes.ravel()],
                })

    return step


class _Bucketed:
    """Tables under the shared work folder, bucketed by block; only their names are in the catalogue."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.names: list[str] = []

    def write(self, df: DataFrame, label: str) -> DataFrame:
        name = f"{label}_{uuid.uuid4().hex}"
        path = fresh_work_dir(self.spark, label)
        df.write.bucketBy(self.buckets, "block").option("path", path).format("parquet").saveAsTable(name)
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the tables out of the catalogue; their files stay in the work folder."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def moved_centroids(centroids: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Every non-empty centroid at the exact floor of its vectors' mean."""
    counts = totals[:, :1]
    return np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, starts: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector after ``rounds`` of k-means from ``starts``, and the centroids.

    ``vectors`` has ``id`` and ``v``, arrays of whole numbers as long as the
    centroids in ``starts``.  ``distance`` is the exact squared distance to the
    cluster's final centroid; squared distances and sums must fit a bigint.
    Ties go to the smaller cluster number, empty clusters keep their centroid, and
    repeated or null ids each keep their row.
    """
    spark = vectors.sparkSession
    centroids, drift = starts.astype(np.int64), np.zeros(len(starts))
    totals = np.zeros((len(starts), 1 + starts.shape[1]), dtype=np.int64)
    tables = _Bucketed(spark)
    packed = vectors.select("id", "v").mapInArrow(_pack, "ids array<bigint>, cells array<bigint>")
    numbered = packed.select(F.monotonically_increasing_id().alias("block"), "ids", "cells")
    blocks = tables.write(numbered.repartition(tables.buckets, "block"), "blocks")
    current = blocks.select("block", "cells")
    for turn in range(rounds + 1):
        heaps = tables.write(current.mapInPandas(_assign(centroids, drift), HEAPS), "heaps")
        for at, change in heaps.select(F.posexplode("changes").alias("at", "change")).groupBy("at").agg(F.sum("change")).collect():
            totals.ravel()[at] += change
        if turn == rounds:
            break
        after = moved_centroids(centroids, totals)
        if np.array_equal(after, centroids):  # nothing can change any more
            break
        moves = np.sqrt(((after - centroids).astype(float) ** 2).sum(axis=1))
        others = [np.delete(moves, own).max(initial=0.0) for own in range(len(moves))]
        centroids, drift = after, drift + moves + others
        # Both sides have the same buckets: a merge join that moves no data, at any size.
        current = blocks.select("block", "cells").join(heaps.drop("changes").hint("merge"), "block")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells, clusters in zip(*(batch.column(c) for c in ("ids", "cells", "clusters"))):
                own = clusters.values.to_numpy()
                apart = cells.values.to_numpy().reshape(-1, centroids.shape[1]) - centroids[own]
                columns = [ids.values, pa.array(own), pa.array(np.einsum("ij,ij->i", apart, apart))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    final = blocks.join(heaps.select("block", "clusters").hint("merge"), "block")
    result = staged(final.mapInArrow(unpack, RESULT), "clusters")
    tables.forget()
    return result, centroids


def starting_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest salted hash; equal hashes are ordered by the vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "v").limit(k).select("v").collect()
    return np.array([row["v"] for row in rows], dtype=np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all 64-dimensional embeddings in steps of 1/1024, with inertia and centroid digests."""
    vectors = in_steps(read_corpus_table(spark, data_dir, "embeddings"), steps=1024).where(F.size("v") == DIMENSIONS)
    starts = starting_vectors(vectors, CLUSTERS, seed=3)
    if not len(starts):
        starts = np.zeros((1, DIMENSIONS), dtype=np.int64)
    clustered, centroids = cluster_vectors(vectors, starts)
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster from here on.
    inertia = staged(clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")), "inertia")
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(named, "cluster")
    return clustered.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
