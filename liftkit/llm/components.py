"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftkit.llm.corpus import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns ``a`` and ``b``, bigint).

    The component is its smallest node.  Alternating large-star and small-star
    steps hang every node under the smallest neighbour until only stars are
    left, which takes few rounds even on long chains.  Minima are
    pre-aggregated and joined back, so that a node with very many neighbours is
    split over tasks.  The driver sees one count and one checksum per round.
    Nodes that have no edge to another node do not appear.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    current = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(parent, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = staged(moved.unionByName(parent.withColumnRenamed("low", "b")).distinct(), "edges")
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
