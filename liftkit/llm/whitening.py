"""Whitening of embeddings by principal components, computed once per distinct vector.

Equal vectors are grouped first and their number becomes a weight.  The
covariance is a weighted product of centred matrices, one per batch of distinct
vectors; only its sums, as large as the dimension squared, reach the driver.
Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table, staged
from liftkit.llm.embeddings import in_steps

COMPONENTS = 8
# A vector with more than one in FREQUENT rows is joined back by broadcast; there are fewer than FREQUENT such vectors.
FREQUENT = 1_000
# Directions with less than this share of all variance are rounding noise.
LEAST_VARIANCE = 1e-12
LARGEST = 2**63 - 1
RESULT = "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _summed(distinct: DataFrame, product: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all batches of a matrix that ``product`` makes of each."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            total += product(batch)
        yield pd.DataFrame({"cells": [total.ravel()]})

    cells = distinct.mapInPandas(partial, "cells array<double>").select(F.posexplode("cells").alias("at", "cell"))
    out = np.zeros(shape).ravel()
    for at, cell in cells.groupBy("at").agg(F.sum("cell")).collect():
        out[at] = cell
    return out.reshape(shape)


def squared_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of (n * x - S) ** 2 over each vector's components; None beyond a bigint."""
    wide = vectors * n - sums
    if (wide.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
        return (wide**2).sum(axis=1).tolist()
    exact = (sum(int(x) ** 2 for x in row) for row in wide)
    return [value if value <= LARGEST else None for value in exact]


def vector_key(vector: str) -> Column:
    """128 bits that stand for a vector in joins."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row's ``components`` strongest whitened coordinates, one output row for each.

    ``vectors`` has ``id`` and ``v``, an array of whole numbers.  Repeated vectors
    weigh as often as they occur, and every row, repeated ids included, gets its
    result.  Only vectors of the commonest length take part (the longer of equally
    common ones).  Directions without variance are left out: a table of equal
    vectors, or of none, gives no rows.  ``deviation`` is the exact sum of
    (n * x - S) ** 2, or null where that exceeds a bigint; ``n`` times a component
    must fit one.  ``identity_error`` is how far the covariance of the whitened
    rows is from the identity.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    d, n = lengths
    rows = vectors.where(F.size("v") == d)
    distinct = staged(rows.groupBy("v").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sums = np.array(distinct.agg(*[F.sum(F.col("v")[i] * F.col("copies")) for i in range(d)]).first(), dtype=np.int64)
    mean = sums / n

    def products(batch: pd.DataFrame) -> np.ndarray:
        centred = _matrix(batch["v"]) - mean
        return (centred * batch["copies"].to_numpy()[:, None]).T @ centred

    variances, directions = np.linalg.eigh(_summed(distinct, products, (d, d)) / n)
    total = variances.sum()
    kept = [i for i in np.argsort(-variances)[:components] if total > 0 and variances[i] > LEAST_VARIANCE * total]
    if not kept:
        return spark.createDataFrame([], RESULT)
    to_white = directions[:, kept] / np.sqrt(variances[kept])

    def coordinates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _matrix(batch["v"])
            deviation = pd.Series(squared_deviations(own, n, sums), dtype="Int64")
            yield pd.DataFrame({"v": batch["v"], "copies": batch["copies"], "deviation": deviation, "white": list((own - mean) @ to_white)})

    schema = "v array<bigint>, copies bigint, deviation bigint, white array<double>"
    white = distinct.mapInPandas(coordinates, schema).select(vector_key("v").alias("key"), "copies", "deviation", "white")
    white = staged(white, "whitened-vectors")

    def second_moments(batch: pd.DataFrame) -> np.ndarray:
        own = np.column_stack([_matrix(batch["white"]), np.ones(len(batch))])
        return (own * batch["copies"].to_numpy()[:, None]).T @ own

    size = len(kept)
    moments = _summed(white, second_moments, (size + 1, size + 1)) / n
    covariance = moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size])
    error = float(np.abs(covariance - np.eye(size)).max())

    explained = F.array(*[F.lit(float(variances[i] / total)) for i in kept])
    keyed = staged(rows.select("id", vector_key("v").alias("key")), "vector-keys")
    often = F.broadcast(white.where(F.col("copies") * FREQUENT > n))
    found = keyed.join(often, "key").unionByName(
        keyed.join(often.select("key"), "key", "left_anti").join(white.where(F.col("copies") * FREQUENT <= n), "key")
    )
    return found.select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened coordinates of every embedding, in steps of 1/1024."""
    vectors = in_steps(read_corpus_table(spark, data_dir, "embeddings"), steps=1024, shift=100_000)
    return whiten(vectors).withColumnRenamed("id", "vec_id")
