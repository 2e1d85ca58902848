"""Embeddings as vectors of whole numbers, read the same way by every operator that needs exact sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def in_steps(embeddings: DataFrame, steps: int, shift: int = 0) -> DataFrame:
    """(id, v) of every sound, non-empty embedding: each component as whole steps of 1 / ``steps``, plus ``shift``."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(steps)) * x.cast("double")) + F.lit(shift).cast("bigint"))
    return embeddings.where(sound("embedding") & (F.size("embedding") > 0)).select(F.col("vec_id").alias("id"), whole.alias("v"))
