"""Join helper for a side that is usually small but has no proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftkit.session import staged


def join_staged(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join ``big`` with ``small``, which is computed once and written first.

    Spark then plans the join from the written table's real size: it broadcasts
    a small one, which also keeps a frequent key from sending its rows to one
    task, and shuffles a large one, splitting skewed partitions.
    """
    return big.join(staged(small, "join-side"), on, how)
