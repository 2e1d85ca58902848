"""Running totals of a stream, kept as the partial sums of its micro-batches.

A micro-batch is summed up by key and stored as its own partition, so it costs
its own size however much came before, and the stream itself keeps no state.  A
replayed batch rewrites its partition and counts once.  Readers add the partial
sums up.

Every few batches all sums so far are folded into one table.  From then on readers
open only the latest folded table and the batches after it, so what they read
grows with the number of keys and not with the number of batches.  Earlier
batches and folded tables are no longer read; whoever owns the folder may expire
them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.session import matching_paths
from liftkit.streaming.keyed_table import BATCH, write_changes

FOLD_EVERY = 20
Merge = Callable[[DataFrame], DataFrame]


def folded_tables(spark: SparkSession, path: str) -> dict[int, str]:
    """The complete folded tables by the last batch that each holds."""
    done = [marker.rsplit("/", 1)[0] for marker in matching_paths(spark, f"{path}/folded/*/*/_SUCCESS")]
    return {int(table.rsplit("/", 2)[1].removeprefix("upto-")): table for table in sorted(done)}


def partial_sums(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Partial sums that together hold every batch once.

    With ``before``, only tables folded before that batch are used.
    """
    batches = spark.read.parquet(f"{path}/batches")
    folded = {upto: table for upto, table in folded_tables(spark, path).items() if before is None or upto < before}
    if not folded:
        return batches.drop(BATCH)
    latest = max(folded)
    return batches.where(F.col(BATCH) > latest).drop(BATCH).unionByName(spark.read.parquet(folded[latest]))


def add_batch(sums: DataFrame, path: str, batch_id: int, merge: Merge, fold_every: int = FOLD_EVERY) -> None:
    """Store a micro-batch's partial sums; after every ``fold_every`` batches fold all into one table.

    ``merge`` turns partial sums of the same keys into one row for each key.
    """
    spark = sums.sparkSession
    write_changes(sums, f"{path}/batches", batch_id)
    if (batch_id + 1) % fold_every == 0 and batch_id not in folded_tables(spark, path):
        # A folder of its own for each attempt: one that died half-way has no success marker and is never read.
        attempt = spark.sql("SELECT uuid()").first()[0]
        merge(partial_sums(spark, path, before=batch_id)).write.parquet(f"{path}/folded/upto-{batch_id}/{attempt}")
