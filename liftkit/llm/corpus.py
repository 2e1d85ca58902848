"""What the text operators share: table readers, staged tables, label samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.session import staged
from liftkit.sources.tables import table_path

__all__ = ["held_out", "labelled_sample", "read_corpus_table", "staged"]

# One labelled row in FOLDS is held out; nothing is ever learned from it.
FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables (documents, labels, embeddings)."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id) -> F.Column:
    """True for the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents that are not held out.

    The rows with the smallest hash of their id are taken, so the sample is
    the same in every run and independent of the tables' order.  Its ids are
    broadcast: ``rows`` bounds their number.
    """
    learn = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        learn.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
