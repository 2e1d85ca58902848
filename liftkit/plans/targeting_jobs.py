"""Choosing the clients to contact with an already fitted model pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.operators.ranking import rank_within
from liftkit.plans.model_jobs import ModelData, batch_pair
from liftkit.sources import tables


def most_persuadable(scored: DataFrame, rate: float = 0.3) -> DataFrame:
    """(position, client_id, uplift) of the floor(n * rate) clients with the highest uplift, ties by client_id."""
    order = [F.col("uplift").desc_nulls_last(), F.col("client_id").asc()]
    ranked = rank_within(scored.select("client_id", "uplift"), order, rank_col="position", size_col="size")
    return ranked.where(F.col("position") <= F.floor(F.col("size").cast("double") * rate)).select("position", "client_id", "uplift")


def contact_target_list(spark: SparkSession, data_dir: str, rate: float = 0.3) -> DataFrame:
    """The 30% of unlabelled clients whom a contact should persuade most, best first.

    Scores come from the saved pair that learned from all labelled clients; it is
    fitted only if the register holds none for these inputs.
    """
    labelled = tables.uplift_train(spark, data_dir).select("client_id")
    candidates = tables.clients(spark, data_dir).select("client_id").join(labelled, "client_id", "left_anti")
    data = ModelData(spark, data_dir)
    return most_persuadable(batch_pair(spark, data_dir, data, "labelled").transform(data.of(candidates)), rate)
