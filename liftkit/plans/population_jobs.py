"""Jobs that compare groups of clients before and after a model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.functions.expressions import DEFAULT_CUTOFF, ntz_literal
from liftkit.operators import features as feat
from liftkit.operators import ranking
from liftkit.operators.catalogue import category_features
from liftkit.operators.profiling import stacked
from liftkit.operators.quantiles import exact_quantiles
from liftkit.plans.model_jobs import holdout_predictions, require_client_records
from liftkit.session import staged
from liftkit.sources import tables

DRIFT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def product_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's shares of purchase lines by top category, own brand and alcohol."""
    return category_features(tables.clients(spark, data_dir), tables.purchases(spark, data_dir), tables.products(spark, data_dir))


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.client_feature_table(tables.clients(spark, data_dir), tables.purchases(spark, data_dir), columns=feat.SELECTED_FEATURES)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, mean and quantiles of every model feature for learn, hold-out and test clients.

    A test population that differs from the labelled one shows here before the
    model scores it.  Missing values are not filled.
    """
    require_client_records(spark, data_dir, ("uplift_train", "uplift_test"))
    parts = ranking.holdout_split(tables.uplift_train(spark, data_dir)).select("client_id", "part")
    parts = parts.unionByName(tables.uplift_test(spark, data_dir).select("client_id", F.lit("test").alias("part")))
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in feat.SELECTED_FEATURES])
    long = parts.join(selected_features(spark, data_dir), "client_id").select("part", F.inline(values))
    counted = staged(long.groupBy("part", "feature", "value").agg(F.count(F.lit(1)).alias("weight")), "feature-values")

    known = F.when(F.col("value").isNotNull(), F.col("weight"))
    stats = counted.groupBy("part", "feature").agg(
        F.sum("weight").alias("clients"),
        (1 - F.coalesce(F.sum(known), F.lit(0)) / F.sum("weight")).alias("null_share"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum(known)).alias("mean"),
    )
    quantiles = exact_quantiles(counted.where("value is not null"), ["part", "feature"], tuple(DRIFT_QUANTILES.values()))
    every = spark.createDataFrame([(p, f) for p in ("learn", "valid", "test") for f in feat.SELECTED_FEATURES], "part string, feature string")
    return every.join(stats, ["part", "feature"], "left").join(quantiles, ["part", "feature"], "left").select(
        "part", "feature", F.coalesce("clients", F.lit(0)).cast("long").alias("clients"), "null_share", "mean",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(DRIFT_QUANTILES)],
    )


def treatment_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model feature's mean in both arms and their difference in standard deviations.

    Arms that differ before the contact would make its effect look larger or
    smaller than it is.  Missing values count as 0, as the models read them.
    """
    require_client_records(spark, data_dir, ("uplift_train",))
    labelled = tables.uplift_train(spark, data_dir).select("client_id", "treatment_flg").join(selected_features(spark, data_dir), "client_id")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feat.SELECTED_FEATURES]
    arms = labelled.groupBy("treatment_flg").agg(F.array(*[F.struct(F.avg(x).alias("mean"), F.var_samp(x).alias("variance")) for x in filled]).alias("stats"))
    # One row, also without any labelled client.
    both = arms.agg(*[
        F.max(F.when(F.col("treatment_flg") == flag, F.col("stats"))).alias(arm)
        for arm, flag in (("treated", ranking.TREATED), ("control", ranking.CONTROL))
    ])
    features = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col("treated")[i].alias("t"), F.col("control")[i].alias("c"))
        for i, name in enumerate(feat.SELECTED_FEATURES)
    ])
    spread = F.sqrt((F.col("t.variance") + F.col("c.variance")) / 2)
    return both.select(F.inline(features)).select(
        "feature",
        F.col("t.mean").alias("treated_mean"),
        F.col("c.mean").alias("control_mean"),
        F.when(spread > 0, (F.col("t.mean") - F.col("c.mean")) / spread).alias("standardised_difference"),
    )


def uplift_by_band(predictions: DataFrame, clients: DataFrame, purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Mean predicted and observed uplift per ten-year age band and recent activity.

    ``predictions`` has client_id, treatment_flg, target and uplift.  Activity
    counts purchase lines from ``cutoff`` on: 'none', 'low' (1 to 5) or 'high'.
    """
    recent = purchases.where(F.col("transaction_datetime") >= ntz_literal(cutoff)).groupBy("client_id").agg(F.count(F.lit(1)).alias("lines"))
    known = predictions.join(clients.select("client_id", "age"), "client_id", "left").join(recent, "client_id", "left")
    treated, control = F.col("treatment_flg") == ranking.TREATED, F.col("treatment_flg") == ranking.CONTROL
    return known.groupBy(
        (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band"),
        F.when(F.col("lines").isNull(), "none").when(F.col("lines") <= 5, "low").otherwise("high").alias("activity_band"),
    ).agg(
        F.count_if(treated).alias("treated_clients"),
        F.count_if(control).alias("control_clients"),
        F.avg("uplift").alias("predicted_uplift"),
        (F.avg(F.when(treated, F.col("target"))) - F.avg(F.when(control, F.col("target")))).alias("observed_uplift"),
    )


def predicted_uplift_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model ranks age and activity bands of hold-out clients as their responses do."""
    return uplift_by_band(holdout_predictions(spark, data_dir), tables.clients(spark, data_dir), tables.purchases(spark, data_dir))
