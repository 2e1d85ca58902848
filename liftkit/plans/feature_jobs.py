"""Feature jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls; each reads only the columns it
needs (the declared schemas let Spark prune the Parquet scan) and returns a
DataFrame.  Jobs that persist their result also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.functions.expressions import DEFAULT_CUTOFF, clean_double, ntz_literal, safe_log
from liftkit.operators import features as feat
from liftkit.session import fresh_work_dir
from liftkit.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.clients(spark, data_dir), tables.purchases(spark, data_dir)


def _window_pair(names: list[str]) -> list[str]:
    return names + [f"last_{n}" for n in names]


def _family_job(spark: SparkSession, data_dir: str, families: tuple[str, ...]) -> DataFrame:
    clients, purchases = _inputs(spark, data_dir)
    cols = []
    for prefix in feat.WINDOW_PREFIXES:
        for name in families:
            cols += feat.family_columns(name, prefix)
    return feat.purchase_features(clients, purchases, cols)


# --- client attributes ------------------------------------------------------


def client_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender indicators, age, issue and redeem times and their gap per client."""
    return feat.client_profile(tables.clients(spark, data_dir))


def client_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and year of each client's issue and first redemption dates."""
    return feat.client_date_parts(tables.clients(spark, data_dir))


# --- purchase features --------------------------------------------------------


def client_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per client, over all history and the recent window."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.purchase_features(clients, purchases, _window_pair(["count_all_purschases"]))


def client_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores per client, over all history and the recent window."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.purchase_features(clients, purchases, _window_pair(["count_all_stores"]))


def purchase_sum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale statistics of each client's transaction totals."""
    return _family_job(spark, data_dir, ("purch_sum",))


def store_variety_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale statistics of distinct products bought per store."""
    return _family_job(spark, data_dir, ("product_uni",))


def basket_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale statistics of the total quantity per transaction."""
    return _family_job(spark, data_dir, ("product_quant",))


def points_received_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of regular and express points received per transaction."""
    return _family_job(spark, data_dir, ("reg_rec", "exp_rec"))


def points_spent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of regular and express points spent per transaction."""
    return _family_job(spark, data_dir, ("reg_spent", "exp_spent"))


def basket_variety_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale statistics of distinct products per transaction."""
    return _family_job(spark, data_dir, ("uniq_prod_by_trunc",))


def issued_redeemed_sum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale statistics of line amounts issued and paid with points."""
    return _family_job(spark, data_dir, ("trn_sum_from_iss", "trn_sum_from_red"))


def favourite_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count of each client's most often bought product, in both windows."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.purchase_features(clients, purchases, _window_pair(["lovely_prod_count"]))


def lifetime_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 all-history purchase features per client."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.purchase_features(clients, purchases, feat.window_purchase_columns(""))


def recent_purchase_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The 43 purchase features over lines from the cutoff onwards (prefix ``last_``)."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.purchase_features(clients, purchases, feat.window_purchase_columns("last_"), cutoff)


def client_feature_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """All 99 features per client, in feature-table order."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.client_feature_table(clients, purchases, cutoff)


def selected_feature_frame(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The 53 selected features per client (not written)."""
    clients, purchases = _inputs(spark, data_dir)
    return feat.client_feature_table(clients, purchases, cutoff, feat.SELECTED_FEATURES)


def write_selected_features(features: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write the selected feature table and return it read back from storage."""
    writer = features.write.mode("overwrite" if overwrite else "errorifexists")
    writer.parquet(path)
    return features.sparkSession.read.parquet(path)


def selected_client_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the 53 selected features per client, the batch model input.

    The table is written under ``out_dir`` (default: a fresh folder under the
    session's checkpoint root) and the written copy is returned, which also
    cuts the lineage of the feature build for the jobs that read it.
    """
    path = out_dir or fresh_work_dir(spark, "selected-features")
    return write_selected_features(selected_feature_frame(spark, data_dir), path)


# --- grain tables and line filters ----------------------------------------------


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (client, transaction): lines, first time, means, quantity, products."""
    return transaction_rollup(tables.purchases(spark, data_dir))


MEAN_MEASURES = (
    "purchase_sum",
    "regular_points_received",
    "express_points_received",
    "regular_points_spent",
    "express_points_spent",
    "trn_sum_from_iss",
    "trn_sum_from_red",
)


def transaction_rollup(purchases: DataFrame) -> DataFrame:
    """Per-transaction summary over all given lines (unknown clients included).

    Distinct products are counted from a (client, transaction, product) grain
    so the only distinct work is a de-duplication with map-side combining.
    """
    per_txn = purchases.groupBy(feat.CLIENT, feat.TXN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(feat.TIME).alias("first_datetime"),
        *[F.avg(clean_double(m)).alias(m) for m in MEAN_MEASURES],
        F.coalesce(F.sum(clean_double("product_quantity")), F.lit(0.0)).alias("product_quantity"),
    )
    products = (
        purchases.where(F.col(feat.PRODUCT).isNotNull())
        .groupBy(feat.CLIENT, feat.TXN, feat.PRODUCT)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(feat.CLIENT, feat.TXN)
        .agg(F.count(F.lit(1)).alias("distinct_products"))
    )
    joined = per_txn.join(products, [feat.CLIENT, feat.TXN], "left")
    return joined.select(
        feat.CLIENT,
        feat.TXN,
        "lines",
        "first_datetime",
        *MEAN_MEASURES,
        "product_quantity",
        F.coalesce(F.col("distinct_products"), F.lit(0).cast(T.LongType())).alias("distinct_products"),
    )


def client_store_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and lines for every (client, store) pair."""
    shelf = feat.shelf_groups(tables.purchases(spark, data_dir))
    stores = feat.store_groups(shelf).where(F.col(feat.STORE).isNotNull())
    return stores.select(feat.CLIENT, feat.STORE, F.col("products").alias("distinct_products"), "lines")


def client_product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines for every (client, product) pair."""
    lines = tables.purchases(spark, data_dir)
    return (
        lines.where(F.col(feat.PRODUCT).isNotNull())
        .groupBy(feat.CLIENT, feat.PRODUCT)
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def express_points_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each positive express-points value occurs on purchase lines."""
    lines = tables.purchases(spark, data_dir)
    value = clean_double("express_points_received")
    return (
        lines.select(value.alias("value"))
        .where(F.col("value") > 0)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("value").asc())
    )


def min_transaction_values(purchases: DataFrame) -> DataFrame:
    """Each client's smallest transaction total and its natural log (0 at or below 0)."""
    per_txn = purchases.groupBy(feat.CLIENT, feat.TXN).agg(F.avg(clean_double("purchase_sum")).alias("value"))
    per_client = per_txn.groupBy(feat.CLIENT).agg(F.min("value").alias("min_purchase_sum"))
    return per_client.where(F.col("min_purchase_sum").isNotNull()).select(
        feat.CLIENT,
        "min_purchase_sum",
        F.coalesce(safe_log("min_purchase_sum"), F.lit(0.0)).alias("log_min_purchase_sum"),
    )


def min_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest transaction total per purchasing client, with its log."""
    return min_transaction_values(tables.purchases(spark, data_dir))


def recent_lines(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines at or after the cutoff; the typed comparison is pushed to the scan."""
    return purchases.where(F.col(feat.TIME) >= ntz_literal(cutoff))


def recent_purchase_lines(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Purchase lines of the recent window, unchanged."""
    return recent_lines(tables.purchases(spark, data_dir), cutoff)
