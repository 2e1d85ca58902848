"""Client features that need the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_names(products: DataFrame) -> list[str]:
    """The catalogue's top categories by code point; their number does not grow with the purchases."""
    return [row["level_1"] for row in products.select("level_1").where("level_1 is not null").distinct().orderBy("level_1").collect()]


def category_features(clients: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Shares of each client's purchase lines by top category, own brand and alcohol.

    Lines count alike, whatever their quantity; those of products that the
    catalogue does not list or gives no category are left out.  A client
    without any other line has NULL shares.  ``category_shares`` follows
    ``category_names``, which its column metadata lists as ``categories``.
    """
    names = category_names(products)
    catalogue = products.where("level_1 is not null").select("product_id", "level_1", "is_own_trademark", "is_alcohol")
    # Counting per client and product first leaves a popular product one row per client.
    lines = purchases.groupBy("client_id", "product_id").agg(F.count(F.lit(1)).alias("lines")).join(catalogue, "product_id")

    def lines_with(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag) == 1, F.col("lines")).otherwise(0))

    per_category = lines.groupBy("client_id", "level_1").agg(
        F.sum("lines").alias("lines"), lines_with("is_own_trademark").alias("own"), lines_with("is_alcohol").alias("alcohol")
    )
    per_client = per_category.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("level_1", "lines"))).alias("by_category"),
        *[F.sum(c).alias(c) for c in ("lines", "own", "alcohol")],
    )
    listed = F.array(*map(F.lit, names)).cast("array<string>")
    shares = F.transform(listed, lambda name: F.coalesce(F.col("by_category")[name], F.lit(0)) / F.col("lines"))
    return clients.select("client_id").join(per_client, "client_id", "left").select(
        "client_id",
        F.when(F.col("lines").isNotNull(), shares).alias("category_shares", metadata={"categories": names}),
        (F.col("own") / F.col("lines")).alias("own_trademark_share"),
        (F.col("alcohol") / F.col("lines")).alias("alcohol_share"),
    )
