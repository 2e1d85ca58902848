"""Declared schemas of the five inputs.

Jobs read with these schemas instead of inferring types, so a file whose
columns drift fails loudly (or is quarantined by the validated load) rather
than silently changing the features.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("first_issue_date", T.TimestampNTZType()),
        T.StructField("first_redeem_date", T.TimestampNTZType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("regular_points_received", T.DoubleType()),
        T.StructField("express_points_received", T.DoubleType()),
        T.StructField("regular_points_spent", T.DoubleType()),
        T.StructField("express_points_spent", T.DoubleType()),
        T.StructField("purchase_sum", T.DoubleType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_quantity", T.DoubleType()),
        T.StructField("trn_sum_from_iss", T.DoubleType()),
        T.StructField("trn_sum_from_red", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("level_1", T.StringType()),
        T.StructField("level_2", T.StringType()),
        T.StructField("level_3", T.StringType()),
        T.StructField("level_4", T.StringType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("brand_id", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("netto", T.DoubleType()),
        T.StructField("is_own_trademark", T.LongType()),
        T.StructField("is_alcohol", T.LongType()),
    ]
)

UPLIFT_TRAIN = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("treatment_flg", T.LongType()),
        T.StructField("target", T.LongType()),
    ]
)

UPLIFT_TEST = T.StructType([T.StructField("client_id", T.StringType())])

# Table name -> declared schema, in the order the batch job loads them.
SCHEMAS = {
    "loyalty_clients": CLIENTS,
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "uplift_train": UPLIFT_TRAIN,
    "uplift_test": UPLIFT_TEST,
}

# Tables keyed by their first column: the key must be present and unique.
KEYED_TABLES = ("loyalty_clients", "products", "uplift_train", "uplift_test")
