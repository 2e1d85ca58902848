"""Data checks: keys without records, transactions that disagree, table shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.operators.joins import join_staged

# Columns that should be constant within a transaction, and their output names.
TRANSACTION_CONSTANTS = (
    ("client_id", "client_ids"),
    ("store_id", "store_ids"),
    ("purchase_sum", "purchase_sums"),
    ("regular_points_received", "regular_received"),
    ("express_points_received", "express_received"),
    ("regular_points_spent", "regular_spent"),
    ("express_points_spent", "express_spent"),
)


def inconsistent_transactions(purchases: DataFrame) -> DataFrame:
    """Transactions whose lines disagree on a value meant to be constant.

    A first pass keeps only min and max per column (cheap, partially
    aggregated); a column disagrees exactly when two non-null values differ,
    i.e. when min != max.  Exact distinct counts are then taken only over the
    lines of the flagged transactions, which are few in practice.
    """
    bounds = purchases.groupBy("transaction_id").agg(
        *[agg for c, _ in TRANSACTION_CONSTANTS for agg in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]
    )
    differs = reduce(lambda a, b: a | b, [F.col(f"{c}__lo") != F.col(f"{c}__hi") for c, _ in TRANSACTION_CONSTANTS])
    flagged = bounds.where(differs).select("transaction_id")
    lines = join_staged(purchases, flagged, "transaction_id", "left_semi")
    return lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_distinct(c).alias(name) for c, name in TRANSACTION_CONSTANTS],
    )


def lines_of_unknown_clients(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Lines whose client_id equals no client record (exact comparison).

    Buyer ids are de-duplicated map-side and compared with the client records
    first, so no shuffle moves all lines by client (a staff card would put its
    lines in one task).  The unknown ids are few as a rule, and written before
    they pick the lines.
    """
    buyers = purchases.select("client_id").distinct()
    unknown = buyers.join(clients.select("client_id"), "client_id", "left_anti")
    return join_staged(purchases, unknown, "client_id", "left_semi")


def clients_without_purchases(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clients with no purchase line.  Buyer ids are de-duplicated map-side first."""
    buyers = purchases.select("client_id").distinct()
    return clients.join(buyers, "client_id", "left_anti").select("client_id", "first_issue_date")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row and column count of one table, read with the columns it is stored with."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("columns")
    )
