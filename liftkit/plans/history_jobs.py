"""A history of the selected client features, one snapshot at a time.

A snapshot knows only what had happened before it, so models and reports built
on it never look ahead.  Snapshots are built apart from each other.  Building
one again adds a new version beside the old one, and readers take the latest
complete version of each.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.functions.expressions import ntz_literal
from liftkit.operators import features as feat
from liftkit.session import fresh_work_dir, matching_paths
from liftkit.sources import tables

SNAPSHOTS = (dt.date(2018, 12, 1), dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1))


def month_before(day: dt.date) -> dt.date:
    """The same day of the month before, or that month's last day."""
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def features_as_of(clients: DataFrame, purchases: DataFrame, day: dt.date) -> DataFrame:
    """The selected features of all clients with a card before ``day``, from what happened before it.

    The recent window is the month before ``day``.  Age and gender have no
    history and are taken as they stand.
    """
    now = ntz_literal(f"{day} 00:00:00")
    redeemed = F.when(F.col("first_redeem_date") < now, F.col("first_redeem_date"))
    known = clients.where(F.col("first_issue_date") < now).withColumn("first_redeem_date", redeemed)
    lines = purchases.where(F.col("transaction_datetime") < now)
    return feat.client_feature_table(known, lines, f"{month_before(day)} 00:00:00", feat.SELECTED_FEATURES)


def lines_by_client(purchases: DataFrame, before: dt.date) -> DataFrame:
    """The purchase lines before a day, with each client's lines in one partition, kept on disk.

    All features are grouped by client first, so no snapshot built on these lines
    shuffles them again.  Lines without a client belong to no snapshot.  Whoever
    asks for the lines unpersists them.
    """
    known = purchases.where(F.col("client_id").isNotNull() & (F.col("transaction_datetime") < ntz_literal(f"{before} 00:00:00")))
    lines = known.repartition("client_id").persist(StorageLevel.DISK_ONLY)
    lines.count()  # only once they are stored do later plans know how the lines are dealt
    return lines


def build_snapshot(spark: SparkSession, data_dir: str, history: str, day: dt.date, lines: DataFrame | None = None) -> None:
    """Add a snapshot to the history table, or a new version of it.

    ``lines`` are the purchases, if they are at hand; they must reach up to ``day``.
    """
    purchases = tables.purchases(spark, data_dir) if lines is None else lines
    features = features_as_of(tables.clients(spark, data_dir), purchases, day)
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    features.write.parquet(f"{history.rstrip('/')}/snapshot={day}/version={version}")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The latest complete version of every snapshot."""
    latest = {}
    for marker in sorted(matching_paths(spark, f"{history.rstrip('/')}/snapshot=*/version=*/_SUCCESS")):
        path = marker.removesuffix("/_SUCCESS")
        latest[path.rpartition("/")[0]] = path
    if not latest:
        raise FileNotFoundError(f"no snapshot in {history}")
    rows = spark.read.option("basePath", history).parquet(*latest.values())
    return rows.select(F.col("snapshot").cast(T.DateType()).alias("snapshot"), "client_id", *feat.SELECTED_FEATURES)


def client_feature_history(
    spark: SparkSession, data_dir: str, history: str | None = None, snapshots: tuple[dt.date, ...] = SNAPSHOTS
) -> DataFrame:
    """Build the given snapshots into ``history`` (default: a fresh work folder) and return the whole table.

    The purchase lines are dealt to their clients once for all snapshots.
    """
    history = history or fresh_work_dir(spark, "feature-history")
    if snapshots:
        lines = lines_by_client(tables.purchases(spark, data_dir), max(snapshots))
        try:
            for day in snapshots:
                build_snapshot(spark, data_dir, history, day, lines)
        finally:
            lines.unpersist()
    return read_history(spark, history)
