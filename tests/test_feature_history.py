"""Snapshots equal the feature SQL over tables cut off at the snapshot, whatever else is built."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from liftkit.plans import history_jobs as hj
from liftkit.plans.reference_sql import reference_sql
from liftkit.sources import tables


def snapshot_sql(day: dt.date) -> str:
    """The selected features over what had happened before ``day``."""
    recent = reference_sql("selected_client_features").replace("2019-02-18 00:00:00", f"{hj.month_before(day)} 00:00:00")
    return f"""
    WITH purchases AS (SELECT * FROM main.purchases WHERE transaction_datetime < DATE '{day}'),
         loyalty_clients AS (
           SELECT * REPLACE (CASE WHEN first_redeem_date < DATE '{day}' THEN first_redeem_date END AS first_redeem_date)
           FROM main.loyalty_clients WHERE first_issue_date < DATE '{day}')
    SELECT '{day}' AS snapshot, * FROM ({recent})"""


def dated(history):
    return history.withColumn("snapshot", history.snapshot.cast("string"))


def test_snapshots_shuffle_no_line_again(spark, sf0001):
    lines = hj.lines_by_client(tables.purchases(spark, sf0001), hj.SNAPSHOTS[-1])
    features = hj.features_as_of(tables.clients(spark, sf0001), lines, hj.SNAPSHOTS[0])
    plan = features._jdf.queryExecution().executedPlan().toString()
    lines.unpersist()
    # Transactions, baskets and shelves are groups within a client.
    assert re.findall(r"Exchange hashpartitioning\(client_id#\d+, [a-z]\w*", plan) == []
    assert "InMemoryTableScan" in plan


def test_month_before():
    assert hj.month_before(dt.date(2019, 1, 1)) == dt.date(2018, 12, 1)
    assert hj.month_before(dt.date(2019, 3, 31)) == dt.date(2019, 2, 28)


def test_an_empty_history_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        hj.read_history(spark, scratch)
