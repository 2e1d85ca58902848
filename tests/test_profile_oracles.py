"""Profiling, data-check and grain-table jobs match the reference SQL."""

from __future__ import annotations

import pytest

from liftkit.plans import feature_jobs as fj
from liftkit.plans import profile_jobs as pj
from tests.oracle import assert_same_rows, reference_sql

PROFILE_JOBS = [
    "table_shapes",
    "transaction_consistency",
    "lines_of_unknown_clients",
    "labelled_clients_without_record",
    "clients_without_purchases",
    "input_narrowing_report",
    "narrowing_savings",
    "distribution_histograms",
    "distribution_density_curves",
    "purchases_first_lines",
]
FEATURE_GRAIN_JOBS = [
    "transaction_summary",
    "client_store_variety",
    "client_product_line_counts",
    "min_transaction_value",
    "recent_purchase_lines",
]


@pytest.mark.parametrize("name", FEATURE_GRAIN_JOBS)
def test_grain_job_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(fj, name)(spark, sf001), sf001, reference_sql(name))


def test_frequencies_keep_their_order(spark, sf001):
    assert_same_rows(fj.express_points_frequencies(spark, sf001), sf001, reference_sql("express_points_frequencies"), ordered=True)


@pytest.mark.parametrize("name", ["transaction_consistency", "distribution_histograms", "input_narrowing_report", "lines_of_unknown_clients"])
def test_profile_job_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(pj, name)(spark, odd_dir), odd_dir, reference_sql(name))


def test_first_lines_follow_file_name_then_row_order(spark, sf0001, scratch):
    import glob

    import pyarrow.parquet as pq

    from liftkit.sources import tables

    source = tables.purchases(spark, sf0001)
    source.repartition(5).write.parquet(f"{scratch}/purchases.parquet")
    stored = spark.read.schema(source.schema).parquet(f"{scratch}/purchases.parquet")
    got = pj.first_lines(stored, 2500).collect()
    files = sorted(glob.glob(f"{scratch}/purchases.parquet/*.parquet"))
    expected = []
    for path in files:
        expected += pq.read_table(path).to_pylist()
    expected = expected[:2500]
    got_rows = [tuple(r) for r in got]
    want_rows = [tuple(row[c] for c in source.columns) for row in expected]
    assert got_rows == want_rows
