"""Quantiles, catalogue features and the comparisons of client groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from liftkit.operators.catalogue import category_features
from liftkit.operators.quantiles import exact_quantiles
from liftkit.plans import population_jobs as jobs
from tests.oracle import assert_same_rows, reference_sql


def test_category_features_on_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.product_category_features(spark, odd_dir), odd_dir, reference_sql("product_category_features"))


def test_quantiles_of_weighted_values_over_many_ranges(spark):
    random = np.random.default_rng(5)
    groups = {
        "spread": {float(v): int(w) for v, w in zip(random.permutation(3000) / 7, random.integers(1, 9, 3000))},
        "one value": {4.0: 10_000},
        "single": {-1.5: 1},
        "pair": {1.0: 1, 2.0: 1},
        "heavy": {0.0: 1_000_000, 1.0: 1, 5.0: 999_999},
    }
    rows = [(g, v, w) for g, values in groups.items() for v, w in values.items()]
    probabilities = (0.0, 0.05, 0.25, 0.5, 0.95, 1.0)
    frequencies = spark.createDataFrame(rows, "name string, value double, weight bigint")
    got = {r["name"]: r["quantiles"] for r in exact_quantiles(frequencies, ["name"], probabilities).collect()}
    assert got.keys() == groups.keys()
    for name, values in groups.items():
        want = np.quantile(np.repeat(list(values), list(values.values())), probabilities)
        assert got[name] == pytest.approx(want.tolist(), rel=1e-12), name


def test_category_shares_follow_the_listed_categories(spark):
    clients = spark.createDataFrame([("a",), ("b",), ("c",)], "client_id string")
    products = spark.createDataFrame([("p", "z", 1, 0), ("q", "m", 0, 1), ("r", "k", 0, 0)], "product_id string, level_1 string, is_own_trademark int, is_alcohol int")
    lines = [("a", "p"), ("a", "p"), ("a", "q"), ("a", "r"), ("a", "unlisted"), ("b", "unlisted"), ("stranger", "p")]
    table = category_features(clients, spark.createDataFrame(lines, "client_id string, product_id string"), products)
    assert table.schema["category_shares"].metadata["categories"] == ["k", "m", "z"]
    assert {r[0]: tuple(r)[1:] for r in table.collect()} == {"a": ([0.25, 0.25, 0.5], 0.5, 0.25), "b": (None,) * 3, "c": (None,) * 3}


def test_uplift_by_band_on_hand_built_clients(spark):
    clients = spark.createDataFrame([("a", 47), ("b", 40), ("c", -1), ("d", None)], "client_id string, age bigint")
    predictions = spark.createDataFrame(
        [("a", 1, 1, 0.5), ("b", 0, 0, 0.1), ("c", 1, 0, -0.2), ("d", 0, 1, 0.0)],
        "client_id string, treatment_flg int, target int, uplift double",
    )
    old, new = dt.datetime(2019, 2, 17, 23), dt.datetime(2019, 2, 18)
    lines = [("a", new)] * 5 + [("b", new)] + [("b", old)] * 9 + [("c", new)] * 6 + [("d", old)]
    purchases = spark.createDataFrame(lines, "client_id string, transaction_datetime timestamp_ntz")
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.uplift_by_band(predictions, clients, purchases).collect()}
    assert got == {
        (40, "low"): (1, 1, pytest.approx(0.3), 1.0),
        (-10, "high"): (1, 0, pytest.approx(-0.2), None),
        (None, "none"): (0, 1, 0.0, None),
    }
