"""Hand-worked cases for the traps in the feature and metric definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftkit.operators import features as feat
from liftkit.operators import profiling, ranking
from liftkit.sources.schemas import CLIENTS, PURCHASES


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def small_inputs(spark):
    clients = spark.createDataFrame(
        [
            ("a", ts("2018-01-01 00:00:00"), ts("2018-01-02 12:00:00"), 30, "M"),
            ("b", ts("2018-06-15 00:00:00"), None, 45, "F"),
            ("c", ts("2018-01-01 00:00:00"), None, None, None),
        ],
        CLIENTS,
    )
    def line(c, t, when, store, product, qty, total, spent):
        return (c, t, ts(when), 0.0, 0.0, spent, 0.0, total, store, product, qty, 0.0, None)

    purchases = spark.createDataFrame(
        [
            line("a", "t1", "2019-01-10 10:00:00", "s1", "p1", 2.0, 100.0, 0.0),
            line("a", "t1", "2019-01-10 10:00:00", "s1", "p2", 1.0, 100.0, 0.0),
            line("a", "t2", "2019-02-18 00:00:00", "s2", "p1", 5.0, 20.0, -5.0),
            line("b", "t3", "2019-02-17 23:59:59", "s1", "p3", 0.0, 0.2, 0.0),
            # made up for the test: a line of a client id that has no record
            line("A", "t9", "2019-03-01 00:00:00", "s1", "p1", 1.0, 5.0, 0.0),
        ],
        PURCHASES,
    )
    return clients, purchases


def by_client(df):
    return {r["client_id"]: r.asDict() for r in df.collect()}


def test_base_features(small_inputs):
    clients, _ = small_inputs
    rows = by_client(feat.client_profile(clients))
    assert (rows["a"]["gender_M"], rows["a"]["gender_F"], rows["a"]["gender_U"]) == (1, 0, 0)
    assert (rows["c"]["gender_M"], rows["c"]["gender_F"], rows["c"]["gender_U"]) == (0, 0, 0)
    assert rows["c"]["age"] == 0
    assert rows["a"]["first_issue_time"] == 1514764800.0
    assert rows["b"]["first_issue_time"] == 1529020800.0
    assert rows["a"]["issue_redeem_delay"] == 129600.0
    assert rows["b"]["issue_redeem_delay"] == 0.0
    parts = by_client(feat.client_date_parts(clients))
    assert parts["a"]["first_redeem_day"] == 2
    assert parts["b"]["first_redeem_day"] is None


def test_purchase_features(small_inputs):
    clients, purchases = small_inputs
    rows = by_client(feat.client_feature_table(clients, purchases))
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a["count_all_purschases"], b["count_all_purschases"], c["count_all_purschases"]) == (3, 1, None)
    assert (a["count_all_stores"], b["count_all_stores"]) == (2, 1)
    assert (a["lovely_prod_count"], b["lovely_prod_count"], c["lovely_prod_count"]) == (2, 1, None)
    def stats(r, name):
        return tuple(r[x] for x in feat.family_columns(name))

    assert stats(a, "purch_sum") == (4, 4, 2, 4)
    assert stats(b, "purch_sum") == (-1, -1, -1, 0)
    assert stats(c, "purch_sum") == (None, None, None, None)
    assert stats(a, "product_quant") == (1, 1, 1, 0)
    assert stats(b, "product_quant") == (0, 0, 0, 0)
    assert stats(a, "reg_spent") == (-2, 0, -5, 3)
    assert a["last_count_all_purschases"] == 1 and b["last_count_all_purschases"] is None
    assert tuple(a[x] for x in feat.family_columns("purch_sum", "last_")) == (2, 2, 2, 0)
    assert tuple(b[x] for x in feat.family_columns("purch_sum", "last_")) == (None, None, None, None)
    assert "A" not in rows


UPLIFT_ROWS = [
    ("1", 0.9, 1, 1),
    ("2", 0.8, 1, 1),
    ("3", 0.7, 1, 0),
    ("4", 0.6, 0, 0),
    ("5", 0.5, 0, 1),
    ("6", 0.4, 1, 0),
    ("7", 0.3, 0, 1),
    ("8", 0.2, 0, 0),
]


def test_uplift_at_k_is_taken_per_arm(spark):
    scored = spark.createDataFrame(UPLIFT_ROWS, "client_id string, score double, treatment_flg bigint, target bigint")
    result = {r["rate"]: r["uplift"] for r in ranking.uplift_at_rates(scored, [0.2, 0.3, 0.5, 1.0]).collect()}
    assert result[0.2] is None
    assert result[0.3] == pytest.approx(1.0)
    assert result[0.5] == pytest.approx(0.5)
    assert result[1.0] == pytest.approx(0.0)


def test_rank_is_exact_across_partitions(spark):
    rows = [(f"k{i:04d}", float(i % 7), i % 2, i % 3 % 2) for i in range(400)]
    scored = spark.createDataFrame(rows, "client_id string, score double, treatment_flg bigint, target bigint")
    one = ranking.rank_arms(scored.coalesce(1)).select("client_id", "arm_rank").collect()
    many = ranking.rank_arms(scored.repartition(13)).select("client_id", "arm_rank").collect()
    assert sorted(one) == sorted(many)
    ranks = sorted(r["arm_rank"] for r in ranking.rank_arms(scored).where("treatment_flg = 1").collect())
    assert ranks == list(range(1, 201))


def test_split_ignores_partitioning_and_zone(spark):
    rows = [(f"{i:010x}", i % 2, 0) for i in range(500)]
    labelled = spark.createDataFrame(rows, "client_id string, treatment_flg bigint, target bigint")
    first = sorted(ranking.holdout_split(labelled.coalesce(1)).select("client_id", "part").collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        second = sorted(ranking.holdout_split(labelled.repartition(7)).select("client_id", "part").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert first == second
    assert sum(1 for r in first if r["part"] == "valid") == 150


@pytest.mark.parametrize(
    "values,dtype,expected",
    [
        ([-127, 126], "bigint", "byte"),
        ([0, 127], "bigint", "short"),
        ([0, 32767], "bigint", "int"),
        ([0, 2147483647], "bigint", "long"),
        ([0.1, 1e6], "double", "float"),
        ([0.0, 1e39], "double", "double"),
        ([None, None], "double", "double"),
    ],
)
def test_narrowing_uses_strict_bounds(spark, values, dtype, expected):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    plan = profiling.narrowing_plan(df, "t").collect()[0]
    assert plan["narrow_type"] == expected


def test_log_of_statistic_not_statistic_of_logs(spark):
    clients = spark.createDataFrame([("z", ts("2018-01-01 00:00:00"), None, 20, "U")], CLIENTS)
    rows = [("z", f"t{i}", ts("2019-01-01 00:00:00"), 0.0, 0.0, 0.0, 0.0, v, "s", "p", 1.0, 0.0, None) for i, v in enumerate([1.0, 10.0, 100.0])]
    purchases = spark.createDataFrame(rows, PURCHASES)
    row = feat.client_feature_table(clients, purchases, columns=feat.family_columns("purch_sum")).collect()[0]
    # mean 37 -> ln 3.61 -> 3; max 100 -> 4; min 1 -> 0; std 54.74 -> ln 4.003 -> 4
    assert (row["purch_sum"], row["purch_sum_max"], row["purch_sum_min"], row["purch_sum_std"]) == (3, 4, 0, 4)


def test_no_python_udf_and_fixed_shuffles(spark, sf0001):
    from liftkit.sources import tables

    clients, purchases = tables.clients(spark, sf0001), tables.purchases(spark, sf0001)

    def exchanges(cols):
        plan = feat.client_feature_table(clients, purchases, columns=cols)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        return plan.count("Exchange hashpartitioning")

    one = exchanges(feat.family_columns("purch_sum") + feat.family_columns("reg_rec"))
    seven = exchanges([c for f in feat.FAMILIES if f.kind == "mean" for c in feat.family_columns(f.name)])
    assert one == seven


def test_recent_filter_reaches_the_scan(spark, sf0001):
    from liftkit.plans import feature_jobs as fj

    plan = fj.recent_purchase_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_datetime), GreaterThanOrEqual(transaction_datetime" in plan
