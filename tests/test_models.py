"""Properties of the two-model learners, persistence and the submission."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from liftkit.operators.learners import TwoModelUplift, TwoModelUpliftModel, boosted_trees, in_fixed_layout, layout_parts
from liftkit.plans import model_jobs as mj


@pytest.fixture(scope="module")
def data(spark, sf001):
    model_data = mj.ModelData(spark, sf001)
    yield model_data
    model_data.release()


@pytest.fixture(scope="module")
def pair(data):
    return TwoModelUplift(boosted_trees(maxIter=30)).fit(data.labelled)


def test_scores_are_bounded_and_one_per_test_client(pair, data):
    scored = pair.transform(data.test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("client_id").alias("ids"),
        F.min("uplift").alias("lo"),
        F.max("uplift").alias("hi"),
        F.max(F.abs(F.col("uplift") - (F.col("p_treated") - F.col("p_control")))).alias("err"),
    ).first()
    assert stats["n"] == stats["ids"] == data.test.count()
    assert -1.0 <= stats["lo"] <= stats["hi"] <= 1.0
    assert stats["err"] <= 1e-12


def test_planted_effect_is_found(pair, data):
    scored = pair.transform(data.labelled.select("client_id", "features"))
    from liftkit.sources import tables

    ages = tables.clients(data.labelled.sparkSession, data.source_dir).select("client_id", "age")
    middle = F.col("age").between(30, 58)
    means = scored.join(ages, "client_id").groupBy(middle.alias("middle")).agg(F.avg("uplift").alias("u"))
    by_group = {r["middle"]: r["u"] for r in means.collect()}
    assert by_group[True] > by_group[False]


def test_saved_pair_reloads_identically(spark, pair, data, scratch):
    path = f"{scratch}/pair"
    pair.save(path)
    reloaded = TwoModelUpliftModel.load(spark, path)
    both = pair.transform(data.test, "a1", "a0", "u_fit")
    both = reloaded.transform(both, "b1", "b0", "u_load")
    assert both.where(F.col("u_fit") != F.col("u_load")).count() == 0
    with pytest.raises(Exception):
        pair.save(path)


def test_large_fits_get_few_partitions(spark):
    rows = spark.range(400_000)
    assert in_fixed_layout(rows).rdd.getNumPartitions() == 8
    assert [layout_parts(n) for n in (0, 20_000, 20_001, 2_000_000, 10_000_000)] == [1, 1, 2, 8, 40]


def test_fits_read_their_rows_from_a_checkpoint(data):
    """Each task of a fit then carries no more of the plan than a scan of the laid out rows."""
    laid_out = in_fixed_layout(data.learn)
    plan = laid_out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("LogicalRDD") and "Relation" not in plan
    assert laid_out.schema["features"].metadata == data.learn.schema["features"].metadata
    assert sorted(laid_out.select("client_id").collect()) == sorted(data.learn.select("client_id").collect())


def test_empty_arm_fails_clearly(data):
    with pytest.raises(ValueError, match="treated arm"):
        TwoModelUplift(boosted_trees(maxIter=2)).fit(data.labelled.where("treatment_flg = 0"))


def test_submission_round_trip_and_no_overwrite(spark, pair, data, scratch):
    now = dt.datetime(2019, 3, 18, 14, 5)
    scores = pair.transform(data.test)
    path, written = mj.write_submission(spark, scores, pair, scratch, now=now)
    assert path.endswith("submission2019-03-18-14.csv")
    assert written.columns == ["client_id", "uplift"]
    expected = scores.select("client_id", "uplift")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    header = spark.read.text(path).where(F.col("value").startswith("client_id")).count()
    assert header >= 1
    with pytest.raises(Exception):
        mj.write_submission(spark, scores, pair, scratch, now=now)


def test_missing_client_record_fails(spark, scratch, sf001):
    from liftkit.sources import tables

    # made up for the test: a labelled id that has no client record
    for name in ("loyalty_clients", "purchases", "uplift_test"):
        tables.read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    train = tables.uplift_train(spark, sf001)
    train.unionByName(spark.createDataFrame([("0000000000", 1, 1)], train.schema)).write.parquet(f"{scratch}/uplift_train.parquet")
    with pytest.raises(ValueError, match="without a client record"):
        mj.model_input_matrix(spark, scratch)


def test_staged_prefixes_equal_shorter_fits(spark, data):
    from liftkit.operators.learners import staged_probabilities
    from pyspark.ml.functions import vector_to_array

    rows = data.learn.where("treatment_flg = 1").select("features", F.col("target").cast("double").alias("label"))
    long_fit = boosted_trees(maxIter=12).fit(rows)
    short_fit = boosted_trees(maxIter=5).fit(rows)
    staged = staged_probabilities(long_fit, data.valid, [5, 12])
    direct_short = short_fit.transform(data.valid).select("client_id", vector_to_array("probability")[1].alias("s"))
    direct_long = long_fit.transform(data.valid).select("client_id", vector_to_array("probability")[1].alias("l"))
    joined = staged.join(direct_short, "client_id").join(direct_long, "client_id")
    worst = joined.agg(F.max(F.abs(F.col("p_5") - F.col("s"))), F.max(F.abs(F.col("p_12") - F.col("l")))).first()
    assert joined.count() == data.valid.count()
    assert worst[0] <= 1e-12 and worst[1] <= 1e-12


def test_scores_ranked_together_equal_single_rankings(spark, data):
    from liftkit.operators import ranking

    scored = data.valid.select("client_id", "treatment_flg", "target", F.crc32("client_id").alias("a"), F.hash("client_id").alias("b"))
    together = ranking.uplift_at_k_by_score(scored, {1: "a", 2: "b"})
    for k, column in ((1, "a"), (2, "b")):
        assert together[k] == pytest.approx(ranking.uplift_at_k(scored, score_col=column).first()["uplift"], abs=1e-12)


def test_rewritten_inputs_are_noticed(spark, sf0001, scratch):
    from liftkit.sources import tables

    for name in ("loyalty_clients", "purchases", "uplift_train"):
        tables.read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    before = mj.input_state(spark, scratch)
    assert mj.input_state(spark, scratch) == before
    tables.uplift_train(spark, sf0001).limit(50).write.mode("overwrite").parquet(f"{scratch}/uplift_train.parquet")
    assert mj.input_state(spark, scratch) != before
    # Hold-out jobs need no test clients: there is no such table here.
    assert mj.ModelData(spark, scratch).valid.count() > 0
