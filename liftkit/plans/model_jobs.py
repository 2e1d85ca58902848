"""Boosted-tree uplift jobs: model input, validation, scoring, persistence, sweeps.

The feature table is written once per job and read back before any model is
fitted, which cuts the lineage of the feature build: tree training runs many
small jobs over the same rows and must not recompute the purchase grains.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.functions.expressions import DEFAULT_CUTOFF, run_stamp_now
from liftkit.operators import features as feat
from liftkit.operators import importances as imp
from liftkit.operators import ranking
from liftkit.operators.learners import (
    TwoModelUplift,
    TwoModelUpliftModel,
    as_vector,
    boosted_trees,
    default_boosted_trees,
    filled_array,
    staged_probabilities,
)
from liftkit.operators.model_register import ModelRegister
from liftkit.plans.feature_jobs import write_selected_features
from liftkit.session import checkpoint_root, fresh_work_dir, staged
from liftkit.sources import tables
from liftkit.sources.csv_io import read_scores, write_csv

SWEEP_TREES = tuple(range(100, 1001, 100))

# ---------------------------------------------------------------------------
# Model input


def missing_client_records(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = ("uplift_train", "uplift_test")) -> DataFrame:
    """(client_id, source) for labelled or test ids without a client record."""
    clients = tables.clients(spark, data_dir).select("client_id")
    found = None
    for source in sources:
        ids = tables.read_table(spark, data_dir, source).select("client_id").distinct()
        absent = ids.join(clients, "client_id", "left_anti").withColumn("source", F.lit(source))
        found = absent if found is None else found.unionByName(absent)
    return found


def require_client_records(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> None:
    """Fail clearly when a labelled or test client has no client record."""
    missing = missing_client_records(spark, data_dir, sources).take(5)
    if missing:
        shown = ", ".join(f"{r['client_id']!r} ({r['source']})" for r in missing)
        raise ValueError(f"client ids without a client record: {shown}")


def written_features(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = feat.SELECTED_FEATURES,
    path: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the feature table, write it and return the written copy."""
    clients, purchases = tables.clients(spark, data_dir), tables.purchases(spark, data_dir)
    table = feat.client_feature_table(clients, purchases, cutoff, columns)
    return write_selected_features(table, path or fresh_work_dir(spark, "features"))


def matrix(keys: DataFrame, features: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Keys joined with their features; ``features`` holds the filled array."""
    return keys.join(features, "client_id", "left").select(
        *keys.columns, filled_array(columns).alias("features")
    )


def with_vector(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows whose feature array is a vector; its column metadata names each slot."""
    slots = {"attrs": {"numeric": [{"idx": i, "name": name} for i, name in enumerate(columns)]}, "num_attrs": len(columns)}
    return rows.withColumn("features", as_vector("features")).withMetadata("features", {"ml_attr": slots})


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled feature array, treatment flag and target of every labelled client."""
    require_client_records(spark, data_dir, ("uplift_train",))
    features = written_features(spark, data_dir)
    return matrix(tables.uplift_train(spark, data_dir), features, feat.SELECTED_FEATURES)


class ModelData:
    """Labelled and test rows with feature vectors.

    The labelled rows are joined with their features once and written: every fit
    and score reads them several times.  Spark ML persists its own training
    instances.  Jobs that fit many models call ``cache`` and later ``release``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, columns: tuple[str, ...] = feat.SELECTED_FEATURES, features: DataFrame | None = None):
        require_client_records(spark, data_dir, ("uplift_train",))
        self.spark = spark
        self.source_dir = data_dir
        self.columns = tuple(columns)
        self.features = features if features is not None else written_features(spark, data_dir, self.columns)
        split = ranking.holdout_split(tables.uplift_train(spark, data_dir))
        self.labelled = with_vector(staged(matrix(split, self.features, self.columns), "labelled-rows"), self.columns)

    @cached_property
    def test(self) -> DataFrame:
        """Test clients, read and checked only by jobs that score them."""
        require_client_records(self.spark, self.source_dir, ("uplift_test",))
        return self.of(tables.uplift_test(self.spark, self.source_dir))

    def of(self, clients: DataFrame) -> DataFrame:
        """The given clients with their feature vectors."""
        return with_vector(matrix(clients, self.features, self.columns), self.columns)

    def cache(self) -> "ModelData":
        self.labelled = self.labelled.persist()
        return self

    @property
    def learn(self) -> DataFrame:
        return self.labelled.where(F.col("part") == "learn")

    @property
    def valid(self) -> DataFrame:
        return self.labelled.where(F.col("part") == "valid")

    def release(self) -> None:
        self.labelled.unpersist()


def input_state(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("loyalty_clients", "purchases", "uplift_train")) -> list:
    """Identifies the contents of input tables by their files' names, sizes and times; no file is opened."""
    state = []
    for name in names:
        files = spark.read.format("binaryFile").load(tables.table_path(data_dir, name)).drop("content")
        state.append(list(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()))
    return state


def batch_pair(spark: SparkSession, data_dir: str, data: ModelData, rows: str, classifier: Estimator | None = None) -> TwoModelUpliftModel:
    """The pair learned from ``rows`` ('learn' or 'labelled'), saved and fitted once per input and settings.

    ``classifier`` is the batch setting's boosted trees by default.
    """
    learned_from = {"inputs": input_state(spark, data_dir), "rows": rows, "features": data.columns}
    return ModelRegister(spark).pair(classifier or boosted_trees(), learned_from, lambda: data.learn if rows == "learn" else data.labelled)


def holdout_score(model: TwoModelUpliftModel, valid: DataFrame, rate: float = 0.3) -> DataFrame:
    """Uplift at ``rate`` of the model's ranking of the hold-out rows."""
    scored = model.transform(valid)
    return ranking.uplift_at_k(scored, rate, score_col="uplift")


# ---------------------------------------------------------------------------
# Validation and scoring


def uplift_holdout_validation(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Fit both arm models on the learn part and score the ranking on the hold-out."""
    data = ModelData(spark, data_dir)
    if classifier is None:
        model = batch_pair(spark, data_dir, data, "learn")
    else:
        model = TwoModelUplift(classifier).fit(data.learn)
    counts = data.labelled.groupBy().agg(
        F.count_if(F.col("part") == "learn").alias("learn_rows"),
        F.count_if(F.col("part") == "valid").alias("valid_rows"),
    ).first()
    score = holdout_score(model, data.valid).first()["uplift"]
    return spark.createDataFrame(
        [(counts["learn_rows"], counts["valid_rows"], score)],
        "learn_rows bigint, valid_rows bigint, uplift_at_30 double",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out client uplift from arm models fitted on the learn part."""
    data = ModelData(spark, data_dir)
    model = batch_pair(spark, data_dir, data, "learn")
    return model.transform(data.valid).select("client_id", "treatment_flg", "target", "uplift")


def two_model_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arm probabilities and their difference for every test client."""
    data = ModelData(spark, data_dir)
    model = batch_pair(spark, data_dir, data, "labelled")
    return model.transform(data.test).select("client_id", "p_treated", "p_control", "uplift")


def model_pair_persistence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted pair, reload it, and score test clients with both pairs."""
    data = ModelData(spark, data_dir)
    model = batch_pair(spark, data_dir, data, "labelled")
    path = out_dir or fresh_work_dir(spark, "model-pair")
    model.save(path)
    reloaded = TwoModelUpliftModel.load(spark, path)
    both = model.transform(data.test, "_pt_fit", "_pc_fit", "uplift_fitted")
    both = reloaded.transform(both, "_pt_load", "_pc_load", "uplift_reloaded")
    return both.select("client_id", "uplift_fitted", "uplift_reloaded")


def write_scores(scores: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``client_id,uplift`` as CSV and return it as written."""
    write_csv(scores.select("client_id", "uplift"), path, overwrite)
    return read_scores(scores.sparkSession, path)


def write_submission(
    spark: SparkSession,
    scores: DataFrame,
    model: TwoModelUpliftModel,
    out_dir: str,
    name: str = "submission",
    now: dt.datetime | None = None,
    overwrite: bool = False,
) -> tuple[str, DataFrame]:
    """Write ``client_id,uplift`` as CSV and the model pair beside it.

    Output names carry the run hour (``yyyy-MM-dd-HH``); an existing output of
    the same hour is never replaced unless ``overwrite`` is set.
    """
    stamp = run_stamp_now(now)
    path = f"{out_dir.rstrip('/')}/{name}{stamp}.csv"
    written = write_scores(scores, path, overwrite)
    model.save(f"{out_dir.rstrip('/')}/models_{stamp}", overwrite=overwrite)
    return path, written


def uplift_test_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None, data: ModelData | None = None, classifier=None, overwrite: bool = False) -> DataFrame:
    """Refit both arm models on all labelled clients, score and write the submission.

    An existing submission of the same hour is replaced only with ``overwrite``.
    """
    data = data or ModelData(spark, data_dir)
    if classifier is None:
        model = batch_pair(spark, data_dir, data, "labelled")
    else:
        model = TwoModelUplift(classifier).fit(data.labelled)
    scores = model.transform(data.test)
    _, written = write_submission(spark, scores, model, out_dir or fresh_work_dir(spark, "submission"), overwrite=overwrite)
    return written


# ---------------------------------------------------------------------------
# Parameter sweep


def tree_count_sweep(spark: SparkSession, data: ModelData, values: list[int], rate: float = 0.3, tree_params: dict | None = None) -> list[tuple]:
    """Hold-out uplift for several tree counts from one fit per arm.

    Each arm is fitted once with the largest count; the model with k trees is
    the first k trees of that fit (boosting seeds tree m with seed + m), so
    every trial starts from the same base settings and differs only in the
    number of trees.
    """
    checkpoint_root(spark)
    params = dict(tree_params or {})
    params["maxIter"] = max(values)
    pair = TwoModelUplift(boosted_trees(**params)).fit(data.learn)
    keep = ("client_id", "treatment_flg", "target")
    treated = staged_probabilities(pair.treated, data.valid, list(values), keep=keep)
    control = staged_probabilities(pair.control, data.valid, list(values), keep=keep).select(
        "client_id", *[F.col(f"p_{k}").alias(f"c_{k}") for k in values]
    )
    both = treated.join(control, "client_id")
    scored = both.select(*keep, *[(F.col(f"p_{k}") - F.col(f"c_{k}")).alias(f"score_{k}") for k in values])
    uplift = ranking.uplift_at_k_by_score(scored, {k: f"score_{k}" for k in values}, rate)
    return [("n_estimators", k, uplift[k]) for k in values]


def n_estimators_sweep(spark: SparkSession, data_dir: str, values: tuple[int, ...] = SWEEP_TREES) -> DataFrame:
    """Hold-out uplift for 100 to 1000 trees, each trial from the base settings."""
    data = ModelData(spark, data_dir).cache()
    try:
        rows = tree_count_sweep(spark, data, list(values))
    finally:
        data.release()
    return spark.createDataFrame(rows, "param string, value bigint, uplift_at_30 double")


# ---------------------------------------------------------------------------
# Importances and feature selection


def _arm_splits(spark: SparkSession, model: TwoModelUpliftModel, columns: tuple[str, ...], path: str) -> DataFrame:
    model.save(path)
    parts = []
    for arm in ("treated", "control"):
        counts = imp.split_counts(spark, f"{path}/{arm}", columns)
        parts.append(counts.withColumn("arm", F.lit(arm)))
    return parts[0].unionByName(parts[1])


def learn_part_pair(spark: SparkSession, data_dir: str) -> tuple[ModelData, TwoModelUpliftModel]:
    data = ModelData(spark, data_dir)
    return data, batch_pair(spark, data_dir, data, "learn")


def split_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree splits per feature in the treated and the control model."""
    data, model = learn_part_pair(spark, data_dir)
    splits = _arm_splits(spark, model, data.columns, fresh_work_dir(spark, "importance-models"))
    return splits.select("arm", "feature", "splits")


def gain_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gain importances of the treated and the control model."""
    data, model = learn_part_pair(spark, data_dir)
    treated = imp.gain_importances(spark, model.treated, data.columns).withColumn("arm", F.lit("treated"))
    control = imp.gain_importances(spark, model.control, data.columns).withColumn("arm", F.lit("control"))
    return treated.unionByName(control).select("arm", "feature", "importance")


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by split count within each arm."""
    data, model = learn_part_pair(spark, data_dir)
    splits = _arm_splits(spark, model, data.columns, fresh_work_dir(spark, "importance-models"))
    return imp.rank_by_splits(splits).select("arm", "feature", "splits", F.col("rank").cast(T.IntegerType()).alias("rank"))


def importance_extremes(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The 15 most and 15 least used features of each arm's model."""
    data, model = learn_part_pair(spark, data_dir)
    splits = _arm_splits(spark, model, data.columns, fresh_work_dir(spark, "importance-models"))
    return imp.extremes(imp.rank_by_splits(splits), n)


def nonzero_feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features split on by at least one of the two arm models."""
    data, model = learn_part_pair(spark, data_dir)
    splits = _arm_splits(spark, model, data.columns, fresh_work_dir(spark, "importance-models"))
    return splits.where(F.col("splits") > 0).select("feature").distinct()


def feature_selection_refit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit default models on all 99 features, keep those either model uses, rerun.

    Returns one row per feature with both arms' split counts and whether it is
    kept.  The hold-out score and the submission are then produced again on
    the kept features (in feature-table order), and the refitted pair saved.
    """
    out_dir = out_dir or fresh_work_dir(spark, "feature-selection")
    data = ModelData(spark, data_dir, feat.ALL_FEATURES).cache()
    model = TwoModelUplift(default_boosted_trees()).fit(data.learn)
    splits = _arm_splits(spark, model, data.columns, f"{out_dir}/all-feature-models")
    wide = splits.groupBy("feature_index", "feature").agg(
        F.max(F.when(F.col("arm") == "treated", F.col("splits"))).alias("splits_treated"),
        F.max(F.when(F.col("arm") == "control", F.col("splits"))).alias("splits_control"),
    )
    table = wide.withColumn("kept", (F.col("splits_treated") > 0) | (F.col("splits_control") > 0))
    table = spark.createDataFrame(table.orderBy("feature_index").collect(), table.schema)
    kept = tuple(r["feature"] for r in table.where("kept").orderBy("feature_index").select("feature").collect())
    data.release()
    if kept:
        reduced = ModelData(spark, data_dir, kept, features=data.features.select("client_id", *kept)).cache()
        refit = TwoModelUplift(default_boosted_trees()).fit(reduced.learn)
        score = holdout_score(refit, reduced.valid).first()["uplift"]
        spark.createDataFrame([(len(kept), score)], "kept_features int, uplift_at_30 double").write.mode(
            "errorifexists"
        ).json(f"{out_dir}/holdout-score")
        uplift_test_submission(spark, data_dir, out_dir=out_dir, data=reduced, classifier=default_boosted_trees())
        reduced.release()
    return table.select("feature", "splits_treated", "splits_control", "kept")
