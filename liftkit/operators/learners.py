"""Two-model uplift learners.

An uplift model here is a pair of classifiers: one learns the response of
contacted (treated) clients, the other that of controls.  A client's uplift is
``P(response | treated model) - P(response | control model)``.

``TwoModelUplift`` takes any Spark ML estimator that gives probabilities and fits
a fresh copy on each arm.  ``SegmentRates`` is an exact baseline among them: its
"model" is the mean response per segment, so its scores can be checked against
plain SQL.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.session import checkpoint_root, fresh_work_dir, staged

TREATED, CONTROL = 1, 0
ARMS = (("treated", TREATED), ("control", CONTROL))

# Learners get their rows in partitions of about this size, up to LAYOUT_PARTS of
# them; only beyond LARGE_LAYOUT_ROWS in each do they get more.
LAYOUT_ROWS = 20_000
LAYOUT_PARTS = 8
LARGE_LAYOUT_ROWS = 250_000

# Boosted-tree settings of the batch model: 200 trees of depth 4, learning rate
# 0.03, at least 3 rows per leaf, row and feature fractions 0.8, 416 bins,
# logistic loss, seed 42.
BATCH_TREE_PARAMS = {
    "maxIter": 200,
    "maxDepth": 4,
    "stepSize": 0.03,
    "minInstancesPerNode": 3,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "maxBins": 416,
    "lossType": "logistic",
    "seed": 42,
}


def boosted_trees(features_col: str = "features", label_col: str = "label", **overrides) -> GBTClassifier:
    """Gradient-boosted trees with the batch settings, optionally overridden."""
    params = dict(BATCH_TREE_PARAMS)
    params.update(overrides)
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, **params)


def default_boosted_trees(features_col: str = "features", label_col: str = "label") -> GBTClassifier:
    """Gradient-boosted trees with Spark's default settings (seed fixed)."""
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, seed=42)


def filled_array(columns: list[str] | tuple[str, ...]) -> Column:
    """The feature columns as an array of doubles, NULL read as 0."""
    return F.array(*[F.coalesce(F.col(c).cast(T.DoubleType()), F.lit(0.0)) for c in columns])


def as_vector(array_col: str | Column) -> Column:
    return array_to_vector(array_col)


def layout_parts(rows: int) -> int:
    """How many partitions a learner gets for this many rows.

    A boosted-tree fit runs thousands of small jobs.  Each of their tasks reports
    to the driver and sends statistics of every bin, however few rows it holds, so
    a fit of many small partitions spends its time and memory on those.
    """
    return max(1, min(-(-rows // LAYOUT_ROWS), LAYOUT_PARTS), -(-rows // LARGE_LAYOUT_ROWS))


def in_fixed_layout(rows: DataFrame) -> DataFrame:
    """The same rows in partitions and an order that follow from their content alone.

    Tree learners draw samples per partition, so without this a fitted model
    would depend on how its input happened to be split.

    The rows are checkpointed in this layout.  A fit starts thousands of tasks, and
    each would otherwise carry the whole plan behind its rows and report all of that
    plan's metrics to the driver; each pass over the rows would also shuffle and
    sort them again.
    """
    checkpoint_root(rows.sparkSession)
    content = F.xxhash64(*rows.columns)
    return rows.repartition(layout_parts(rows.count()), content).sortWithinPartitions(content).checkpoint()


class TwoModelUplift:
    """Fit one copy of ``classifier`` per treatment arm.

    Any Spark ML estimator will do, a pipeline too, whose model adds the column
    ``probability``.  It finds the response in ``label`` beside all columns of the
    labelled rows, of which ``features`` is the usual input.
    """

    def __init__(self, classifier: Estimator, treatment_col: str = "treatment_flg", label_col: str = "target"):
        self.classifier = classifier
        self.treatment_col = treatment_col
        self.label_col = label_col

    def arm_rows(self, df: DataFrame, flag: int) -> DataFrame:
        own = df.where(F.col(self.treatment_col) == flag)
        return own.withColumn("label", F.col(self.label_col).cast(T.DoubleType())).drop(self.treatment_col, self.label_col)

    def fit(self, df: DataFrame) -> "TwoModelUpliftModel":
        """Fit both arms; the two fits run as concurrent Spark jobs."""
        rows = {name: self.arm_rows(df, flag) for name, flag in ARMS}
        for name, own in rows.items():
            if own.isEmpty():
                raise ValueError(f"the {name} arm has no labelled client to learn from")

        with ThreadPoolExecutor(max_workers=len(ARMS)) as pool:
            treated, control = pool.map(lambda own: self.classifier.copy().fit(in_fixed_layout(own)), rows.values())
        return TwoModelUpliftModel(treated, control)


def response_probability(model: Model, df: DataFrame, out_col: str) -> DataFrame:
    """Add the model's probability of a response, and none of its other columns."""
    return model.transform(df).select(*df.columns, vector_to_array("probability")[1].alias(out_col))


class TwoModelUpliftModel:
    """A fitted pair; ``transform`` adds each arm's probability and the uplift."""

    def __init__(self, treated: Model, control: Model):
        self.treated = treated
        self.control = control

    def transform(self, df: DataFrame, p_treated: str = "p_treated", p_control: str = "p_control", uplift: str = "uplift") -> DataFrame:
        """Two chained transforms of the same rows."""
        out = response_probability(self.control, response_probability(self.treated, df, p_treated), p_control)
        return out.withColumn(uplift, F.col(p_treated) - F.col(p_control))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save both arms separately under ``path``; refuse to replace unless asked."""
        spark = SparkSession.active()
        for name, model in (("treated", self.treated), ("control", self.control)):
            writer = model.write()
            if overwrite:
                writer = writer.overwrite()
            writer.save(f"{path}/{name}")
        meta = {"class": f"{type(self.treated).__module__}.{type(self.treated).__name__}"}
        spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode(
            "overwrite" if overwrite else "errorifexists"
        ).text(f"{path}/pair")

    @classmethod
    def load(cls, spark, path: str) -> "TwoModelUpliftModel":
        meta = json.loads(spark.read.text(f"{path}/pair").first()["value"])
        module, _, name = meta["class"].rpartition(".")
        model_cls = getattr(__import__(module, fromlist=[name]), name)
        return cls(model_cls.load(f"{path}/treated"), model_cls.load(f"{path}/control"))


# ---------------------------------------------------------------------------
# Staged scores of boosted trees


def leaf_values(spark: SparkSession, saved_model_path: str) -> list[list[float]]:
    """Every tree's predictions by leaf, in the order of the model's leaf column.

    The result has the size of the model, whatever the data.
    """
    nodes = spark.read.parquet(f"{saved_model_path}/data").where("nodeData.leftChild < 0")
    leaves = F.array_sort(F.collect_list(F.struct("nodeData.id", "nodeData.prediction")))
    trees = nodes.groupBy("treeID").agg(leaves.alias("leaves")).orderBy("treeID").collect()
    return [[leaf["prediction"] for leaf in tree["leaves"]] for tree in trees]


def staged_probabilities(
    model,
    df: DataFrame,
    stages: list[int],
    features_col: str = "features",
    keep: tuple[str, ...] = ("client_id",),
) -> DataFrame:
    """P(target = 1) from the first k trees of a logistic boosted-tree model, for each k.

    Adds ``p_<k>`` for every k in ``stages``.  Boosting fits tree m with seed
    ``seed + m`` on the residuals of trees 1..m-1, so the first k trees of a
    model are the model a k-tree fit would give; scoring prefixes therefore
    replaces one fit per tree count.  One pass finds the leaf that each row
    reaches in every tree.  The margin of k trees is the sum of their leaves'
    weighted predictions and the probability its logistic link
    1 / (1 + exp(-2 * margin)).
    """
    if max(stages) > len(model.trees):
        raise ValueError(f"model has {len(model.trees)} trees, {max(stages)} requested")
    spark = df.sparkSession
    path = fresh_work_dir(spark, "staged-model")
    model.write().save(path)
    weighted = [[w * v for v in tree] for w, tree in zip(model.treeWeights, leaf_values(spark, path))]
    values = F.from_json(F.lit(json.dumps(weighted)), "array<array<double>>")
    finder = model.copy()
    finder.setFeaturesCol(features_col)
    finder.setLeafCol("_leaves")
    reached = finder.transform(df.select(*keep, features_col)).select(*keep, features_col, vector_to_array("_leaves").alias("_leaves"))
    steps = F.zip_with("_leaves", values, lambda leaf, tree: F.get(tree, leaf.cast("int")))
    out = reached.select(*keep, features_col, steps.alias("_steps"))
    columns, margin, done = [], F.lit(0.0), 0
    for k in sorted(set(stages)):
        out = out.withColumn(f"_m_{k}", F.aggregate(F.slice("_steps", done + 1, k - done), margin, lambda total, step: total + step))
        margin, done = F.col(f"_m_{k}"), k
        columns.append((1 / (1 + F.exp(-2.0 * margin))).alias(f"p_{k}"))
    return out.select(*keep, features_col, *columns)


# ---------------------------------------------------------------------------
# Exact baseline: mean response per segment


class SegmentRates(Estimator):
    """Predicts the mean response of a row's segment.

    ``segment_col`` may hold NULL, which forms a segment of its own.  A segment
    without a row to learn from gets a NULL probability.
    """

    def __init__(self, segment_col: str = "segment"):
        super().__init__()
        self.segment_col = segment_col

    def _fit(self, dataset: DataFrame) -> "SegmentRatesModel":
        return SegmentRatesModel(dataset.groupBy(self.segment_col).agg(F.avg("label").alias("rate")), self.segment_col)


class SegmentRatesModel(Model):
    def __init__(self, rates: DataFrame, segment_col: str):
        super().__init__()
        self.segment_col = segment_col
        # Segments are few as a rule and one can hold a large share of all clients.
        # Written first, the rates are broadcast when their real size allows, and a
        # large segment stays spread over tasks.
        self.rates = staged(rates.select(F.col(segment_col).alias("_segment"), F.col("rate").alias("_rate")), "segment-rates")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = dataset.join(self.rates, dataset[self.segment_col].eqNullSafe(self.rates["_segment"]), "left")
        probability = F.when(F.col("_rate").isNotNull(), array_to_vector(F.array(1 - F.col("_rate"), F.col("_rate"))))
        return joined.withColumn("probability", probability).drop("_segment", "_rate")
