"""Comparison and targeting jobs: equal base scores, reused fits, and their own promises."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftkit.operators import learners
from liftkit.plans import model_jobs as mj
from liftkit.plans import targeting_jobs
from liftkit.sources import tables

FEW = {"maxIter": 4}


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    """Batch settings with few trees; the jobs under test differ in everything else."""
    patch = pytest.MonkeyPatch()
    patch.setattr(learners, "BATCH_TREE_PARAMS", learners.BATCH_TREE_PARAMS | FEW)
    yield
    patch.undo()


@pytest.fixture(scope="module")
def validation(spark, sf0001):
    return mj.uplift_holdout_validation(spark, sf0001).first()


def fits(monkeypatch):
    """Counts fits of model pairs from here on."""
    done, fit = [], learners.TwoModelUplift.fit
    monkeypatch.setattr(learners.TwoModelUplift, "fit", lambda self, df: done.append(1) or fit(self, df))
    return done


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    data = mj.ModelData(spark, sf0001)
    rows = spark.createDataFrame(data.learn.collect(), data.learn.schema)
    scores = []
    for parts in (1, 3, 8):
        pair = learners.TwoModelUplift(learners.boosted_trees(maxIter=6)).fit(rows.repartition(parts, F.rand(parts)))
        scores.append({r.client_id: r.uplift for r in pair.transform(data.valid).collect()})
    assert scores[0] == scores[1] == scores[2] and len(set(scores[0].values())) > 5


def test_contact_list_is_the_top_of_all_candidates_and_fits_once(spark, sf0001, monkeypatch):
    first = targeting_jobs.contact_target_list(spark, sf0001).collect()
    done = fits(monkeypatch)
    assert targeting_jobs.contact_target_list(spark, sf0001).collect() == first and not done
    labelled = {r.client_id for r in tables.uplift_train(spark, sf0001).collect()}
    candidates = {r.client_id for r in tables.clients(spark, sf0001).collect()} - labelled
    data = mj.ModelData(spark, sf0001)
    pair = mj.batch_pair(spark, sf0001, data, "labelled")
    scored = {r.client_id: r.uplift for r in pair.transform(data.of(tables.clients(spark, sf0001).select("client_id"))).collect()}
    order = sorted(candidates, key=lambda c: (-scored[c], c))[: int(len(candidates) * 0.3)]
    assert [(r.position, r.client_id, r.uplift) for r in sorted(first)] == [(i + 1, c, scored[c]) for i, c in enumerate(order)]
