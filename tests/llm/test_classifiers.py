"""Quality and toxicity classifiers on texts made up for the test, scored on texts they have not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from liftkit.llm.quality import fit_rules, keep_good_documents, score_quality, tree_rules
from liftkit.llm.toxicity import fit_label_model, fit_toxicity, score_toxicity

WORDS = [a + b for a in "ba co du fe gi ho ju ka lo mi".split() for b in "nar lot sim tek rup".split()]


def prose(rng, n=80):
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rated(make_documents, spark):
    rng = random.Random(12)
    junk = [lambda: "BUY!!! NOW$$$ " * 40, lambda: (rng.choice(WORDS) + " ") * 90, lambda: " | ".join(prose(rng, 30).split())]
    rows = [(i, prose(rng, rng.randrange(5, 200)) if i % 4 else rng.choice(junk)()) for i in range(800)]
    labels = spark.createDataFrame([(i, int(bool(i % 4)), 0) for i, _ in rows], "doc_id bigint, quality int, toxic int")
    return make_documents(rows), labels


def test_junk_goes_and_prose_stays(rated, make_documents, odd_texts):
    documents, labels = rated
    kept = keep_good_documents(documents, labels.where("doc_id < 500"), sample_rows=400)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.where("doc_id >= 500").collect()}
    wrong = [i for i in range(500, 800) if (i in ids) != bool(i % 4)]
    assert len(wrong) <= 6
    ensemble = fit_rules(documents.join(labels, "doc_id").select("text", labels["quality"].alias("label")))
    assert ensemble.rules and all(r.weight for r in ensemble.rules)
    scores = [r.quality_score for r in score_quality(make_documents(list(enumerate(odd_texts))), ensemble).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    assert keep_good_documents(make_documents([]), labels).count() == 0
    assert keep_good_documents(documents, labels.where("doc_id < 0")).count() == 800


def test_tree_paths_become_rules():
    tree = "x\n  If (feature 0 <= 2.5)\n   If (feature 1 > 1.0)\n    Predict: 0.0\n   Else (feature 1 <= 1.0)\n    If (feature 0 <= 1.5)\n"
    assert tree_rules(tree, ["a", "b"]) == {
        (("a", "<=", 2.5),),
        (("a", "<=", 2.5), ("b", ">", 1.0)),
        (("a", "<=", 2.5), ("b", "<=", 1.0)),
        (("a", "<=", 1.5), ("b", "<=", 1.0)),
    }


def test_insults_are_learned_and_found(make_documents, odd_texts, spark):
    rng = random.Random(5)
    insults = ["zorgface", "zorgling", "zorgish", "blarg"]
    rows = [(prose(rng) + (" " + rng.choice(insults) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    weights, intercept = fit_toxicity(spark.createDataFrame(rows + rows[:5] * 40, "text string, label int"))
    assert {"zorg*", "blarg"} <= weights.keys()
    fresh = [(i, prose(rng) + (" zorgmost" if i % 2 else "")) for i in range(40)] + [(100 + i, t) for i, t in enumerate(odd_texts)]
    scores = {r.doc_id: r.score for r in score_toxicity(make_documents(fresh), weights, intercept).collect()}
    assert all((s >= 0.5) == (i < 40 and i % 2 == 1) for i, s in scores.items())
    assert fit_toxicity(spark.createDataFrame([], "text string, label int"))[0] == {}


def test_inflected_insults_of_a_small_language_are_found(make_documents, spark):
    """The second language and all insults are made up for the test; its clean texts also have words that begin like the insult."""
    rng = random.Random(8)
    endings = [a + b for a in "aeiou" for b in "xvqz"]

    def text(i, small):
        if not small:
            return prose(rng) + (" " + " ".join(rng.sample(["blarg", "snork", "grub", "plonk", "twerb", "drivel"], 4)) if i % 5 == 0 else "")
        words = [rng.choice("qv") + rng.choice(endings) + rng.choice(endings) for _ in range(60)]
        return " ".join(words + ["vromp" + e for e in rng.sample(endings, 3 if i % 5 == 0 else int(i % 5 == 1))])

    rows = [(text(i, small), int(i % 5 == 0)) for small, n in ((False, 600), (True, 100)) for i in range(n)]
    weights, intercept = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    fresh = make_documents([(i, text(i, True)) for i in range(50)])
    found = {r.doc_id for r in score_toxicity(fresh, weights, intercept).where("score >= 0.5").collect()}
    assert found == set(range(0, 50, 5))


def test_label_model_recovers_how_voters_behave():
    rng = np.random.default_rng(2)
    toxic = rng.random(4000) < 0.2
    chance = np.where(toxic[:, None], [0.8, 0.6, 0.5, 0.4], [0.02, 0.01, 0.05, 0.01])
    votes = (rng.random((4000, 4)) < chance).astype(float)
    model = fit_label_model(np.hstack([votes, votes[:, :1]]), 0.3)
    assert abs(model.toxic - 0.2) < 0.03
    assert np.allclose(model.speaks[1][:4], [0.8, 0.6, 0.5, 0.4], atol=0.07)
    assert model.say[0] == model.say[4] < 0.6 < model.say[1]
