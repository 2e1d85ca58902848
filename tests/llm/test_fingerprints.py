"""Fingerprints of equal, edited and unlike texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from liftkit.llm.fingerprints import fingerprint, fingerprint_column, likeness


@pytest.fixture(scope="module")
def near(spark):
    def compare(a, b):
        pair = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint_column("a").alias("a"), fingerprint_column("b").alias("b"))
        return pair.select(likeness(F.col("a"), F.col("b"))).first()[0]

    return compare


def test_likeness_follows_the_edits(near):
    rng = random.Random(1)
    words = [f"{rng.randrange(10**6):x}" for _ in range(4000)]
    text, other = " ".join(words[:2000]), " ".join(words[2000:])
    assert near(text, text) == 1
    assert near(text, "new " + text) > 0.9
    assert 0.3 < near(text, text[: len(text) // 2] + other[: len(text) // 2]) < 0.8
    assert near(text, other) < 0.2
    assert near(text, text + other[: len(other) // 4]) > 0.6
    assert near(text, text[:50]) == 0


def test_odd_texts(make_documents, odd_texts):
    rows = make_documents(list(enumerate(odd_texts))).select("doc_id", fingerprint_column("text").alias("f")).orderBy("doc_id").collect()
    assert [r.f for r in rows] == [fingerprint(t) for t in odd_texts]
    assert rows[0].f == rows[1].f == "4::" and rows[9].f == rows[10].f
    assert fingerprint("é" * 300) != fingerprint("e" * 300)
