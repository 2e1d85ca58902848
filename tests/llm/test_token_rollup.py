"""Totals after inserts, deletes, revisions, repeated and broken-off batches."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftkit.llm import token_rollup
from liftkit.llm.byte_bpe import coder, rank_file
from liftkit.llm.token_rollup import SUMS, commit_batch, corpus_token_totals, revised, signed, token_sums, totals
from liftkit.session import fresh_work_dir


@pytest.fixture(scope="module")
def ranks():
    return {"v1": rank_file()}


def direct(texts, name="byte_bpe_50k.tiktoken"):
    return sum(map(len, coder(rank_file(name=name)).encode(texts)))


def test_totals_follow_signed_changes(spark, make_documents, ranks):
    def commit(changes, batch):
        commit_batch(changes, folder, batch, ranks)

    def now():
        return {r.source: (r.documents, r.tokens) for r in totals(spark, folder).collect()}

    folder = fresh_work_dir(spark, "totals-test")
    old, new = "the first wording, kept for a while", "another wording"
    first = make_documents([(1, "one text", "a"), (2, old, "a"), (3, "lost and found", None), (4, None, "b")])
    commit(signed(first, 1), "first")
    assert now() == {"a": (2, direct(["one text", old])), None: (1, direct(["lost and found"])), "b": (1, 0)}
    commit(signed(first, 1), "first")
    assert now()["a"] == (2, direct(["one text", old]))
    commit(revised(make_documents([(2, old, "a")]), make_documents([(2, new, "c")])), "second")
    commit(signed(make_documents([(3, "lost and found", None)]), -1), "third")
    assert now() == {"a": (1, direct(["one text"])), "b": (1, 0), "c": (1, direct([new]))}
    # An attempt that died before its commit record.
    spark.createDataFrame([("a", "en", "v1", 9, 9, "fourth", "dead")], SUMS).write.mode("append").parquet(f"{folder}/sums")
    commit(signed(make_documents([]), 1), "empty")
    assert now()["a"] == (1, direct(["one text"]))


def test_counts_handed_over_in_parts_add_up(monkeypatch):
    texts = ["b a b", "a c", None, "b"]
    batch = pa.RecordBatch.from_pydict({"source": ["s"] * 4, "lang": ["en"] * 4, "text": texts, "sign": [1, 1, 1, -1]})

    def places():
        found = Counter()
        for part in token_rollup._count_pieces([batch], 3):
            for row in part.to_pylist():
                found["documents"] += row["documents"]
                for piece, n in zip(row["pieces"], row["places"], strict=True):
                    found[piece] += n
        return found

    whole = places()
    assert whole == {"documents": 2, "b": 0, " a": 1, " b": 1, "a": 1, " c": 1}
    monkeypatch.setattr(token_rollup, "MOST_CHUNKS", 1)
    assert places() == whole


def test_sums_equal_a_direct_count(make_documents, odd_texts, ranks):
    documents = make_documents([(i, text, "ab"[i % 2]) for i, text in enumerate(odd_texts)])
    got = {(r.source, r.version): (r.documents, r.tokens) for r in token_sums(signed(documents, 1), ranks | {"v2": rank_file()}).collect()}
    want = {source: (len(odd_texts[i::2]), direct(odd_texts[i::2])) for i, source in enumerate("ab")}
    assert got == {(source, version): want[source] for source in "ab" for version in ("v1", "v2")}


def test_corpus_totals_equal_a_direct_count(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    got = {r.version: (r.documents, r.tokens) for r in corpus_token_totals(spark, sf0001).groupBy("version").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).collect()}
    assert got == {version: (len(texts), direct(texts, version)) for version in token_rollup.VERSIONS}
