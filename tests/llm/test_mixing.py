"""The mix against a plain simulation of the same queues, and its promises on skewed sources."""

from __future__ import annotations

import random

import pytest

from liftkit.llm.mixing import mix_documents, mix_sources, source_targets


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        left, weights = total - sum(target.values()), sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / weights >= 3 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / weights for s in open_}
        target |= {s: 3.0 * sizes[s] for s in above}
        open_ -= above
    return target


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(6)
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(["a", "b", "tiny", "É", None, "empty"]), rng.randrange(1, 60)) for i in range(3000)]
    rows = [(i, s, 0 if s == "empty" else 1 if s == "tiny" else n) for i, s, n in rows] + [(9000, "a", None), (9001, "a", 5), (9001, "a", 5), (None, "b", 7)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, source string, size int")


def test_targets_are_shared_by_weight_below_their_cap(sizes):
    rows, table = sizes
    totals = {}
    for _, source, size in rows:
        totals[source] = totals.get(source, 0) + (size or 0)
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(totals))
    assert got["tiny"] == 3 * totals["tiny"]


def test_every_source_meets_its_target(sizes):
    rows, table = sizes
    got = mix_sources(table).collect()
    assert len(got) == len(rows) and sorted(mix_sources(table).collect(), key=str) == sorted(got, key=str)
    taken, target = {}, {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)
    assert sum(taken.values()) <= sum(n or 0 for _, _, n in rows)


def test_documents_are_repeated_as_often_as_they_are_taken(make_documents):
    documents = make_documents([(i, "two words", "a" if i < 40 else None) for i in range(50)] + [(99, "", "a"), (98, None, "a")])
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    mixed = mix_sources(documents.selectExpr("xxhash64(doc_id, source, text) doc_id", "source", "if(text > '', 2, 0) size")).collect()
    named = {r.content: r.doc_id for r in documents.selectExpr("doc_id", "xxhash64(doc_id, source, text) content").collect()}
    assert counts == {named[r.doc_id]: r.copies for r in mixed if r.copies}
    assert max(counts.values()) == 3 and not {98, 99} & counts.keys()


def test_null_and_repeated_ids_meet_every_target(make_documents):
    rng = random.Random(8)
    rows = [(None, f"null {i} of {s} " + "x " * rng.randrange(9), s) for i in range(40) for s in ("a", "b")]
    rows += [(5, "the same row", "b")] * 300 + [(i % 30, f"word {i}", rng.choice(["a", "b", "c", None])) for i in range(400)]
    rows += [(i, "one two three", "tiny") for i in range(3)]
    size, taken, own = {}, {}, {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(text.split())
    for r in mix_documents(make_documents(rows)).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
        own[r.doc_id, r.text, r.source] = own.get((r.doc_id, r.text, r.source), 0) + 1
    target = plain_targets(size)
    assert all(abs(taken[s] - target[s]) <= 12 for s in size) and sum(taken.values()) <= sum(size.values())
    assert all(n <= 3 * rows.count(row) for row, n in own.items())


def test_empty_table(make_documents, spark):
    assert mix_documents(make_documents([])).count() == 0
    assert mix_documents(make_documents([(1, None), (2, "")])).count() == 0
