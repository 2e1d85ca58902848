"""SimHash groups against a brute-force comparison of all fingerprint pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from liftkit.llm.components import connected_components
from liftkit.llm.simhash import keep_one_per_group, link_fingerprints, near_duplicate_groups, simhash, trie_self_join


def plain_fingerprint(text: str) -> int:
    """Bit by bit, as the definition reads."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], max_bits: int = 2) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "a b c a b c a b", "Été à la plage\x0bici et là", "x " * 5000])
def test_fingerprint_follows_its_definition(text):
    assert simhash(text) % 2**64 == plain_fingerprint(text)


def test_trie_join_finds_every_close_pair():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    keys = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)}
    keys = np.array(sorted(keys), dtype=np.uint64)
    for depth in (0, 8):
        found = {tuple(sorted(p)) for a, b in trie_self_join(keys, depth, 2) for p in zip(a.tolist(), b.tolist())}
        want = {
            (i, j)
            for i in range(len(keys))
            for j in range(i + 1, len(keys))
            if int(keys[i] ^ keys[j]).bit_count() <= 2 and int(keys[i] ^ keys[j]) < 1 << (64 - depth)
        }
        assert found == want and want


def test_links_have_the_components_of_all_pairs(spark):
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(50)})
    signed = {v - 2**64 if v >= 2**63 else v: v for v in values}
    edges = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = brute_groups(signed)
    assert {v: got.get(v, v) for v in signed} == want


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)] + [(3, 59)]
    edges = spark.createDataFrame([*chain, *star, *star, (5, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, *range(7, 60)]}}
    assert connected_components(edges.where("a < 0")).collect() == []


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(8):
        text = [rng.choice(words) for _ in range(300)]
        for copy in range(5):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(300)] = "edit"
            rows.append((family * 10 + copy, " ".join(changed)))
    rows += [(900, ""), (901, None), (902, " \n"), (903, "word"), (904, "WORD"), (90, rows[0][1]), (90, rows[0][1]), (None, rows[5][1]), (None, "word")]
    rows.append((905, "long " * 200_000))
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id bigint, text string, fingerprint string, n int, component_id int")


def test_groups_match_brute_force(documents):
    got = near_duplicate_groups(documents).collect()
    assert len(got) == documents.count()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got if r.doc_id is not None}
    want = brute_groups(prints)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert want[901] == 900 and want[904] == 903 and want[90] == 0
    assert sorted(r.component_id for r in got if r.doc_id is None) == [10, 903]


def test_one_document_of_each_group_stays(documents):
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in near_duplicate_groups(documents).collect()}
    assert sorted(i for i in ids if i is not None) == sorted(groups) and ids.count(None) == 0
    assert keep_one_per_group(documents.where("doc_id < 0")).count() == 0


def test_repeated_and_missing_ids_lose_no_text_and_keep_no_copy(make_documents):
    a, b, c, d = (" ".join(f"{letter}{i * i % 97}" for i in range(90)) for letter in "abcd")
    rows = [(1, a), (5, a), (5, b), (6, b), (7, c), (7, d), (7, d), (None, c), (None, "only here"), (None, "only here"), (None, "and there")]
    kept = [(r.doc_id, r.text) for r in keep_one_per_group(make_documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (5, b), (7, c), (7, d), (None, "only here"), (None, "and there")], key=str)
