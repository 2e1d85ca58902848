"""Secrets against Python's regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from liftkit.llm.secret_scan import BASE_RULES, RULES, find_secrets, joined, redact_documents, trigram_query

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text: str | None) -> str:
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_trigram_queries_hold_for_every_match():
    assert trigram_query("[0-9a-f]{24,}") == [] and trigram_query("ab|xyz") == []
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [{"aki", "kia"}]
    assert {"tok", "oke", "ken"} in trigram_query(BASE_RULES[0].pattern)
    for text in ("Password: hunter22", "api_key='abcdef1'", "APIKEY=abcdef1", '"secret" = "x/yz+12"'):
        grams = {text.lower()[i : i + 3] for i in range(len(text))}
        assert any(query <= grams for query in trigram_query(BASE_RULES[0].pattern))


def test_spans_match_plain_search(make_documents, odd_texts):
    rng = random.Random(3)
    parts = ["token", "Secret", "PASSWORD", "api_key", "apikey", "passwd", "=", ":", " ", "'", '"', "abc", "abcdef12", "AKIA", "QWERTY0123456789ZZ", "0a1b2c3d4e5f60718293a4b5", "😀", "é", "\n", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)] + odd_texts
    texts += ["secret=token:abcdefgh", "token: abc " * 3000, "token=abcdefg " * 300]
    documents = make_documents([(i if i % 7 else None, t) for i, t in enumerate(texts)] + [(1, "token=zzzzzzz"), (1, "plain")])
    found = find_secrets(documents, BASE_RULES)
    assert found.columns == [c for c in documents.columns if c != "secrets"] + ["secrets"]
    rows = found.select("text", joined(F.col("secrets")).alias("spans")).collect()
    assert len(rows) == documents.count()
    assert [(r.text, r.spans) for r in rows if r.spans != plain_spans(r.text)] == []


def test_issuer_keys_are_masked_and_other_text_stays(make_documents):
    key = "ghp_" + "a1B2" * 9
    rows = [(1, f"é use {key}, ok"), (2, "password = 'correct.horse' and token"), (3, None), (4, "api_key=0123456789abcdef0123456789 end"), (None, "-----BEGIN RSA PRIVATE KEY-----")]
    documents = make_documents(rows)
    got = redact_documents(documents)
    assert got.columns == documents.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in got.collect()}
    assert texts == {
        1: ("é use <SECRET>, ok", 18),
        2: ("<SECRET>' and token", 19),
        3: (None, 0),
        4: ("<SECRET> end", 12),
        None: ("<SECRET>", 8),
    }
    assert redact_documents(make_documents([])).count() == 0 and len(RULES) > len(BASE_RULES)
