"""Documents with nulls, repeats, odd characters and columns whose names clash with the operators' own."""

from __future__ import annotations

import pytest

SCHEMA = """doc_id bigint, text string, source string, lang string, n_chars bigint, label int, secrets string, row string,
copies string, kinds string, id string, score string, quality_score string, words string, token_ids string, size string"""


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "s", "en", len(r[1] or ""), *[None] * 11) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "\n\t", "a", "É ñ 日本語 😀", "word " * 60_000, "x" * 200_000, "\x00\x1c\x85 end", "same text here", "same text here"]
