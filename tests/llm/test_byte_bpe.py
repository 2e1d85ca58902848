"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from liftkit.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents, rank_file


@pytest.fixture(scope="module")
def coders():
    own = ByteBpe(rank_file())
    return own, tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ids, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.one_of(st.sampled_from("abthe  \n\t'sré1!\x85 "), st.characters(exclude_categories=["Cs"])), max_size=200)))
def test_ids_equal_those_of_tiktoken(coders, texts):
    own, plain = coders
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == plain.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_long_pieces_and_a_full_memory(coders, monkeypatch):
    own, plain = coders
    monkeypatch.setattr("liftkit.llm.byte_bpe.REMEMBERED", 50)
    texts = ["ab" * 20_000, "x" * 65, "x" * 64, "word", " ".join(f"n{i}" for i in range(500)), "word"]
    assert [ids.tolist() for ids in own.encode(texts)] == [plain.encode_ordinary(t) for t in texts]


def test_documents(make_documents, odd_texts, coders):
    got = encode_documents(make_documents(list(enumerate(odd_texts)))).orderBy("doc_id").collect()
    assert [r.token_ids for r in got] == [coders[1].encode_ordinary(t or "") for t in odd_texts]
    assert [r.n_tokens for r in got] == [len(r.token_ids) for r in got]
    decoded = encode_documents(make_documents(list(enumerate(odd_texts))), decode=True).select("text", "decoded").collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in decoded)
    assert coders[0].decode(np.array([], dtype=np.int32)) == b""
    assert encode_documents(make_documents([])).count() == 0
