"""Notices against a word-by-word search, and misspelt notices by hand."""

from __future__ import annotations

import random
import re

from liftkit.llm.license_scan import NOTICES, NoticeFinder, find_notices, words_of

BASE = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def plain_places(text: str) -> list[tuple[int, str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return sorted((i, label) for phrase, label in BASE.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase)


def test_base_phrases_are_found_wherever_their_words_stand():
    rng = random.Random(4)
    parts = ["CC", "by", "General", "public", "LICENSE", "licenses", "all", "rights", "reserved", "é", "rightsreserved", "cc-by", "x"]
    finder = NoticeFinder()
    for _ in range(1500):
        text = "".join(rng.choice(parts) + rng.choice([" ", " ", "\n", "-", ", "]) for _ in range(rng.randrange(40)))
        hits = finder.find(words_of(text))
        assert sorted((h["first_word"], h["label"]) for h in hits if h["base"]) == plain_places(text)


def test_misspelt_notices_are_found_with_their_errors():
    finder = NoticeFinder()

    def hits(text):
        return [(h["label"], h["first_word"], h["errors"], h["found"]) for h in finder.find(words_of(text))]

    assert hits("Foo. Al rights reservd!") == [("reserved", 1, 2, "al rights reservd")]
    assert hits("the GNU General Public Licence, 3") == [("gpl", 2, 1, "general public licence")]
    assert hits("all lefts preserved, small rights are reserved for publicity") == []
    assert hits("Permission is herby granted, free of charge") == [("mit", 0, 1, "permission is herby granted free of charge")]


def test_every_error_within_the_budget_leaves_a_seed():
    rng = random.Random(8)
    finder = NoticeFinder()
    for notice in NOTICES:
        for _ in range(40):
            text = list(notice.words)
            for _ in range(notice.errors):
                text[rng.choice([i for i, c in enumerate(text) if c != " "])] = "q"
            assert notice.label in [h["label"] for h in finder.find(words_of("before " + "".join(text) + " after"))]


def test_odd_texts(make_documents, odd_texts):
    rows = find_notices(make_documents(list(enumerate(odd_texts)))).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 0, 1, 4, 60_000, 1, 1, 3, 3]
    assert not any(r.notices for r in rows)
    assert find_notices(make_documents([])).count() == 0
