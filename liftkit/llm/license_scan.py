"""Short licence notices in documents, found even when they are slightly misspelt.

A notice may occur with a few errors.  Cut into one piece more than that, at
least one piece must still occur exactly (pigeonhole principle), and exact
search is fast.  Around such a seed the regex library's bounded-error matching
checks the whole notice and reports its span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice, its label, and how many character errors it may have."""

    words: str
    label: str
    errors: int
    base: bool = False
    seeds: tuple[tuple[int, str], ...] = field(init=False)

    def __post_init__(self) -> None:
        cuts = [len(self.words) * i // (self.errors + 1) for i in range(self.errors + 2)]
        object.__setattr__(self, "seeds", tuple((a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])))


NOTICES = (
    Notice("cc by", "cc-by", 0, base=True),
    Notice("general public license", "gpl", 2, base=True),
    Notice("all rights reserved", "reserved", 2, base=True),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("creative commons zero", "cc0", 2),
    Notice("apache license version 2", "apache", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)
# Bytes of a word stay, A-Z become small, all else becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
HITS = "array<struct<label:string,base:boolean,first_word:bigint,n_words:int,errors:int,found:string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = [(n, regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.errors}}}(?![^ ])")) for n in notices]

    def _spans(self, text: str, notice: Notice, pattern) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of a notice in normalised text; exact places are never given up for others."""
        starts = set()
        for offset, seed in notice.seeds:
            at = text.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = text.find(seed, at + 1)
        size, slack = len(notice.words), notice.errors
        exact = [s for s in sorted(starts) if s > 0 and text.startswith(notice.words, s) and text[s - 1] == " " == text[s + size]]
        yield from ((s, s + size, 0) for s in exact)
        if not slack:
            return
        taken, reached = set(exact), 0
        for start in sorted(starts - taken):
            if start < reached or any(s in taken for s in range(start - size, start + size)):
                continue
            low = text.rfind(" ", 0, max(start - slack, 0) + 1) + 1
            high = text.find(" ", min(start + size + slack, len(text) - 1))
            found = pattern.search(text[low:high])
            if found:
                reached = low + found.end()
                yield low + found.start(), reached, sum(found.fuzzy_counts)

    def find(self, words: list[bytes]) -> list[dict]:
        """Every notice in a text's words, by position."""
        text = f" {b' '.join(words).decode('utf-8', 'replace')} "
        spans = sorted((*span, i) for i, (notice, pattern) in enumerate(self.notices) for span in self._spans(text, notice, pattern))
        hits, counted, word = [], 1, 0
        for start, end, errors, i in spans:
            word += text.count(" ", counted, start)
            counted = start
            notice, found = self.notices[i][0], text[start:end]
            hits.append({"label": notice.label, "base": notice.base and not errors, "first_word": word, "n_words": found.count(" ") + 1, "errors": errors, "found": found})
        return hits


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, notices): the words of each whole text and the notices in it.

    A notice has its label, its first word (from 0), its length in words, its
    number of character errors and the words found; ``base`` marks exact
    occurrences of a base phrase.  Null and empty texts have no words.
    """

    @F.pandas_udf(f"struct<n_words:bigint,notices:{HITS}>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for texts in batches:
            counts, found = [], []
            for text in texts:
                words = words_of(text)
                counts.append(len(words))
                found.append(finder.find(words))
            yield pd.DataFrame({"n_words": counts, "notices": found})

    return documents.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per document: places and labels of the base phrases, all labels, and the best match's score."""
    found = find_notices(read_corpus_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda n: n["base"])
    starts = F.transform(base, lambda n: n["first_word"])

    def labels(notices: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.greatest(F.length(n["found"]), F.lit(1)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
