"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where chunks end, so an edit changes
only the chunks around it.  Each chunk gives one character of a signature.  A
fingerprint is ``size:signature:coarser``, with signatures at a block size and
at twice that size; two fingerprints are compared by edit distance where their
block sizes meet.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
SMALLEST_BLOCK = 4
CHUNKS = 64


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last WINDOW bytes at every position."""
    padded = np.concatenate([np.zeros(WINDOW - 1, dtype=np.uint32), data.astype(np.uint32)])
    hashes = np.zeros(len(data), dtype=np.uint32)
    for i in range(WINDOW):
        hashes *= np.uint32(0x9E3779B1)
        hashes += padded[i : i + len(data)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA77)
    return hashes >> np.uint32(8)


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; equal texts have equal ones, null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(raw):
        block *= 2
    hashes = _rolling(np.frombuffer(raw, dtype=np.uint8))
    # A boundary at twice the block size is one at the block size too.
    ends = np.flatnonzero((hashes & np.uint32(block - 1)) == 0)
    coarse = ends[(hashes[ends] & np.uint32(2 * block - 1)) == 0]

    def signature(cuts: np.ndarray) -> str:
        cuts = [0, *(cuts + 1).tolist()]
        if cuts[-1] < len(raw):
            cuts.append(len(raw))
        return "".join([LETTERS[crc32(raw[a:b]) & 63] for a, b in zip(cuts, cuts[1:])])

    return f"{block}:{signature(ends)}:{signature(coarse)}"


@F.pandas_udf(StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of every text of a column."""
    return pd.Series([fingerprint(t) for t in texts], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: 1 for equal ones, 0 if their block sizes don't meet."""
    one, two = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = one[0].cast("long"), two[0].cast("long")

    def near(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, F.greatest(near(one[1], two[1]), near(one[2], two[2])))
        .when(size_a == 2 * size_b, near(one[1], two[2]))
        .when(2 * size_a == size_b, near(one[2], two[1]))
        .otherwise(0.0)
    )
