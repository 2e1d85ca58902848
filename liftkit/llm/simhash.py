"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit of a 64-bit hash: it is set when more than
half of the document's word shingles have it set.  Documents whose fingerprints
differ in a few bits are linked, and linked documents form a group.

Linking is a self-join of a binary trie: node pairs are followed down together,
differing bits are added up, and a pair is dropped as soon as the error budget
is exceeded.  To spread the trie over tasks, the 64 bits are cut into
``max_bits + 2`` blocks.  Two fingerprints within the budget agree on at least
two blocks, so each fingerprint goes to one subtree per pair of blocks and
subtrees are joined independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.components import connected_components
from liftkit.llm.corpus import read_corpus_table, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Node pairs that one step of the trie join handles at a time.
FRONTIER = 1 << 20


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 without any word."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def text_fingerprint(shingle_words: int = SHINGLE_WORDS) -> F.Column:
    """The fingerprint of the column ``text``, as a bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint("text").alias("fingerprint")


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the blocks, from the highest bit down."""
    edges = np.linspace(64, 0, max_bits + 3).round().astype(int).tolist()
    return [(low, high - low) for high, low in zip(edges, edges[1:])]


def _subtree_first(values: np.ndarray, chosen: tuple[int, ...], max_bits: int) -> tuple[np.ndarray, int]:
    """The fingerprints with the chosen blocks moved to the top, and these blocks' width."""
    blocks = _blocks(max_bits)
    out, width = np.zeros_like(values), 0
    for i in [*chosen, *(i for i in range(len(blocks)) if i not in chosen)]:
        shift, bits = blocks[i]
        part = (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
        out, width = (out << np.uint64(bits)) | part, width + bits
    return out, sum(blocks[i][1] for i in chosen)


def trie_self_join(keys: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted, distinct ``keys`` that agree on their first
    ``depth`` bits and differ in at most ``max_bits`` of the others.

    A trie node is a range of the sorted keys.  Pairs of nodes wait on a stack
    in batches, so memory stays bounded however dense the keys are.
    """
    if len(keys) < 2:
        return
    starts = np.flatnonzero(np.r_[True, keys[1:] >> np.uint64(64 - depth) != keys[:-1] >> np.uint64(64 - depth)])
    ends = np.r_[starts[1:], len(keys)]
    many = ends - starts > 1
    node = np.stack([starts[many], ends[many]])
    # rows: first node's start and end, second node's start and end, differing bits
    stack = [(depth, np.concatenate([node, node, np.zeros((1, node.shape[1]), dtype=node.dtype)]))]
    ones_before: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, errors = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():  # two leaves: count what is left of their bits at once
            i, j = a0[single], b0[single]
            near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, errors = pairs[:, ~single]
        if not len(a0) or depth == 64:
            continue
        if depth not in ones_before:
            ones_before[depth] = np.r_[0, np.cumsum((keys >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)]
        ones = ones_before[depth]
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0  # a node with itself: take the pair of its children once
        children = np.concatenate(
            [
                np.stack([a0, a_mid, b0, b_mid, errors]),
                np.stack([a_mid, a1, b_mid, b1, errors]),
                np.stack([a0, a_mid, b_mid, b1, errors + 1]),
                np.stack([a_mid, a1, b0, b_mid, errors + 1])[:, ~same],
            ],
            axis=1,
        )
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        if alive.any():
            stack.append((depth + 1, children[:, alive]))


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``; ``roots`` holds each key's smallest group member."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` has one row per fingerprint.  Every task joins its subtrees
    and returns one edge from each key to the smallest key it reaches there:
    fewer edges than links, with the same components.
    """
    combos = list(combinations(range(max_bits + 2), 2))
    blocks = _blocks(max_bits)

    def block(i: int) -> F.Column:
        shift, bits = blocks[i]
        return F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << bits) - 1))

    subtrees = distinct.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(n).alias("combo"), block(i).alias("x"), block(j).alias("y")) for n, (i, j) in enumerate(combos)])).alias("k"),
    )
    dealt = subtrees.repartition("k").select("fingerprint", F.col("k.combo").alias("combo"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [(b["fingerprint"].to_numpy(), b["combo"].to_numpy(dtype="int8")) for b in batches]
        if not frames:
            return
        values, combo = (np.concatenate(x) for x in zip(*frames))
        values = values.view(np.uint64)
        for n, chosen in enumerate(combos):
            own = values[combo == n]
            keys, depth = _subtree_first(own, chosen, max_bits)
            order = np.argsort(keys)
            own, keys = own[order], keys[order]
            roots = np.arange(len(keys))
            for a, b in trie_self_join(keys, depth, max_bits):
                _merge(roots, a, b)
            linked = np.flatnonzero(roots != np.arange(len(keys)))
            if len(linked):
                yield pd.DataFrame({"a": own[linked].view(np.int64), "b": own[roots[linked]].view(np.int64)})

    return dealt.mapInPandas(join, "a bigint, b bigint")


def _linked_fingerprints(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every document, and (fingerprint, first_id, component) of
    every fingerprint: its smallest doc_id and the smallest fingerprint of its group."""
    prints = staged(documents.select("doc_id", text_fingerprint(shingle_words)), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    member = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return prints, member


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits.  A null or empty text has fingerprint 0 and
    is linked like any other.  Rows that repeat a doc_id each get a row; a null
    doc_id never names a group, unless the group has no other id.
    """
    prints, member = _linked_fingerprints(documents, shingle_words, max_bits)
    groups = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(member.join(groups, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: one row of each group stays.

    It is the row with the smallest doc_id, or one without a doc_id if the group
    has no other.  Rows are told apart by doc_id and fingerprint, so unrelated
    texts under one doc_id each stay; of rows equal in both, the one with the
    smallest hash of its content is taken.
    """
    prints, member = _linked_fingerprints(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.isnull("first_id").alias("nameless"), F.col("first_id").alias("doc_id"), "fingerprint")).alias("first")
    chosen = staged(member.groupBy("component").agg(first).select("first.doc_id", "first.fingerprint"), "chosen-rows")
    repeated = staged(prints.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    out = documents.join(chosen.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
    if not (repeated.isEmpty() and chosen.where("doc_id IS NULL").isEmpty()):
        unclear = documents.join(repeated, "doc_id", "left_semi").unionByName(documents.where(F.col("doc_id").isNull()))
        rows = unclear.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").alias("id"), text_fingerprint(shingle_words))
        same = rows["id"].eqNullSafe(chosen["doc_id"]) & (rows["fingerprint"] == chosen["fingerprint"])
        content = F.sha2(F.to_json("row"), 256)
        one = rows.join(chosen, same, "left_semi").groupBy("id", "fingerprint").agg(F.min_by("row", content).alias("row"))
        out = out.unionByName(one.select("row.*"))
    return out.select(*documents.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
