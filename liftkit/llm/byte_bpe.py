"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the vocabulary's pattern, and in each piece the neighbouring
tokens whose union has the lowest rank are merged until no union is in the
vocabulary.  A segment tree over the piece's byte positions holds the leftmost
lowest rank, so a merge costs a logarithmic number of updates and a piece of
any length stays fast.  Short pieces are many: the trees of all that a batch
meets for the first time are stacked in numpy arrays and merged in step.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from re import compile as compile_plain
from sys import byteorder

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from liftkit.llm.corpus import read_corpus_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLITTER = regex.compile(SPLIT_PATTERN)
# White space as Unicode defines it.  No piece runs from other characters into
# white space, so texts can be cut there before the pattern is applied.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = compile_plain(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
SPACED_OUT = compile_plain(f" [{WHITE}]")
NEVER = np.iinfo(np.int32).max
# Chunks, and pieces, that a Python worker remembers before it drops the older half; characters cut at a time.
REMEMBERED = 600_000
CHARACTERS = 1 << 21
# Pieces up to this many bytes are stacked, this many leaves at a time (they fit a core's cache).
STACKED_WIDTH = 64
STACKED_LEAVES = 1 << 14
# Documents whose ids are handed over at a time.
HANDED_OVER = 256


def cut(text: str) -> list[str]:
    """A text in chunks that can be encoded apart."""
    if SPACED_OUT.search(text):
        return CHUNK.findall(text)
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)] if first else list(map(" ".__add__, others))


def cut_in_portions(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The chunks of each text, for about CHARACTERS characters at a time."""
    waiting, held = [], 0
    for text in texts:
        waiting.append(cut(text or ""))
        held += len(text or "")
        if held > CHARACTERS:
            yield waiting
            waiting, held = [], 0
    yield waiting


def forget_oldest(memory: dict) -> None:
    """Drop the older half of a memory that has grown too large."""
    if len(memory) > REMEMBERED:
        for key in list(islice(memory, len(memory) // 2)):
            del memory[key]


class ByteBpe:
    """Encoder and decoder for the contents of a rank file (base64 token and rank per line)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ids.values()) + 1
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # the ids of each chunk as int32 values
        self.pieces: dict[str, bytes] = {}  # and of each piece: a known word may come with new punctuation
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        # Every way to put a token together from two others: key left * span + right.
        self.span = size
        self.unions = unions = {
            self.ids[token[:i]] * self.span + self.ids[token[i:]]: rank
            for token, rank in self.ids.items()
            for i in range(1, len(token))
            if token[:i] in self.ids and token[i:] in self.ids
        }
        self.union_keys = np.array(sorted(unions), dtype=np.int64)
        self.union_ranks = np.array([unions[k] for k in self.union_keys.tolist()], dtype=np.int32)
        pairs = np.array([[self.ids.get(bytes([a, b]), NEVER) for b in range(256)] for a in range(256)], dtype=np.int32)
        self.byte_pairs = pairs.ravel()
        # All tokens' bytes in one buffer, for decoding.
        tokens = {rank: token for token, rank in self.ids.items()}
        in_order = [tokens.get(i, b"") for i in range(size)]
        self.token_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self.token_sizes = np.fromiter(map(len, in_order), np.int64, size)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def _union_values(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Tree values of the unions; NEVER where the union is no token or a side is missing (-1)."""
        keys = left.astype(np.int64) * self.span + right
        keys[(left < 0) | (right < 0)] = -1
        at = np.minimum(np.searchsorted(self.union_keys, keys), len(self.union_keys) - 1)
        return np.where(self.union_keys[at] == keys, self.union_ranks[at] * width + place, NEVER).astype(np.int32)

    def _merge_stacked(self, pieces: tuple[bytes, ...], width: int) -> list[bytes]:
        """Encode pieces of at most ``width`` bytes (a power of two), one tree each.

        A value is rank * width + position, so the minimum is the leftmost
        lowest rank.  Node i of a tree has the children 2i and 2i + 1.
        """
        n = len(pieces)
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), dtype=np.uint8).reshape(n, width)
        lengths = np.fromiter(map(len, pieces), np.int32, n)
        place = np.arange(width, dtype=np.int32)
        # One more cell at each end of a row, always -1, stands for a missing neighbour.
        token = np.full((n, width + 2), -1, dtype=np.int32)
        token[:, 1:-1] = np.where(place < lengths[:, None], self.single[raw], -1)
        tree = np.full((n, 2 * width), NEVER, dtype=np.int32)
        ranks = self.byte_pairs[raw[:, :-1].astype(np.int32) * 256 + raw[:, 1:]]
        tree[:, width:-1] = np.where((ranks != NEVER) & (place[1:] < lengths[:, None]), ranks * width + place[:-1], NEVER)
        level = width // 2
        while level:
            np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2], out=tree[:, level : 2 * level])
            level //= 2
        after = np.tile(np.arange(1, width + 3, dtype=np.int32), n)  # of each cell, the next live one
        before = np.tile(np.arange(-1, width + 1, dtype=np.int32), n)
        flat_token, flat_tree = token.ravel(), tree.ravel()
        row = np.flatnonzero(tree[:, 1] != NEVER)
        while len(row):
            cells, root = row * (width + 2), row * (2 * width)
            rank, at = np.divmod(flat_tree[root + 1], width)
            cell = at + 1
            gone = after[cells + cell]
            right, left = after[cells + gone], before[cells + cell]
            flat_token[cells + cell], flat_token[cells + gone] = rank, -1
            after[cells + cell], before[cells + right] = right, cell
            new = self._union_values(rank, flat_token[cells + right], at, width)
            first = np.where(left > 0, left - 1, width - 1)  # the last leaf is always NEVER
            old = self._union_values(flat_token[cells + left], rank, first, width)
            for leaf, value in ((gone - 1, NEVER), (at, new), (first, old)):
                node = leaf + width
                flat_tree[root + node] = value
                for _ in range(width.bit_length() - 1):
                    pair = root + (node & ~1)
                    node = node >> 1
                    flat_tree[root + node] = np.minimum(flat_tree[pair], flat_tree[pair + 1])
            row = row[flat_tree[root + 1] != NEVER]
        live = token >= 0
        ids, ends = token[live].tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece of any length with a tree of its own."""
        width = 1 << (len(piece) - 1).bit_length()
        token = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(piece)), -1], list(range(-1, len(piece) - 1))
        union, span = self.unions.get, self.span
        never = span * width  # above any rank * width + position

        def value(left: int, right: int) -> int:
            rank = union(token[left] * span + token[right]) if left >= 0 and right >= 0 else None
            return never if rank is None else rank * width + left

        tree = [never] * (2 * width)
        tree[width : width + len(piece) - 1] = [value(i, i + 1) for i in range(len(piece) - 1)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int, new: int) -> None:
            node = place + width
            tree[node] = new
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    return
                tree[node] = low

        while tree[1] != never:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone] = rank, -1
            after[at] = right = after[gone]
            if right >= 0:
                before[right] = at
            update(gone, never)
            update(at, value(at, right))
            if before[at] >= 0:
                update(before[at], value(before[at], at))
        return np.array([t for t in token if t >= 0], dtype=np.int32).tobytes()

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids (int32 values) of each piece; those of similar length are merged together."""
        out, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            whole = self.ids.get(raw)
            if whole is not None:
                out[piece] = whole.to_bytes(4, byteorder)
            elif len(raw) > STACKED_WIDTH:
                out[piece] = self._merge_long(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, own in by_width.items():
            step = STACKED_LEAVES // width
            for i in range(0, len(own), step):
                names, raws = zip(*own[i : i + step])
                out.update(zip(names, self._merge_stacked(raws, width)))
        return out

    def _learn(self, chunks: set[str]) -> None:
        split = list(map(self.split, chunks))
        self.pieces.update(self.encode_pieces(set(chain.from_iterable(split)).difference(self.pieces)))
        ids = self.pieces.__getitem__
        self.known.update(zip(chunks, [ids(pieces[0]) if len(pieces) == 1 else b"".join(map(ids, pieces)) for pieces in split]))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        for chunks_of_texts in cut_in_portions(texts):
            yield from self._encode_chunks(chunks_of_texts)

    def _encode_chunks(self, chunks_of_texts: list[list[str]]) -> Iterator[np.ndarray]:
        forget_oldest(self.known)
        forget_oldest(self.pieces)
        self._learn(set(chain.from_iterable(chunks_of_texts)).difference(self.known))
        for chunks in chunks_of_texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        shift = self.token_starts[ids] - (ends - sizes)
        return self.token_bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes)].tobytes()


class TokenCounter:
    """Counts the tokens of pieces under several vocabularies that share a split pattern."""

    def __init__(self, vocabularies: list[ByteBpe]):
        self.vocabularies = vocabularies
        self.known: list[dict[str, int]] = [{} for _ in vocabularies]

    def count_pieces(self, pieces: list[str]) -> Iterator[np.ndarray]:
        """Each piece's number of tokens, for one vocabulary after the other."""
        for bpe, known in zip(self.vocabularies, self.known):
            forget_oldest(known)
            known.update({piece: len(ids) // 4 for piece, ids in bpe.encode_pieces(set(pieces).difference(known)).items()})
            yield np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file's contents, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> ByteBpe:
    """The encoder of a rank file; a Python worker keeps it, with all it has learnt, for its next tasks."""
    return ByteBpe(ranks)


@lru_cache(maxsize=1)
def counter(*ranks: bytes) -> TokenCounter:
    """The token counter of some rank files, kept like ``coder``'s encoders."""
    return TokenCounter([ByteBpe(r) for r in ranks])


def encode_documents(documents: DataFrame, ranks: bytes | None = None, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to the documents, and with ``decode`` the bytes that the ids stand for.

    Null and empty texts have no ids.  The rank file is read where the job is
    planned and broadcast: its size is the vocabulary's, whatever the data.
    """
    others = documents.drop("token_ids", "n_tokens", *(["decoded"] if decode else []))
    shared = documents.sparkSession.sparkContext.broadcast(ranks or rank_file())
    schema = StructType([*others.schema.fields, StructField("token_ids", ArrayType(IntegerType(), False))])
    if decode:
        schema.add("decoded", BinaryType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, HANDED_OVER):
                part = batch.slice(start, HANDED_OVER)
                ids = list(bpe.encode(part.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
                if decode:
                    columns.append(pa.array([bpe.decode(i) for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return others.mapInArrow(encode, schema).withColumn("n_tokens", F.size("token_ids").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode their ids: token counts and digests of both."""
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
