"""Token counts by source, language and tokenizer version, kept up to date by deltas.

A batch holds signed changes: +1 for an inserted document, -1 for a deleted
one, and both for one whose text was revised.  It is summed up per source,
language and version, and only these sums are stored, so a batch costs its own
size whatever the corpus holds.  Totals are the sums of all committed batches.

Sums need no count of each document.  The pieces of text that a batch adds and
takes away are counted first, and each distinct piece is encoded once, by the
task that it is dealt to.

An attempt to store a batch writes its sums first and one commit record last.
Readers count the first committed attempt of each batch and nothing else, so a
batch that was repeated, or whose job died half-way, counts once or not at all.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.byte_bpe import RANK_FILE, SPLITTER, counter, cut, rank_file
from liftkit.llm.corpus import read_corpus_table
from liftkit.session import fresh_work_dir

VERSIONS = (RANK_FILE, "byte_bpe_multi_50k.tiktoken")
KEYS = ["source", "lang", "version"]
SUMS = "source string, lang string, version string, documents bigint, tokens bigint, batch string, attempt string"
COMMITS = "batch string, attempt string, committed timestamp"
PIECES = "source string, lang string, share bigint, documents bigint, pieces array<string>, places array<int>"
# Distinct chunks, and characters of text, that a task counts before it hands its counts over.
MOST_CHUNKS = 1_000_000
MOST_CHARACTERS = 1 << 26
PIECES_AT_A_TIME = 200_000
# Pieces are dealt to the encoding tasks in this many shares for each shuffle partition, and in LEAST_SHARES at least.
SHARES_PER_PARTITION = 4
LEAST_SHARES = 1024


def signed(documents: DataFrame, sign: int) -> DataFrame:
    """Documents (source, lang, text) as insertions (+1) or deletions (-1)."""
    return documents.select("source", "lang", "text", F.lit(sign).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the documents ``before`` by those ``after``."""
    return signed(before, -1).unionByName(signed(after, 1))


def _piece_rows(chunks: dict[tuple, Counter], documents: Counter, shares: int) -> Iterator[pa.RecordBatch]:
    """Counted chunks as rows of PIECES; a piece's share follows from its bytes."""
    split = {chunk: SPLITTER.findall(chunk) for chunk in set().union(*chunks.values())}
    for (source, lang), own in chunks.items():
        pieces = Counter()
        for chunk, places in own.items():
            for piece in split[chunk]:
                pieces[piece] += places
        share = np.fromiter((crc32(piece.encode()) % shares for piece in pieces), np.int64, len(pieces))
        order = np.argsort(share, kind="stable")
        found, starts = np.unique(share[order], return_index=True)
        # The first row holds no pieces but counts the documents.
        found, offsets = [0, *found.tolist()], pa.array([0, *starts.tolist(), len(pieces)], pa.int32())
        yield pa.RecordBatch.from_pydict(
            {
                "source": pa.array([source] * len(found), pa.string()),
                "lang": pa.array([lang] * len(found), pa.string()),
                "share": pa.array(found, pa.int64()),
                "documents": pa.array([documents[source, lang]] + [0] * (len(found) - 1), pa.int64()),
                "pieces": pa.ListArray.from_arrays(offsets, pa.array(list(pieces), pa.string()).take(pa.array(order))),
                "places": pa.ListArray.from_arrays(offsets, pa.array(list(pieces.values()), pa.int32()).take(pa.array(order))),
            }
        )


def _count_pieces(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    chunks, documents, characters = defaultdict(Counter), Counter(), 0
    for batch in batches:
        for source, lang, text, sign in zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "text", "sign"))):
            own = chunks[source, lang]
            if sign == 1:
                own.update(cut(text or ""))
            else:
                own.update({chunk: sign * places for chunk, places in Counter(cut(text or "")).items()})
            documents[source, lang] += sign
            characters += len(text or "")
            if characters > MOST_CHARACTERS or sum(map(len, chunks.values())) > MOST_CHUNKS:
                yield from _piece_rows(chunks, documents, shares)
                chunks, documents, characters = defaultdict(Counter), Counter(), 0
    yield from _piece_rows(chunks, documents, shares)


def _in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of PIECES again, with about PIECES_AT_A_TIME pieces in a batch at most."""
    for batch in batches:
        ends = np.cumsum(batch.column("pieces").value_lengths().to_numpy())
        starts = np.flatnonzero(np.diff(ends // PIECES_AT_A_TIME, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def token_sums(changes: DataFrame, ranks: dict[str, bytes]) -> DataFrame:
    """(source, lang, version, documents, tokens): what signed changes add to the totals.

    A null or empty text is a document without tokens.  Each task hands over
    every piece once per source and language, so a word that fills the corpus
    costs no more than others.
    """
    spark, names = changes.sparkSession, list(ranks)
    shared = [spark.sparkContext.broadcast(ranks[name]) for name in names]
    shares = max(LEAST_SHARES, SHARES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sums = counter(*(content.value for content in shared)), defaultdict(lambda: np.zeros(1 + len(names), np.int64))
        for batch in _in_portions(batches):
            pieces, places = batch.column("pieces"), batch.column("places").flatten().to_numpy()
            ends = np.r_[0, np.cumsum(pieces.value_lengths().to_numpy())]
            added = [batch.column("documents").to_numpy()]
            for counts in tokens.count_pieces(pieces.flatten().to_pylist()):
                added.append(np.diff(np.r_[0, np.cumsum(counts * places)][ends]))
            for key, own in zip(zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist()), np.stack(added, axis=1)):
                sums[key] += own
        rows = [(*key, name, int(own[0]), int(own[i])) for key, own in sums.items() for i, name in enumerate(names, 1)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()] * 2)], names=[*KEYS, "documents", "tokens"])

    pieces = changes.select("source", "lang", "text", "sign").mapInArrow(lambda batches: _count_pieces(batches, shares), PIECES)
    encoded = pieces.repartition("share").mapInArrow(encode, "source string, lang string, version string, documents bigint, tokens bigint")
    return encoded.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(changes: DataFrame, folder: str, batch: str, ranks: dict[str, bytes]) -> None:
    """Add the signed changes (source, lang, text, sign) to the totals, once per ``batch``."""
    attempt = uuid.uuid4().hex
    token_sums(changes, ranks).select("*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{folder}/sums")
    record = changes.sparkSession.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed"))
    record.write.mode("append").parquet(f"{folder}/commits")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, version, documents, tokens) over all committed batches.

    Groups whose documents have all been deleted are left out.
    """
    commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits")
    counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed", "attempt")).alias("attempt"))
    sums = spark.read.schema(SUMS).parquet(f"{folder}/sums").join(counted, ["batch", "attempt"])
    return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents under both byte-level vocabularies."""
    folder = fresh_work_dir(spark, "token-totals")
    documents = read_corpus_table(spark, data_dir, "documents")
    commit_batch(signed(documents, 1), folder, "documents", {v: rank_file(name=v) for v in VERSIONS})
    return totals(spark, folder)
