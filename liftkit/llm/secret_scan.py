"""Secrets in documents, found by regular expressions behind a trigram index.

Every rule's regular expression is turned into a Boolean query over trigrams:
which three-letter strings must a text hold to match at all?  An inverted index
lists, for each of these trigrams, the documents that hold it.  Intersecting
the lists leaves few candidates per rule, and only they are searched with the
expression itself.  A rule whose expression forces no trigram is searched in
every document.  All of it is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table, staged


@dataclass(frozen=True)
class Rule:
    """One kind of secret.  Matches whose ``group`` is shorter than ``at_least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Formats that issuers publish for their own keys.
ISSUER_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + ISSUER_RULES
MASK = "<SECRET>"
# Alternatives an expression may unfold into before its parts count as unknown text.
MOST_ALTERNATIVES = 64


def _unfold(parts) -> list[str]:
    """The texts a parsed expression can match; a null character stands for unknown text."""
    texts = [""]
    for op, value in parts:
        name = str(op)
        if name == "LITERAL":
            found = [chr(value)]
        elif name == "SUBPATTERN":
            found = _unfold(value[-1])
        elif name == "BRANCH":
            found = [t for branch in value[1] for t in _unfold(branch)]
        elif name == "MAX_REPEAT" and value[1] == 1:
            found = ["", *_unfold(value[2])] if value[0] == 0 else _unfold(value[2])
        elif name == "MAX_REPEAT" and value[0] > 0:
            found = [t + "\0" for t in _unfold(value[2])]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            found = [chr(c) for _, c in value]
        elif name == "AT":
            continue
        else:
            found = ["\0"]
        texts = [a + b for a, b in product(texts, found if len(found) * len(texts) <= MOST_ALTERNATIVES else ["\0"])]
    return texts


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams; a matching text holds all of at least one set.

    An empty list means that the expression can match without any fixed trigram.
    """
    sets = []
    for text in _unfold(regex_parser.parse(pattern)):
        runs = [run.lower() for run in text.split("\0")]
        sets.append({run[i : i + 3] for run in runs for i in range(len(run) - 2) if run.isascii()})
    if not all(sets):
        return []
    return [s for i, s in enumerate(sets) if not any(o < s or (o == s and j < i) for j, o in enumerate(sets))]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index: one row (trigram, doc_id) per document that holds the trigram."""
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document fulfils.

    Lists are intersected by collecting one bit per trigram and document, so
    the shuffle carries one pre-aggregated row per document and alternative.
    """
    terms = [
        (kind, n, trigram, 1 << bit, (1 << len(clause)) - 1)
        for kind, clauses in queries.items()
        for n, clause in enumerate(clauses)
        for bit, trigram in enumerate(sorted(clause))
    ]
    wanted = postings.sparkSession.createDataFrame(terms, "kind string, clause int, trigram string, bit bigint, every bigint")
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "every")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = every")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule: matches cut the text into gaps, whose lengths give the positions."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
    )
    span = "struct<start:int,rank:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.coalesce(F.length(part["secret"]) >= rule.at_least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(one))).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda acc: acc["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """Add ``column``: the spans (start, rank, end, kind) of all secrets in each text.

    Positions count code points from 0 and ends are exclusive; spans are sorted
    by start, then by the rules' order.  Matches of one rule never overlap.  A
    null or empty text has no span.  Repeated doc_ids share their candidates,
    which are then verified in each row's own text.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    text = F.coalesce("text", F.lit(""))
    kinds = F.lit(None).cast("array<string>")
    rows = documents.select(F.col("doc_id"), F.struct(*documents.columns).alias("row"), text.alias("text"))
    if indexed:
        postings = trigram_postings(documents, sorted(set().union(*(c for clauses in indexed.values() for c in clauses))))
        # Written first, so that Spark joins by the candidates' real size.
        found = staged(candidates(postings, indexed), "secret-candidates").withColumnRenamed("doc_id", "id")
        rows, kinds = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left"), F.col("kinds")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for order, rule in enumerate(rules):
        hit = F.rlike("text", F.lit(rule.pattern))
        if rule.kind in indexed:
            hit = F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False)) & hit
        spans.append(F.when(hit, _spans(F.col("text"), rule, order)).otherwise(none))
    found = F.array_sort(F.concat(*spans))
    return rows.select("row", found.alias("spans")).select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c != column], F.col("spans").alias(column)
    )


def redact(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with every secret replaced by ``mask``; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        out = F.when(span["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    found = find_secrets(documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text"))
    masked = found.select("row", redact(F.col("text"), F.col("secrets")).alias("text"), (F.size("secrets") > 0).alias("changed"))
    values = {c: F.col("row")[c] for c in documents.columns} | {"text": F.col("text")}
    if "n_chars" in values:
        kind = documents.schema["n_chars"].dataType
        values["n_chars"] = F.when(F.col("changed"), F.length("text").cast(kind)).otherwise(values["n_chars"])
    return masked.select(*[value.alias(c) for c, value in values.items()])


def joined(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts per base kind, digest of the base spans, all spans."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets, lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(secrets).alias("spans"),
    )
