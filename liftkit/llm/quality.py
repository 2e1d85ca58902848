"""Document quality by a sparse rule ensemble.

Shallow trees fitted on text statistics propose rules: every path from a root
to a node is a conjunction such as "few distinct words and many symbols".  A
logistic regression with lasso penalty gives most rules the weight 0 and the
rest theirs.  The remaining rules are compiled into one Spark column
expression, so documents are scored without leaving the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.corpus import held_out, labelled_sample, read_corpus_table, staged

SAMPLE_ROWS = 20_000
KEEP_FROM = 0.3
SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)$")


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons (statistic, operator, threshold) and its weight."""

    tests: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        return reduce(lambda a, b: a & b, [statistic(s) <= v if op == "<=" else statistic(s) > v for s, op, v in self.tests])


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of good quality of a text.

        The statistics are bound once as a lambda's argument.  As plain columns
        they would be copied into every rule when a filter on the score is
        pushed down, and computed as often.
        """

        def probability(statistics: Column) -> Column:
            total = reduce(lambda a, r: a + F.when(r.holds(lambda s: statistics[s]), r.weight).otherwise(0.0), self.rules, F.lit(self.intercept))
            return 1 / (1 + F.exp(-total))

        known = F.struct(*[c.alias(n) for n, c in text_statistics(text).items()])
        return F.transform(F.array(known), probability)[0]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all are defined for an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(F.regexp_replace(text, r"[\x09-\x0D]", " ")), " +")
    lines = F.split(text, "\n")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    per_word = F.size(words).cast("double")
    return {
        "words": per_word,
        "chars_per_word": F.length(text) / per_word,
        "distinct_words": F.size(F.array_distinct(words)) / per_word,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols_per_word": count(r"[^\p{L}\p{N}\s.,;:'\-]+") / per_word,
        "capitals_per_word": count(r"\p{Lu}{2,}") / per_word,
        "numbers_per_word": count(r"\p{N}+") / per_word,
        "stops_per_word": count(r"[.?!](?:\s|$)") / per_word,
    }


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """Every path of a described tree as a conjunction; repeated tests of a statistic are merged."""
    rules, path = set(), []
    for line in description.splitlines():
        found = SPLIT.match(line)
        if not found:
            continue
        indent, _, feature, op, value = found.groups()
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), names[int(feature)], op, float(value))]
        bounds: dict[tuple[str, str], float] = {}
        for _, name, sign, at in path:
            tightest = min if sign == "<=" else max
            bounds[name, sign] = tightest(at, bounds.get((name, sign), at))
        rules.add(tuple(sorted((name, sign, at) for (name, sign), at in bounds.items())))
    return rules


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 1e-3, seed: int = 11) -> RuleEnsemble:
    """Fit the ensemble on rows of (text, label), label 1 for good quality.

    Without rows of both labels there is no rule, and every document gets the
    sample's share of good ones (1 for an empty sample: nothing is rejected).
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    table = staged(sample.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]), "quality-sample").coalesce(2)
    rows, good = table.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        return RuleEnsemble((), 20.0 if good == rows else -20.0)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", seed=seed).fit(data)
    paths = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    rules = [Rule(path) for path in paths]
    flags = table.select("label", F.array(*[r.holds().cast("double") for r in rules]).alias("holds"))
    wide = flags.select("label", *[F.col("holds")[i].alias(f"r{i}") for i in range(len(rules))])
    data = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(wide)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(data.select("label", "features"))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(tuple(Rule(r.tests, w) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document; a null text counts as empty."""
    others = [c for c in documents.columns if c != "quality_score"]
    return documents.select(*others, ensemble.score(F.col("text")).alias("quality_score"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents whose quality score reaches ``KEEP_FROM``."""
    ensemble = fit_rules(labelled_sample(documents, labels, "quality", sample_rows))
    return documents.where(ensemble.score(F.col("text")) >= KEEP_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels of the rows that are not held out."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ensemble = fit_rules(labelled_sample(documents, read_corpus_table(spark, data_dir, "labels"), "quality", SAMPLE_ROWS))
    scored = score_quality(documents, ensemble)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
