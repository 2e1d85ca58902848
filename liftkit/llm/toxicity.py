"""Toxicity of documents by weak supervision.

Voters are lexicon words and word beginnings that labelled toxic texts share
and clean ones lack.  Each voter votes for "toxic" where its term occurs.  A
generative label model estimates, without looking at labels, how often each
voter speaks up in either class and which voters agree more than the class
explains; correlated voters share their say.  Voters that never meet, such as
those of different languages, get label models of their own, so that the silence
of one language's voters does not clear a text in another.  The posterior labels
then train a linear classifier over the terms, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.llm.corpus import held_out, labelled_sample, read_corpus_table, staged

SAMPLE_ROWS = 20_000
MOST_TERMS = 400
BEGINNING = 4
# Voters correlated by more than this within a class share their say.
SAME_SAY = 0.5
# Voters correlated by more than this over all texts belong to one circle.
SAME_CIRCLE = 0.1
# A term marks toxic texts if more than this share of its texts is toxic.
PURE = 0.8
# Terms in fewer texts are not tried.
LEAST_TEXTS = 3
# At most this share of the terms taken may owe their place to chance.
BY_CHANCE = 0.2
# Belief in a vote that no other voters can confirm.
TRUST = 0.95
WORDS = re.compile(r"\w+").findall


def terms_of(text: str | None) -> set[str]:
    """Lower-case words of a text, the beginnings of the longer ones (``idio*``),
    and those beginnings that several different words share (``idio**``).

    An insult in many inflected forms shows as a shared beginning, even where
    clean texts have a word that begins alike.
    """
    words = set(WORDS((text or "").lower()))
    starts = Counter([w[:BEGINNING] for w in words if len(w) > BEGINNING])
    return words.union([s + "*" for s in starts], [s + "**" for s, n in starts.items() if n > 1])


def _family(text: str) -> int:
    """The smallest hash of a text's word triples: near copies mostly share it."""
    words = WORDS(text.lower())
    return min((xxhash.xxh32_intdigest(" ".join(t)) for t in zip(words, words[1:], words[2:])), default=xxhash.xxh32_intdigest(text))


def mine_terms(sample: DataFrame, most: int = MOST_TERMS) -> tuple[list[str], float]:
    """Terms that mark toxic texts in a labelled sample (text, label), and the toxic share.

    Terms are counted once per document, and copies of a document count as one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label].update(terms_of(text))
                counts[label][""] += 1  # the documents themselves
        terms = list(counts[0] | counts[1])
        if terms:
            yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})

    counted = staged(
        sample.mapInPandas(count, "term string, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "toxic-terms",
    )
    all_texts = counted.where("term = ''").first()
    n_toxic, n_clean = (all_texts["toxic"], all_texts["clean"]) if all_texts else (0, 0)
    share = n_toxic / max(1, n_toxic + n_clean)
    if not 0 < share < 1:
        return [], share
    # How far a term's toxic share stands above the sample's: chance reaches evidence e with probability exp(-e) at most.
    own = (F.col("toxic") + 0.1) / (F.col("toxic") + F.col("clean") + 0.2)
    evidence = F.col("toxic") * F.log(own / share) + F.col("clean") * F.log((1 - own) / (1 - share))
    stars = F.length("term") - F.length(F.rtrim(F.lit("*"), "term"))
    tried = counted.where((F.col("term") != "") & (F.col("toxic") + F.col("clean") >= LEAST_TEXTS)).select("term", stars.alias("kind"), own.alias("own"), evidence.alias("evidence"))
    numbers = {r["kind"]: r["count"] for r in tried.groupBy("kind").count().collect()}
    marks = tried.where((F.col("own") > max(PURE, share)) & (F.col("evidence") > 0)).orderBy(F.desc("evidence"), "term").limit(most).collect()
    return [r["term"] for r in marks if r["evidence"] >= _least_evidence([m["evidence"] for m in marks if m["kind"] == r["kind"]], numbers[r["kind"]])], share


def _least_evidence(found: list[float], tried: int) -> float:
    """The evidence from which at most BY_CHANCE of the terms are expected to be chance (Benjamini-Hochberg).

    ``found`` falls; ``tried`` is the number of terms among which it was found.
    """
    enough = [e for n, e in enumerate(found, 1) if tried * np.exp(-e) <= BY_CHANCE * n]
    return min(enough, default=np.inf)


@dataclass(frozen=True)
class LabelModel:
    """Class share, each voter's chance to speak up in toxic and clean texts, and its share of say."""

    toxic: float
    speaks: np.ndarray  # row 0: in clean texts, row 1: in toxic ones
    say: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of 0/1 votes belongs to a toxic text."""
        spoken = np.log(self.speaks[1] / self.speaks[0]) * self.say
        silent = np.log((1 - self.speaks[1]) / (1 - self.speaks[0])) * self.say
        odds = np.log(self.toxic / (1 - self.toxic)) + votes @ (spoken - silent) + silent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, toxic_share: float, rounds: int = 25) -> LabelModel:
    """Estimate the label model from votes alone by expectation maximisation.

    ``toxic_share`` is where the class share starts.  After each round the
    voters' correlations within the classes are measured; a voter that moves
    with others counts for as much less as it repeats them.
    """
    n, voters = votes.shape
    say = np.ones(voters)
    belief = np.where(votes.any(axis=1), TRUST, toxic_share / 10)
    model = None
    for _ in range(rounds):
        share = float(np.clip(belief.mean(), 1e-4, 0.5))
        weight = np.stack([1 - belief, belief])
        speaks = np.clip((weight @ votes + 0.05) / (weight.sum(axis=1, keepdims=True) + 1), 1e-5, 1 - 1e-5)
        spread = sum((votes - speaks[c]).T @ ((votes - speaks[c]) * weight[c][:, None]) for c in (0, 1)) / n
        deviation = np.sqrt(np.maximum(np.diag(spread), 1e-12))
        together = np.clip(spread / np.outer(deviation, deviation), 0, 1)
        say = 1 / np.where(together > SAME_SAY, together, 0).sum(axis=1).clip(1)
        model = LabelModel(share, speaks, say)
        belief = model.posterior(votes)
    return model


def voter_circles(votes: np.ndarray) -> np.ndarray:
    """A number for each voter, the same for voters linked by speaking up in the same texts."""
    share, together = votes.mean(axis=0), votes.T @ votes
    deviation = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    linked = ((together / len(votes) - np.outer(share, share)) / np.outer(deviation, deviation) > SAME_CIRCLE) & (together > 1)
    np.fill_diagonal(linked, True)
    circle = np.arange(len(share))
    while not np.array_equal(lowest := np.where(linked, circle, len(circle)).min(axis=1), circle):
        circle = lowest
    return circle


def toxic_belief(votes: np.ndarray) -> np.ndarray:
    """Probability that each row of 0/1 votes belongs to a toxic text: that any circle of voters is right to call it so.

    How reliable voters are shows in how three or more of them agree; smaller
    circles are trusted as they are.
    """
    clean = np.ones(len(votes))
    circles = voter_circles(votes)
    for circle in np.unique(circles):
        own = votes[:, circles == circle]
        spoken = own.any(axis=1)
        clean *= 1 - (fit_label_model(own, spoken.mean()).posterior(own) if own.shape[1] > 2 else TRUST * spoken)
    return 1 - clean


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient descent: weights and intercept."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    rate = 4 / max(np.linalg.norm(x, 2) ** 2 / len(x), 1e-9)
    at = old = np.zeros(x.shape[1])
    for step in range(steps):
        ahead = at + step / (step + 3) * (at - old)
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target) / len(x) + penalty * np.r_[ahead[:-1], 0]
        at, old = ahead - rate * slope, at
    return at[:-1], float(at[-1])


def fit_toxicity(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Weights by term and intercept, from a bounded labelled sample (text, label).

    Without any term that marks toxic texts, every document gets their share.
    """
    family = F.pandas_udf(lambda texts: pd.Series([_family(t) for t in texts], dtype="int64"), "bigint")
    unlike = staged(sample.withColumn("family", family("text")).dropDuplicates(["family", "label"]).select("text", "label"), "toxic-sample")
    terms, share = mine_terms(unlike)
    if not terms:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return {}, float(np.log(share / (1 - share)))
    place = {t: i for i, t in enumerate(terms)}
    spoken = F.pandas_udf(lambda texts: pd.Series([[place[t] for t in terms_of(x) & place.keys()] for x in texts], dtype=object), "array<int>")
    rows = unlike.select(spoken("text").alias("votes")).collect()  # bounded by the sample's rows and the number of terms
    votes = np.zeros((len(rows), len(terms)))
    for i, row in enumerate(rows):
        votes[i, row["votes"]] = 1
    weights, intercept = fit_linear(votes, toxic_belief(votes))
    return dict(zip(terms, weights.tolist())), intercept


def score_toxicity(documents: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """(doc_id, score) of every document; a null or empty text has no term and the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [sum(weights[t] for t in sorted(terms_of(text) & weights.keys())) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + intercept, -30, 30))))

    return documents.select("doc_id", score("text").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of the rows that are not held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sample = labelled_sample(documents, read_corpus_table(spark, data_dir, "labels"), "toxic", SAMPLE_ROWS)
    scored = score_toxicity(documents, *fit_toxicity(sample))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
