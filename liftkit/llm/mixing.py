"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents.  A document leaves its queue
at a virtual finish time: the words of its source up to and including it,
divided by the source's target.  Serving all queues in that order keeps every
source at its share at any moment; the mix is the order's beginning up to the
total budget.  A source whose target exceeds its size is queued again, up to
``MOST_REPEATS`` times in all.

Running sums never gather a source in one task: rows are dealt by ranges of the
sort key, summed up inside each range, and shifted by the sums of the ranges
before.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftkit.llm.corpus import read_corpus_table, staged

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHUFFLE_SEED = 7
WORD = r"[^\x20\x09-\x0D]+"
BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target): words each source gives to the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total of all sizes.  A target stops at ``most`` times its source's size;
    the excess is shared again by weight among the others until none is above.
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    by_name = [F.col("source").isNull(), F.col("source")]
    dealt = staged(totals.repartitionByRange(*by_name).withColumn("part", F.spark_partition_id()), "sources")
    parts = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    first = parts.select("part", F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(*BEFORE)), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*by_name)) + F.col("first") - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = staged(dealt.join(first, "part").select("source", "source_size", weight.alias("weight")), "source-weights")
    cap = F.col("source_size") * float(most)
    share, capped = 0.0, -1
    while True:  # the share per weight only grows, so each pass settles sources for good
        full = cap <= F.col("weight") * share
        total, full_words, open_weight, n_full = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n_full == capped or not open_weight:
            break
        capped, share = n_full, ((total or 0) - (full_words or 0.0)) / open_weight
    target = F.least(cap, F.col("weight") * share) if open_weight else cap
    return weighed.select("source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, order: list[Column], value: str, by: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the same ``by`` up to each row.

    ``order`` must leave no ties between rows that differ in ``value``.
    """
    keys = [*[F.col(c) for c in by], *order]
    # Written once, so that the ranges are the same whenever they are read.
    dealt = staged(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "ranges")
    sums = dealt.groupBy("part", *by).agg(F.sum(value).alias("part_sum"))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(*BEFORE)
    offsets = sums.select(F.col("part").alias("p"), *[F.col(c).alias(f"by_{c}") for c in by], F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("offset"))
    same = F.col("part") == F.col("p")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"by_{c}"))
    inside = Window.partitionBy("part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("inside", F.sum(value).over(inside))
    return summed.join(offsets, same).withColumn(name, F.col("inside") + F.col("offset")).select(*rows.columns, name)


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SHUFFLE_SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for rows of (doc_id, source, size).

    ``copies`` says how often the mix takes the document and ``taken`` how many
    words that makes.  The mix has at most as many words as all documents.  An
    empty document adds nothing and is never taken.  The shuffle within a source
    is a hash of the doc_id and ``seed``, so reruns agree.
    """
    sizes = staged(sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, most), "targets")
    shuffled = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    queue = running_total(sizes, shuffled, "size", ["source"], "upto")
    named = targets.withColumnRenamed("source", "name")
    queue = queue.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    finish = (F.col("upto") + F.col("turn") * F.col("source_size")) / F.col("target")
    turns = queue.where("size > 0").withColumn("turn", F.explode(F.array(*[F.lit(i) for i in range(most)])))
    served = turns.select("doc_id", "source", "upto", "size", "turn", finish.alias("finish"))
    order = [F.col(c) for c in ("finish", "source", "upto", "doc_id", "turn")]
    mixed = running_total(served, order, "size", [], "served")
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Documents that tie in every part of the order are equal, and share one entry here.
    last = mixed.where(F.col("served") <= budget).agg(F.max(F.struct(*order))).first()[0]
    copies = F.lit(0)
    if last is not None:
        end = F.struct(*[F.lit(last[c]).cast(served.schema[c].dataType).alias(c) for c in last.asDict()])
        for turn in range(most):
            here = F.struct(
                ((F.col("upto") + turn * F.col("source_size")) / F.col("target")).alias("finish"),
                "source", "upto", "doc_id", F.lit(turn).alias("turn"),
            )
            copies = copies + F.when((F.col("size") > 0) & (here <= end), 1).otherwise(0)
    return queue.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its source's target asks for, 0 to 3 times.

    In every turn the mix takes a beginning of each source's shuffled order, so one
    place per source and turn, where it stops, decides for all documents without
    moving a text.  The order is a hash of doc_id, source and text.  Rows equal in
    all three tie; where the mix stops among them, it takes as many as it needs.
    """
    content = F.xxhash64("doc_id", "source", "text")
    sizes = documents.select(content.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    place = F.struct(F.xxhash64("doc_id", F.lit(SHUFFLE_SEED)).alias("order"), F.col("doc_id").alias("content"))
    mixed = staged(mix_sources(sizes).select("source", place.alias("place"), "copies").where("copies > 0"), "mix")
    ends = [F.max(F.when(F.col("copies") > turn, F.col("place"))) for turn in range(MOST_REPEATS)]
    stops = staged(mixed.groupBy(F.col("source").alias("name")).agg(F.array(*ends).alias("stops")), "mix-stops")

    here = F.struct(F.xxhash64(content, F.lit(SHUFFLE_SEED)).alias("order"), content.alias("content"))
    rows = documents.where(F.coalesce(F.col("text").rlike(WORD), F.lit(False))).select("source", F.struct(*documents.columns).alias("row"), here.alias("place"))
    rows = rows.join(stops, F.col("source").eqNullSafe(F.col("name")))
    at_stop = F.exists("stops", lambda stop: stop.eqNullSafe(F.col("place")))
    copies = F.size(F.filter("stops", lambda stop: stop > F.col("place")))
    clear = rows.where(~at_stop & (copies > 0)).select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")
    # At most one document, and its copies, per source and turn.
    needed = mixed.join(stops, F.col("source").eqNullSafe(F.col("name"))).where(at_stop).groupBy("place").agg(F.sum("copies").alias("needed"))
    last = rows.where(at_stop).groupBy("place").agg(F.first("row").alias("row")).join(needed, "place")
    return clear.unionByName(last.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "needed"))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixed = mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
