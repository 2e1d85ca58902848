"""Exact rankings, the hold-out split and uplift at k.

Ranking a whole treatment arm with a window function would move the arm into
one task.  ``rank_within`` instead range-partitions the rows on the sort key
(Spark samples the boundaries), sorts each partition, numbers rows inside each
partition and adds the number of rows of the same group held by all earlier
partitions.  Only one row per (partition, group) is broadcast back to the
rows, so the result is exact and the work stays spread out however large an
arm is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.functions.expressions import hash_rank_key
from liftkit.session import checkpoint_root

TREATED, CONTROL = 1, 0


def rank_within(
    df: DataFrame,
    order: list[Column],
    by: list[str] | tuple[str, ...] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the exact 1-based position of each row within its ``by`` group.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be repeatable.  With ``size_col`` the group's row count is
    added too.
    """
    by = list(by)
    keys = [F.col(c) for c in by]
    checkpoint_root(df.sparkSession)
    # Partition ids and sequence numbers are read twice below (for the spans
    # and for the rows themselves).  A reliable checkpoint fixes them once, so
    # both reads see the same range boundaries and partition contents even if
    # an executor is lost and the rows are recomputed.
    positioned = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (partition, group): bounded by partitions x groups.
    spans = positioned.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0).cast(T.LongType())))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_rows").over(Window.partitionBy(*by)))
    offsets = offsets.drop("_rows")
    renamed = offsets.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        "_offset",
        "_first",
        *([size_col] if size_col else []),
    )
    cond = [positioned["_part"] == renamed["_o_part"]] + [
        positioned[c].eqNullSafe(renamed[f"_o_{c}"]) for c in by
    ]
    joined = positioned.join(F.broadcast(renamed), reduce(lambda a, b: a & b, cond), "inner")
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1))
    return ranked.drop("_part", "_seq", "_o_part", *[f"_o_{c}" for c in by], "_offset", "_first")


# ---------------------------------------------------------------------------
# Hold-out split


def holdout_split(
    labelled: DataFrame,
    key: str = "client_id",
    valid_share: float = 0.3,
    salt: str = "123",
) -> DataFrame:
    """Label each row 'learn' or 'valid'.

    The hold-out part is the ``ceil(valid_share * n)`` rows with the smallest
    MD5-based key hash (ties by key), so it depends only on the keys: not on
    row order, partitioning, time zone or run.
    """
    hashed = labelled.withColumn("_h", hash_rank_key(key, salt))
    ranked = rank_within(hashed, [F.col("_h").asc(), F.col(key).asc()], rank_col="_pos", size_col="_n")
    valid_rows = F.ceil(F.col("_n").cast(T.DoubleType()) * F.lit(float(valid_share)))
    part = F.when(F.col("_pos") <= valid_rows, F.lit("valid")).otherwise(F.lit("learn"))
    return ranked.withColumn("part", part).drop("_h", "_pos", "_n")


# ---------------------------------------------------------------------------
# Uplift at k


def rank_arms(
    scored: DataFrame,
    score_col: str = "score",
    treatment_col: str = "treatment_flg",
    key_col: str = "client_id",
) -> DataFrame:
    """Rank rows by score (descending, NULL last, ties by key) within each arm.

    Rows whose treatment is neither 1 nor 0 belong to no arm and are dropped.
    Adds ``arm_rank`` and ``arm_size``.
    """
    arms = scored.where(F.col(treatment_col).isin(TREATED, CONTROL))
    order = [F.col(score_col).desc_nulls_last(), F.col(key_col).asc()]
    return rank_within(arms, order, by=[treatment_col], rank_col="arm_rank", size_col="arm_size")


def taken(rate: float) -> Column:
    """Rows an arm contributes at a rate: floor(arm size * rate), in doubles."""
    return F.floor(F.col("arm_size").cast(T.DoubleType()) * F.lit(float(rate)))


def top_fraction_per_arm(
    scored: DataFrame,
    rate: float = 0.3,
    score_col: str = "score",
    treatment_col: str = "treatment_flg",
    key_col: str = "client_id",
) -> DataFrame:
    """The first floor(n_arm * rate) rows of each arm by score."""
    ranked = rank_arms(scored, score_col, treatment_col, key_col)
    return ranked.where(F.col("arm_rank") <= taken(rate)).drop("arm_size")


def uplift_at_rates(
    scored: DataFrame,
    rates: list[float] | tuple[float, ...],
    score_col: str = "score",
    treatment_col: str = "treatment_flg",
    target_col: str = "target",
    key_col: str = "client_id",
) -> DataFrame:
    """Uplift at each rate: mean target of each arm's top rows, treated minus control.

    One row per rate with rows taken and mean response per arm (NULL when an
    arm takes no row) and their difference.  All rates share one ranking pass
    and one aggregation.
    """
    ranked = rank_arms(scored, score_col, treatment_col, key_col)
    aggs = []
    for i, rate in enumerate(rates):
        inside = F.col("arm_rank") <= taken(rate)
        aggs += [
            F.count_if(inside).alias(f"_taken_{i}"),
            F.sum(F.when(inside, F.col(target_col).cast(T.DoubleType()))).alias(f"_hits_{i}"),
        ]
    per_arm = ranked.groupBy(treatment_col).agg(*aggs)
    long = per_arm.select(
        F.col(treatment_col).alias("_arm"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(rate)).alias("rate"),
                        F.col(f"_taken_{i}").alias("taken"),
                        F.col(f"_hits_{i}").alias("hits"),
                    )
                    for i, rate in enumerate(rates)
                ]
            )
        ).alias("_r"),
    ).select("_arm", "_r.*")

    def arm_value(arm: int, col: str) -> Column:
        return F.max(F.when(F.col("_arm") == arm, F.col(col)))

    grid = scored.sparkSession.createDataFrame([(float(r),) for r in rates], "rate double")
    wide = grid.join(
        long.groupBy("rate").agg(
            arm_value(TREATED, "taken").alias("treated_taken"),
            arm_value(CONTROL, "taken").alias("control_taken"),
            arm_value(TREATED, "hits").alias("_t_hits"),
            arm_value(CONTROL, "hits").alias("_c_hits"),
        ),
        "rate",
        "left",
    )
    zero = F.lit(0).cast(T.LongType())
    treated_taken = F.coalesce(F.col("treated_taken"), zero)
    control_taken = F.coalesce(F.col("control_taken"), zero)
    treated_resp = F.when(treated_taken > 0, F.col("_t_hits") / treated_taken)
    control_resp = F.when(control_taken > 0, F.col("_c_hits") / control_taken)
    return wide.select(
        "rate",
        treated_taken.alias("treated_taken"),
        control_taken.alias("control_taken"),
        treated_resp.alias("treated_response"),
        control_resp.alias("control_response"),
        (treated_resp - control_resp).alias("uplift"),
    )


def uplift_at_k(
    scored: DataFrame,
    rate: float = 0.3,
    score_col: str = "score",
    treatment_col: str = "treatment_flg",
    target_col: str = "target",
    key_col: str = "client_id",
) -> DataFrame:
    """Uplift at one rate (one row)."""
    return uplift_at_rates(scored, [rate], score_col, treatment_col, target_col, key_col).drop("rate")


def uplift_at_k_by_score(
    scored: DataFrame,
    scores: dict[int, str],
    rate: float = 0.3,
    treatment_col: str = "treatment_flg",
    target_col: str = "target",
    key_col: str = "client_id",
) -> dict[int, float | None]:
    """Uplift at one rate for several score columns, ranked together in one pass.

    ``scores`` names the column of each result; one row per entry reaches the driver.
    """
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("ranking"), F.col(c).alias("score")) for k, c in scores.items()]))
    arms = scored.where(F.col(treatment_col).isin(TREATED, CONTROL)).select(key_col, treatment_col, target_col, each.alias("_s"))
    long = arms.select(key_col, treatment_col, target_col, "_s.*")
    order = [F.col("score").desc_nulls_last(), F.col(key_col).asc()]
    ranked = rank_within(long, order, by=["ranking", treatment_col], rank_col="arm_rank", size_col="arm_size")
    target = F.col(target_col).cast(T.DoubleType())
    top = ranked.where(F.col("arm_rank") <= taken(rate)).groupBy("ranking").agg(
        (F.avg(F.when(F.col(treatment_col) == TREATED, target)) - F.avg(F.when(F.col(treatment_col) == CONTROL, target))).alias("uplift")
    )
    found = {r["ranking"]: r["uplift"] for r in top.collect()}
    return {k: found.get(k) for k in scores}


def treatment_effect(labelled: DataFrame, treatment_col: str = "treatment_flg", target_col: str = "target") -> DataFrame:
    """Response rate of each arm and their difference, over all rows (uplift at rate 1)."""
    treated = F.col(treatment_col) == TREATED
    control = F.col(treatment_col) == CONTROL
    target = F.col(target_col).cast(T.DoubleType())
    out = labelled.agg(
        F.count_if(treated).alias("treated_clients"),
        F.count_if(control).alias("control_clients"),
        F.avg(F.when(treated, target)).alias("treated_rate"),
        F.avg(F.when(control, target)).alias("control_rate"),
    )
    return out.withColumn("difference", F.col("treated_rate") - F.col("control_rate"))
