"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftkit.session import staged


def exact_quantiles(frequencies: DataFrame, by: list[str], probabilities: tuple[float, ...]) -> DataFrame:
    """Add up ``frequencies`` to one row per group with its ``quantiles``, an array in the order of ``probabilities``.

    ``frequencies`` has the columns ``by`` (never null), ``value`` (never null)
    and ``weight``, with every value once per group.  The quantile q of m values in
    ascending order lies at position q * (m - 1), interpolated linearly.

    The rows are dealt by range, so a group spreads over as many tasks as it
    needs.  The ranges' total weights tell which of them hold the wanted
    positions, and only these are counted through.
    """
    dealt = staged(frequencies.repartitionByRange(*by, "value").select(*by, "value", "weight", F.spark_partition_id().alias("_range")), "quantile-ranges")
    group = Window.partitionBy(*by)
    ranges = (
        dealt.groupBy(*by, "_range").agg(F.sum("weight").alias("_weight"))
        .withColumn("_end", F.sum("_weight").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_weight"))
        .withColumn("_size", F.sum("_weight").over(group))
    )

    def position(probability: float) -> Column:
        return F.lit(float(probability)) * (F.col("_size") - 1)

    def within(places: Column, start: Column, end: Column) -> Column:
        return F.filter(places, lambda place: (place >= start) & (place < end))

    places = F.array_distinct(F.array(*[side(position(p)) for p in probabilities for side in (F.floor, F.ceil)]))
    wanted = ranges.select(*by, "_range", "_start", "_size", within(places, F.col("_start"), F.col("_end")).alias("_places"))
    counted = dealt.join(wanted.where(F.size("_places") > 0), [*by, "_range"]).withColumn(
        "_end", F.col("_start") + F.sum("weight").over(Window.partitionBy(*by, "_range").orderBy("value"))
    )
    found = counted.select(*by, "_size", "value", F.explode(within(F.col("_places"), F.col("_end") - F.col("weight"), F.col("_end"))).alias("_place"))
    # At most two places per probability and group.
    values = found.groupBy(*by, "_size").agg(F.map_from_entries(F.collect_list(F.struct("_place", "value"))).alias("_values"))

    def quantile(probability: float) -> Column:
        at = position(probability)
        low, high = F.col("_values")[F.floor(at)], F.col("_values")[F.ceil(at)]
        return low + (high - low) * (at - F.floor(at))

    return values.select(*by, F.array(*map(quantile, probabilities)).alias("quantiles"))
