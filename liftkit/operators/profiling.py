"""Data profiling as Spark jobs: type narrowing, histograms and density curves.

Narrowing finds each numeric column's range in one aggregation per table and
picks the narrowest type that holds it, with strict bounds.

Distributions are reduced to a frequency table ``(distribution, value,
weight)`` first, so binning and kernel sums work on distinct values rather
than on every line; partial aggregation builds that table without moving
repeated values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.operators.quantiles import exact_quantiles

# Byte widths of the Spark types a numeric column can hold or be narrowed to.
TYPE_WIDTH = {"byte": 1, "short": 2, "int": 4, "long": 8, "float": 4, "double": 8}
# Strict integer bounds of each narrow type (touching a bound moves up a type).
INT_BOUNDS = (("byte", -128, 127), ("short", -32768, 32767), ("int", -2147483648, 2147483647))
FLOAT_MAX = 3.4028235e38

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(column, current type name) for the integer and floating columns of ``df``."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, INTEGRAL + FRACTIONAL):
            out.append((field.name, field.dataType.simpleString().replace("tinyint", "byte").replace("smallint", "short").replace("bigint", "long")))
    return out


def narrow_type(kind: str, min_col: Column, max_col: Column) -> Column:
    """The narrowest type name holding [min, max]; all-NULL keeps its type."""
    if kind in ("float", "double"):
        fits = (min_col > F.lit(-FLOAT_MAX)) & (max_col < F.lit(FLOAT_MAX))
        return F.when(min_col.isNull(), F.lit(kind)).when(fits, F.lit("float")).otherwise(F.lit("double"))
    expr = F.when(min_col.isNull(), F.lit(kind))
    for name, lo, hi in INT_BOUNDS:
        expr = expr.when((min_col > F.lit(lo)) & (max_col < F.lit(hi)), F.lit(name))
    return expr.otherwise(F.lit("long"))


def narrowing_plan(df: DataFrame, table_name: str) -> DataFrame | None:
    """One row per numeric column: range, narrowest type and bytes before and after."""
    cols = numeric_columns(df)
    if not cols:
        return None
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, _ in cols:
        aggs += [F.min(name).cast(T.DoubleType()).alias(f"{name}__min"), F.max(name).cast(T.DoubleType()).alias(f"{name}__max")]
    ranges = df.agg(*aggs)
    rows = []
    for name, kind in cols:
        lo, hi = F.col(f"{name}__min"), F.col(f"{name}__max")
        chosen = narrow_type(kind, lo, hi)
        width_after = F.create_map(*[x for k, w in TYPE_WIDTH.items() for x in (F.lit(k), F.lit(w))])[chosen]
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                chosen.alias("narrow_type"),
                (F.col("_rows") * F.lit(TYPE_WIDTH[kind])).cast(T.LongType()).alias("bytes_before"),
                (F.col("_rows") * width_after).cast(T.LongType()).alias("bytes_after"),
            )
        )
    return ranges.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def narrow_types(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast ``df`` to the types chosen by ``plan`` (one small collect of the plan)."""
    chosen = {r["column_name"]: r["narrow_type"] for r in plan.select("column_name", "narrow_type").collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def narrowing_changes(df: DataFrame, narrowed: DataFrame, table_name: str) -> DataFrame:
    """Per numeric column of ``df``: its type in ``narrowed``, rows, nulls and values that the new type cannot hold exactly."""
    stored = dict(numeric_columns(narrowed))
    columns = [name for name, _ in numeric_columns(df)]

    def changed(name: str) -> Column:
        back = F.col(name).cast(stored[name]).cast(df.schema[name].dataType)
        return F.count_if(back != F.col(name))

    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.struct(F.count(name).alias("known"), changed(name).alias("changed")) for name in columns]).alias("counts"),
    )
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(stored[name]).alias("stored_type"),
            F.col("rows"),
            (F.col("rows") - F.col("counts")[i]["known"]).alias("nulls"),
            F.col("counts")[i]["changed"].alias("changed_values"),
        )
        for i, name in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def savings(plan: DataFrame) -> DataFrame:
    """Bytes before and after narrowing per table, and the share saved."""
    totals = plan.groupBy("table_name").agg(
        F.sum("bytes_before").alias("bytes_before"), F.sum("bytes_after").alias("bytes_after")
    )
    saved = F.when(
        F.col("bytes_before") > 0,
        F.lit(100.0) * (F.col("bytes_before") - F.col("bytes_after")) / F.col("bytes_before"),
    )
    return totals.withColumn("saved_pct", saved)


# ---------------------------------------------------------------------------
# Distributions


def stacked(df: DataFrame, columns: list[str], name_col: str = "distribution") -> DataFrame:
    """Long format (distribution, value) of several columns, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(T.DoubleType()).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def frequencies(values: DataFrame) -> DataFrame:
    """(distribution, value, weight): how often each value occurs."""
    return values.groupBy("distribution", "value").agg(F.count(F.lit(1)).alias("weight"))


def distribution_stats(freq: DataFrame) -> DataFrame:
    """Per distribution: n, min, max, quartiles (linear interpolation) and sample deviation."""
    per = freq.groupBy("distribution").agg(
        F.sum("weight").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum(F.col("value") * F.col("weight")).alias("_sum"),
    )
    mean = F.col("_sum") / F.col("n")
    with_mean = per.withColumn("mean", mean)
    dev = freq.join(F.broadcast(with_mean.select("distribution", "mean")), "distribution").groupBy("distribution").agg(
        F.sum(F.col("weight") * (F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))).alias("_ss")
    )
    out = with_mean.join(dev, "distribution").join(exact_quantiles(freq, ["distribution"], (0.25, 0.75)), "distribution")
    std = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - F.lit(1))))
    return out.select(
        "distribution", "n", "min", "max",
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"),
        std.alias("std"),
    )


def bin_layout(stats: DataFrame, max_bins: int = 50) -> DataFrame:
    """Bin count and edges per distribution (Freedman-Diaconis, capped).

    bins = 1 for fewer than 2 values; otherwise h = 2 * IQR / n^(1/3) and
    bins = ceil((max - min) / h) when h > 0, else floor(sqrt(n)); at most
    ``max_bins``.  Edges span [min, max], or [min - 0.5, max + 0.5] when equal.
    """
    n = F.col("n").cast(T.DoubleType())
    h = F.lit(2.0) * (F.col("q3") - F.col("q1")) / F.pow(n, F.lit(1.0 / 3.0))
    raw = (
        F.when(F.col("n") < 2, F.lit(1))
        .when(h > 0, F.ceil((F.col("max") - F.col("min")) / h))
        .otherwise(F.floor(F.sqrt(n)))
    )
    bins = F.least(F.greatest(raw, F.lit(1)), F.lit(max_bins)).cast(T.IntegerType())
    equal = F.col("max") == F.col("min")
    return stats.select(
        "distribution",
        bins.alias("bins"),
        F.when(equal, F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
        F.when(equal, F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"),
    )


def histogram(freq: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per distribution and bin (zero counts included)."""
    span = F.col("hi") - F.col("lo")
    index = F.least(
        F.floor((F.col("value") - F.col("lo")) * F.col("bins") / span) + F.lit(1), F.col("bins")
    ).cast(T.IntegerType())
    # The layout holds one row per distribution, so broadcasting it is bounded.
    counted = (
        freq.join(F.broadcast(layout), "distribution")
        .groupBy("distribution", index.alias("bin"))
        .agg(F.sum("weight").alias("count"))
    )
    grid = layout.select("distribution", "bins", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.join(counted, ["distribution", "bin"], "left").select(
        "distribution",
        F.col("bin").cast(T.IntegerType()).alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0).cast(T.LongType())).alias("count"),
    )


def density_curves(freq: DataFrame, stats: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points.

    Bandwidth h = s * n^(-1/5) (sample deviation s); the grid runs from
    min - 3h to max + 3h.  Distributions with s = 0 or fewer than 2 values get
    no rows.  Each distinct value contributes weight * kernel to each of the
    fixed number of grid points, so the fan-out per value is bounded.
    """
    usable = stats.where((F.col("n") >= 2) & (F.col("std") > 0))
    h = F.col("std") * F.pow(F.col("n").cast(T.DoubleType()), F.lit(-0.2))
    params = usable.select("distribution", "n", "min", "max", h.alias("h"))
    step = (F.col("max") - F.col("min") + F.lit(6.0) * F.col("h")) / F.lit(points - 1)
    grid = params.select(
        "distribution", "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "_j"),
        F.col("min"), step.alias("_step"),
    ).select(
        "distribution", "n", "h",
        (F.col("_j") + 1).cast(T.IntegerType()).alias("point"),
        (F.col("min") - F.lit(3.0) * F.col("h") + F.col("_j") * F.col("_step")).alias("x"),
    )
    # The grid has ``points`` rows per distribution: a bounded broadcast.
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("weight") * F.exp(F.lit(-0.5) * z * z)
    sums = freq.join(F.broadcast(grid), "distribution").groupBy("distribution", "point", "x", "n", "h").agg(
        F.sum(kernel).alias("_k")
    )
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return sums.select("distribution", "point", "x", (F.col("_k") / norm).alias("density"))
