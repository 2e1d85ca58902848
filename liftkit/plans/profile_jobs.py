"""Profiling and data-check jobs over the input tables."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftkit.operators import checks, profiling
from liftkit.plans.feature_jobs import min_transaction_values
from liftkit.plans.model_jobs import missing_client_records
from liftkit.session import checkpoint_root, fresh_work_dir
from liftkit.sources import tables
from liftkit.sources.schemas import SCHEMAS

# Line-level columns whose distributions are profiled.
LINE_DISTRIBUTIONS = ("express_points_received", "regular_points_spent", "express_points_spent", "trn_sum_from_iss")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each input table."""
    parts = [checks.table_shape(spark.read.parquet(tables.table_path(data_dir, name)), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def transaction_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose lines disagree on values meant to be constant."""
    return checks.inconsistent_transactions(tables.purchases(spark, data_dir))


def lines_of_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines whose client id matches no client record."""
    return checks.lines_of_unknown_clients(tables.purchases(spark, data_dir), tables.clients(spark, data_dir))


def labelled_clients_without_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled or test client ids without a client record."""
    return missing_client_records(spark, data_dir)


def clients_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who have no purchase line at all."""
    return checks.clients_without_purchases(tables.clients(spark, data_dir), tables.purchases(spark, data_dir))


def narrowing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = []
    for name in SCHEMAS:
        plan = profiling.narrowing_plan(tables.read_table(spark, data_dir, name), name)
        if plan is not None:
            plans.append(plan)
    return reduce(DataFrame.unionByName, plans)


def input_narrowing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and narrowest type of each numeric input column, with bytes before and after."""
    return narrowing_report(spark, data_dir)


def narrowing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of numeric columns before and after narrowing, per table."""
    return profiling.savings(narrowing_report(spark, data_dir))


def narrowed_input_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the inputs with every numeric column in its narrowest type; report which values this changed.

    The copies land in ``out_dir`` as ``<name>.parquet``; existing tables there
    are never replaced.
    """
    out_dir = out_dir or fresh_work_dir(spark, "narrowed-inputs")
    reports = []
    for name in SCHEMAS:
        table = tables.read_table(spark, data_dir, name)
        plan = profiling.narrowing_plan(table, name)
        narrowed = table if plan is None else profiling.narrow_types(table, plan)
        narrowed.write.parquet(tables.table_path(out_dir, name))
        if plan is not None:
            reports.append(profiling.narrowing_changes(table, narrowed, name))
    return reduce(DataFrame.unionByName, reports)


def distribution_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the eight profiled distributions.

    Written once through a checkpoint, since stats, bins and kernel sums all
    read it.
    """
    purchases = tables.purchases(spark, data_dir)
    per_client = purchases.groupBy("client_id").agg(F.count(F.lit(1)).alias("lines_per_client"))
    per_client = per_client.withColumn("log_lines_per_client", F.ln("lines_per_client"))
    minimum = min_transaction_values(purchases).select(
        F.col("min_purchase_sum").alias("min_transaction_value"),
        F.col("log_min_purchase_sum").alias("log_min_transaction_value"),
    )
    values = (
        profiling.stacked(per_client, ["lines_per_client", "log_lines_per_client"])
        .unionByName(profiling.stacked(minimum, ["min_transaction_value", "log_min_transaction_value"]))
        .unionByName(profiling.stacked(purchases, list(LINE_DISTRIBUTIONS)))
    )
    checkpoint_root(spark)
    return profiling.frequencies(values).checkpoint(eager=True)


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned distributions of eight purchase quantities with automatic bin counts."""
    freq = distribution_frequencies(spark, data_dir)
    layout = profiling.bin_layout(profiling.distribution_stats(freq))
    return profiling.histogram(freq, layout)


def distribution_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density estimates of the eight distributions on a 100-point grid."""
    freq = distribution_frequencies(spark, data_dir)
    return profiling.density_curves(freq, profiling.distribution_stats(freq))


def first_lines(purchases: DataFrame, limit: int = 200_000) -> DataFrame:
    """The first ``limit`` rows in stored order: files by name, rows by position.

    Files are counted one after the other, which takes only their footers, until
    they hold enough rows; later files are never opened.
    """
    stored = purchases.sparkSession.read.schema(purchases.schema)
    needed, missing = [], limit
    for file in sorted(unquote(f) for f in purchases.inputFiles()):
        if missing <= 0:
            break
        rows = stored.parquet(file).withColumn("_row", F.col("_metadata.row_index")).where(F.col("_row") < missing)
        needed.append(rows.withColumn("_file", F.lit(len(needed))))
        missing -= stored.parquet(file).count()
    if not needed:
        return purchases.limit(0)
    return reduce(DataFrame.unionByName, needed).orderBy("_file", "_row").drop("_file", "_row")


def purchases_first_lines(spark: SparkSession, data_dir: str, limit: int = 200_000) -> DataFrame:
    """The first 200,000 purchase lines in stored order, for quick exploration."""
    return first_lines(tables.purchases(spark, data_dir), limit)
