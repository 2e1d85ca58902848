"""Readers for the input tables.

Every reader takes the folder that holds ``<name>.parquet`` (a file or a
directory of part files) and applies the declared schema, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftkit.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loyalty_clients")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def uplift_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uplift_train")


def uplift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uplift_test")


def all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five inputs, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in SCHEMAS}
