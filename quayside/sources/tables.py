"""Readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))
