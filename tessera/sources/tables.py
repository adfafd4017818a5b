"""Access to the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; callers select columns so the scan prunes the rest."""
    return spark.read.parquet(table_path(tables_dir, name))
