"""Explicit partitioning by a key and a profile of the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def modulo_partition(key: Column, n: int) -> Column:
    """``key mod n`` taken non-negative, so always 0 to n - 1."""
    return F.pmod(key, F.lit(n)).cast("int")


def partition_by_key(df: DataFrame, partition: Column, n: int) -> DataFrame:
    """Place each row in the partition given by ``partition`` (0 to n - 1).

    ``repartitionById`` uses the value as the partition number directly, so
    partition ``p`` holds exactly the rows with value ``p`` (hash
    partitioning on the value would mix them).
    """
    return df.repartitionById(n, partition)


def partition_profile(df: DataFrame, partition: str, key: str) -> DataFrame:
    """Rows, distinct keys and key range per partition value."""
    return df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct(key).alias("distinct_users"),
        F.min(key).alias("min_user"),
        F.max(key).alias("max_user"))
