"""Key-value tables: keying records, projecting either side, and whole-table reductions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, key: Column, key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Pair a derived key with the whole record: ``key, value struct<...>``."""
    return df.select(key.alias(key_name), F.struct(*[F.col(c) for c in df.columns]).alias(value_name))


def keys(pairs: DataFrame, key_name: str = "key") -> DataFrame:
    return pairs.select(key_name)


def values(pairs: DataFrame, value_name: str = "value") -> DataFrame:
    """The records of a keyed table, unpacked back into columns."""
    return pairs.select(f"{value_name}.*")


def map_values(pairs: DataFrame, fn: Callable[[Column], Column], value_name: str = "value") -> DataFrame:
    """Change every value with ``fn`` and keep the keys."""
    return pairs.withColumn(value_name, fn(F.col(value_name)))


_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max, "product": F.product, "count": F.count}


def reduce_all(df: DataFrame, column: str, how: str) -> DataFrame:
    """One-row reduction of ``column`` over the whole table (``sum``, ``min``, ``max``, ``product``, ``count``).

    Built-in aggregates reduce each task's rows first and merge the partial
    results, so no task sees the whole table.  ``product`` returns a double.
    """
    return df.agg(_REDUCERS[how](F.col(column)).alias(how))
