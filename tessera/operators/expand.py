"""User functions that turn one row into many."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_rows(df: DataFrame, keep: list[str], value: str, fn: Callable[[object], Iterable[tuple]],
                schema: str) -> DataFrame:
    """Columns ``keep`` of ``df`` beside every row that ``fn`` gives for ``value``.

    ``fn`` gets one value, null included, and returns any number of tuples of
    ``schema``; a row for which it returns none disappears.  It runs as a table
    function in a lateral join, so nothing is shuffled.
    """

    class Rows:
        def eval(self, value):
            yield from fn(value)

    table = F.udtf(Rows, returnType=schema)
    return df.select(*keep, F.col(value).alias("_value")).lateralJoin(table(F.col("_value").outer())).drop("_value")
