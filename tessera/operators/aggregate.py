"""Keyed reductions, value lists and cogroups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_by_key_int(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Integer mean per key: exact 64-bit sum ``div`` count, truncated toward zero."""
    return (df.groupBy(key)
            .agg(F.sum(F.col(value).cast("bigint")).alias("_s"), F.count(value).alias("_n"))
            .select(key, F.expr("_s div _n").alias(out)))


def value_runs(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, ascending ``(value, copies)`` pairs.

    Rows are first counted per key and value, a map-side combined
    aggregation, so a key holding a large share of the rows sends only its
    distinct values through the second shuffle.
    """
    return (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "copies"))).alias("runs")))


def expand_runs(runs: Column) -> Column:
    """The sorted value list, with duplicates, from ``(v, copies)`` runs."""
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["v"], r["copies"].cast("int"))))


def sorted_values(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """All values of each key, duplicates kept, ascending, as one array."""
    return value_runs(df, keys, value).select(*keys, expand_runs(F.col("runs")).alias(out))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str, left_out: str, right_out: str) -> DataFrame:
    """For each key on either side, both sides' value lists (empty, never null).

    Each side is reduced to sorted value runs before the full outer join, so
    the join sees one row per key and side.
    """
    lv = sorted_values(left, [key], left_value, left_out)
    rv = sorted_values(right, [key], right_value, right_out)
    empty = F.array()
    joined = lv.join(rv, key, "full_outer")
    return joined.select(
        key,
        F.coalesce(F.col(left_out), empty.cast(lv.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), empty.cast(rv.schema[right_out].dataType)).alias(right_out))


def number_copies(df: DataFrame, cols: list[str], out: str = "copy", chunk: int = 1 << 16) -> DataFrame:
    """Rows of ``df`` projected to ``cols``, each copy of a repeated row numbered 1, 2, ...

    Equal rows are interchangeable, so numbering them gives every copy a
    stable identity that does not depend on partitioning.  Rows are counted
    per distinct value first; the copies are generated back in chunks of at
    most ``chunk`` that are spread over tasks, so a value repeated a very
    large number of times is not expanded by a single task.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counts.select(*cols, "_copies", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk).cast("bigint"))).alias("_chunk"))
    spread = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(out))


#: Keys whose partial results one task holds at a time.
PARTIAL_KEYS = 100_000


def reduce_by_key_with(df: DataFrame, key: str, value: str, reduce, value_type: str) -> DataFrame:
    """Reduce each key's values with a Python function ``reduce(a, b)``.

    The reduction runs in two steps like a map-side combine: every task folds
    its rows per key, and only those partial results are shuffled by key and
    folded again.  A task passes its results on whenever it holds
    ``PARTIAL_KEYS`` keys, so its memory is bounded.  ``reduce`` must be
    associative and commutative; it gets plain Python values, so large
    integers stay exact beside nulls.  Built-in aggregates are faster; this is
    the route for reductions they lack.
    """
    import functools

    import pyarrow as pa

    def partial(batches):
        totals, schema = {}, None
        for batch in batches:
            schema = batch.schema
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[k] = reduce(totals[k], v) if k in totals else v
            if len(totals) >= PARTIAL_KEYS:
                yield pa.RecordBatch.from_arrays(_columns(totals, schema), schema=schema)
                totals = {}
        if totals:
            yield pa.RecordBatch.from_arrays(_columns(totals, schema), schema=schema)

    def _columns(totals, schema):
        return [pa.array(list(totals), schema.field(0).type), pa.array(list(totals.values()), schema.field(1).type)]

    def final(group: pa.Table) -> pa.Table:
        total = functools.reduce(reduce, group.column(1).to_pylist())
        return pa.Table.from_arrays([group.column(0).slice(0, 1), pa.array([total], group.schema.field(1).type)],
                                    schema=group.schema)

    schema = f"`{key}` {dict(df.dtypes)[key]}, `{value}` {value_type}"
    partials = df.select(key, F.col(value).cast(value_type).alias(value)).mapInArrow(partial, schema)
    return partials.groupBy(key).applyInArrow(final, schema)
