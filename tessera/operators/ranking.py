"""Ordering operators: top-n and gap-free global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize, persisted


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit(n)`` plans as TakeOrderedAndProject: every task keeps
    its own best ``n`` rows and only those reach the final merge, so the
    work does not depend on how many rows share a value.  Equal values take
    separate consecutive ranks.
    """
    best = df.orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is the right size.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], position_col: str = "position",
                job: str = "global-rank", seed: int = 17) -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order`` without a single-task sort.

    Plan: a range-partitioned sort (``orderBy``) with a random last key so
    that a value shared by a large share of the rows still spreads over many
    partitions; each row is tagged with its partition and its index inside
    it; the tagged table is written to the checkpoint folder so that the
    partition layout is fixed; the per-partition counts (one row per
    partition) give running offsets that are broadcast back.  Rows that tie
    on every ``order`` key are interchangeable only if they are equal in all
    output columns, which callers guarantee by ordering on all of them.
    """
    return _number(materialize(_sorted_with_places(df, order, seed), job), position_col)


def write_ranked(df: DataFrame, order: list[Column], line: Column, folder: str, position_col: str = "position",
                 job: str = "ranked-rows", seed: int = 17) -> DataFrame:
    """``global_rank``, with a text line for each row written to ``folder`` in the same order.

    ``line`` may use the position.  The files' names follow the order.  Both
    outputs come from one sort: its partitions are kept on the executors
    until both are written, and are computed again where an executor is lost.
    """
    with persisted(_sorted_with_places(df, order, seed)) as rows:
        ranked = _number(rows, position_col)
        ranked.select(line).write.text(folder)
        return materialize(ranked, job)


def _sorted_with_places(df: DataFrame, order: list[Column], seed: int) -> DataFrame:
    """The sorted rows with their partition and their index in it."""
    return df.orderBy(*order, F.rand(seed)).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"))


def _number(rows: DataFrame, position_col: str) -> DataFrame:
    """Turn the places of ``_sorted_with_places`` into positions, without moving a row."""
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: small by construction.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    position = (F.col("_offset") + in_part + 1).alias(position_col)
    cols = [c for c in rows.columns if c not in ("_part", "_row_id")]
    return rows.join(F.broadcast(offsets), "_part").select(position, *cols)
