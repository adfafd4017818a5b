"""A wide-column table stored as one row per cell version.

Cells are ``row_key string, family string, qualifier string, ts long,
value binary`` (``ts`` in epoch milliseconds, values UTF-8 text).  Reading
takes the newest version of each cell; writing appends new versions and
never deletes older ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value binary"


def cell_text(value: Column) -> Column:
    """Cell bytes decoded as UTF-8 text."""
    return F.decode(value, "UTF-8")


def cells_to_rows(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with the newest text of each ``family:qualifier``.

    One grouped pass: for each qualifier, ``max_by(value, ts)`` over that
    qualifier's cells only (other cells give a null ``ts`` and are skipped).
    Row keys with no such cell still give a row, with nulls.  ``max_by`` is a
    partial aggregate, so wide rows with many versions combine map-side.
    """
    aggs = []
    for q in qualifiers:
        is_cell = (F.col("family") == family) & (F.col("qualifier") == q)
        aggs.append(F.max_by(F.col("value"), F.when(is_cell, F.col("ts"))).alias(f"_{q}"))
    rows = cells.groupBy("row_key").agg(*aggs)
    return rows.select("row_key", *[cell_text(F.col(f"_{q}")).alias(q) for q in qualifiers])


def newest_cells(cells: DataFrame, family: str | None = None) -> DataFrame:
    """The newest version of every cell: ``row_key, family, qualifier, ts, text``."""
    if family is not None:
        cells = cells.filter(F.col("family") == family)
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts"))
            .select("row_key", "family", "qualifier", "ts", cell_text(F.col("value")).alias("text")))


def row_maps(cells: DataFrame, family: str) -> DataFrame:
    """Per row key with a ``family`` cell: ``attributes`` map from qualifier to newest text."""
    newest = newest_cells(cells, family)
    return newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "text"))).alias("attributes"))


def rows_to_cells(rows: DataFrame, key: Column, family: str, columns: list[str],
                  ts: Column | None = None) -> DataFrame:
    """Turn records into cells: one per row and column, value the column's text as UTF-8.

    ``ts`` defaults to the write time in epoch milliseconds.
    """
    stamp = ts if ts is not None else F.unix_millis(F.current_timestamp())
    cells = rows.select(
        key.cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("text"))
                            for c in columns])).alias("cell"))
    return cells.select("row_key", F.lit(family).alias("family"), F.col("cell.qualifier").alias("qualifier"),
                        stamp.cast("bigint").alias("ts"), F.encode(F.col("cell.text"), "UTF-8").alias("value"))


def append_cells(cells: DataFrame, table_dir: str) -> None:
    """Append cells as new versions to a cell table folder; nothing is overwritten."""
    cells.select("row_key", "family", "qualifier", "ts", "value").write.mode("append").parquet(table_dir)
