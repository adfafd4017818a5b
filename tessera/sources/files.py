"""Line, text, CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Lines of text as one ``line`` column.

    ``path`` may be text files (one row per line, read with ``spark.read.text``
    where only LF ends a line) or a Parquet table that already holds a
    ``line`` column.  Parsing lines is CPU work, so a scan that yields fewer
    splits than the cluster has cores is spread out first (see
    :func:`spread`).
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path).select(line_col)
    else:
        df = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", line_col)
    return spread(df)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` evenly over at least ``min_partitions`` tasks when its scan has fewer.

    A large input already has many splits and is returned unchanged; a file
    that cannot be split (one Parquet row group, a compressed text file)
    would otherwise leave the parsing to a single task.  Rows are hashed on
    their row id, which balances the tasks without the local sort that a
    round-robin repartition needs.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def write_text(df: DataFrame, text: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row; fails when ``path`` exists unless ``mode`` says otherwise."""
    df.select(text.alias("value")).write.mode(mode).text(path)


def render_fields(*cols: Column, sep: str = ",") -> Column:
    """Fields joined by ``sep``; a null field is written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


# Headerless CSV with RFC 4180 quoting: a quote inside a field is doubled.
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV; nulls become empty fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV read back as string columns ``_c0, _c1, ...``; empty fields are null."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str, stream: bool = False) -> DataFrame:
    """JSON lines under a declared schema (no inference pass); batch or stream.

    Spark's JSON source is lenient: an array of objects yields one row per
    element and trailing text after a value is ignored.  Use
    :func:`tessera.functions.json_lines.classify_json` on the raw lines where
    only complete single objects may count.
    """
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).json(path)
