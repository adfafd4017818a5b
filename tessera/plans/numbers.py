"""Jobs over the number files: one integer per line, many files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import write_ranked
from tessera.session import work_dir
from tessera.sources.files import render_fields
from tessera.sources.messages import publish_messages
from tessera.sources.records import counted_numbers
from tessera.sources.tables import read_table
from tessera.plans.duckdb_text import COUNTED_NUMBERS


def _number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lines").select("file", "line")


def max_min(values: DataFrame, value: str = "value") -> DataFrame:
    """One row ``(max_value, min_value)``; no row at all for empty input.

    A global aggregate always yields one row, so it is filtered on its count.
    """
    return (values.agg(F.max(value).alias("max_value"), F.min(value).alias("min_value"),
                       F.count(value).alias("_n"))
            .filter(F.col("_n") > 0).drop("_n"))


def number_max_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and smallest integer over all number files."""
    return max_min(counted_numbers(_number_lines(spark, tables_dir)))


def number_file_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All counted integers in ascending order, numbered from 1, duplicates kept.

    The ranks and values are also written as ``rank<TAB>value`` text lines to
    a new folder.
    """
    values = counted_numbers(_number_lines(spark, tables_dir))
    line = render_fields(F.col("rank"), F.col("value"), sep="\t")
    return write_ranked(values, [F.col("value").asc()], line, work_dir(spark, "number-file-sort"), "rank",
                        job="sorted-numbers").select("rank", "value")


def square_sum_to(v) -> "F.Column":
    """Exact ``1^2 + 2^2 + ... + v^2`` as decimal(38,0); 0 when ``v < 1``.

    Uses the closed form ``v (v + 1) (2v + 1) / 6`` in decimal arithmetic,
    which is exact for every 32-bit ``v`` (the result has at most 29 digits).
    """
    d = v.cast("decimal(38,0)")
    total = (d * (d + 1) * (d * 2 + 1) / 6).cast("decimal(38,0)")
    return F.when(v >= 1, total).otherwise(F.lit(0).cast("decimal(38,0)"))


def range_square_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct counted integer v, the sum of i*i for i from 1 to v."""
    values = counted_numbers(_number_lines(spark, tables_dir)).select("value").distinct()
    return values.select("value", square_sum_to(F.col("value")).alias("square_sum"))


def number_messages(spark: SparkSession, tables_dir: str, topic: str = "numbers") -> DataFrame:
    """Counted integers as unkeyed string messages of ``topic``."""
    values = counted_numbers(_number_lines(spark, tables_dir))
    return values.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


def publish_number_messages(spark: SparkSession, tables_dir: str, topic: str = "numbers",
                            broker_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every counted integer as an unkeyed string message to ``topic``.

    With ``broker_options`` (``kafka.bootstrap.servers`` and so on) the
    messages go to a Kafka topic; without them they are appended to a
    folder topic under the checkpoint root.  A rerun publishes again.
    """
    messages = number_messages(spark, tables_dir, topic)
    return publish_messages(messages, broker_options=broker_options,
                            folder=None if broker_options else work_dir(spark, "published-messages"))


# ------------------------- the same results in DuckDB SQL, for tests


NUMBER_MAX_MIN_SQL = f"""WITH {COUNTED_NUMBERS}
SELECT max(value) AS max_value, min(value) AS min_value FROM counted_numbers HAVING count(*) > 0"""

NUMBER_FILE_SORT_SQL = f"""WITH {COUNTED_NUMBERS}
SELECT row_number() OVER (ORDER BY value) AS rank, value FROM counted_numbers"""

RANGE_SQUARE_SUMS_SQL = f"""WITH {COUNTED_NUMBERS}
SELECT value, (CASE WHEN value >= 1
                    THEN (value::HUGEINT * (value + 1) * (2 * value::HUGEINT + 1)) // 6 ELSE 0 END)::DECIMAL(38, 0)
       AS square_sum
FROM (SELECT DISTINCT value FROM counted_numbers)"""

PUBLISH_NUMBER_MESSAGES_SQL = f"""WITH {COUNTED_NUMBERS}
SELECT 'numbers' AS topic, NULL::VARCHAR AS key, value::VARCHAR AS value FROM counted_numbers"""
