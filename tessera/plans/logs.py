"""Jobs over application log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import space_words
from tessera.sources.tables import read_table
from tessera.plans.duckdb_text import LOG_WORDS, jvm_split as sql_split


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Case-sensitive word counts; words split on single spaces.

    ``explode`` then ``groupBy``: the count is combined on the map side, so a
    word that makes up a large share of all words ships one partial count
    per task.
    """
    return (lines.select(F.explode(space_words(F.col(line))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def log_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(read_table(spark, tables_dir, "log_lines").select("line"))


def error_log_word_count(spark: SparkSession, tables_dir: str, text: str = "ERROR") -> DataFrame:
    """Word counts over the log lines that contain ``text`` (case-sensitive)."""
    logs = read_table(spark, tables_dir, "log_lines").select("line")
    return word_counts(logs.filter(F.col("line").contains(text)))


def error_log_line_count(spark: SparkSession, tables_dir: str, text: str = "ERROR") -> DataFrame:
    """Lines containing ``text`` (case-sensitive), files with such a line, and all lines."""
    logs = read_table(spark, tables_dir, "log_lines").select("file", "line")
    hit = F.col("line").contains(text)
    return logs.agg(F.count(F.when(hit, 1)).alias("lines"),
                    F.countDistinct(F.when(hit, F.col("file"))).alias("files"),
                    F.count(F.lit(1)).alias("all_lines"))


# ------------------------- the same results in DuckDB SQL, for tests


LOG_WORD_COUNT_SQL = f"""WITH {LOG_WORDS} SELECT word, count(*) AS count FROM log_words GROUP BY word"""

ERROR_LOG_LINE_COUNT_SQL = """SELECT count(*) FILTER (WHERE contains(line, 'ERROR')) AS lines,
       count(DISTINCT file) FILTER (WHERE contains(line, 'ERROR')) AS files, count(*) AS all_lines
FROM log_lines"""

ERROR_LOG_WORD_COUNT_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({sql_split('line', ' ')}) AS word FROM log_lines WHERE contains(line, 'ERROR'))
GROUP BY word"""
