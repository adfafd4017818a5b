"""Batch jobs over the message log (Kafka layout)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import space_words, whitespace_tokens
from tessera.operators.features import count_fixed_vocab
from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table
from tessera.plans.duckdb_text import jvm_split as sql_split, utc, window_start
from tessera.plans.duckdb_text import whitespace_tokens as sql_tokens

LOG_TOPICS = ("app-log", "web-log")


def hour_start(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us).cast("bigint") * hour_us)


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages").filter(F.col("topic").isin(*LOG_TOPICS))


def hourly_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and messages with the word ``error`` per topic and UTC hour."""
    msgs = log_messages(spark, tables_dir)
    mentions = F.array_contains(space_words(F.col("value")), "error")
    return (msgs.select("topic", hour_start(F.col("timestamp")).alias("hour_start"), mentions.alias("m"))
            .groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("m"), 1)).alias("error_messages")))


OFFSETS_PER_BLOCK = 100_000


def message_delays(messages: DataFrame) -> DataFrame:
    """``topic`` and ``delay`` of every message: microseconds that it is older than the newest one before it.

    Offsets order the messages of a partition.  Blocks of offsets are searched
    on their own and then told the newest time of all blocks before them, so a
    partition of any length spreads over many tasks.
    """
    rows = messages.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at"),
                           F.floor(F.col("offset") / OFFSETS_PER_BLOCK).alias("block"))
    # One row per block: few enough to be ordered by partition.
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("topic", "partition", "block").agg(F.max("at").alias("newest")).select(
        "topic", "partition", "block", F.max("newest").over(earlier).alias("before"))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.greatest(F.max("at").over(within), "before")
    return rows.join(before, ["topic", "partition", "block"]).select("topic", (newest - F.col("at")).alias("delay"))


def smallest_covering(values: DataFrame, key: str, value: str, percent: int, width: int = 1_000_000) -> DataFrame:
    """Per ``key`` the smallest ``value`` that at least ``percent`` percent of its rows do not exceed, as ``covering``.

    Rows are counted in steps of ``width`` first; only the values of the step
    that holds the answer are then counted one by one.
    """
    steps = values.groupBy(key, F.floor(F.col(value) / width).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(key).orderBy("step")
    steps = steps.select(key, "step", F.sum("n").over(upto).alias("upto"), "n", F.sum("n").over(Window.partitionBy(key)).alias("all"))
    first = steps.where(F.col("upto") * 100 >= F.col("all") * percent).groupBy(key).agg(
        F.min(F.struct("step", (F.col("upto") - F.col("n")).alias("below"), "all")).alias("s")).select(key, "s.*")
    inside = values.withColumn("step", F.floor(F.col(value) / width)).join(first, [key, "step"])
    counts = inside.groupBy(key, value, "below", "all").agg(F.count(F.lit(1)).alias("n"))
    reached = F.col("below") + F.sum("n").over(Window.partitionBy(key).orderBy(value))
    return counts.withColumn("reached", reached).where(F.col("reached") * 100 >= F.col("all") * percent).groupBy(key).agg(
        F.min(value).alias("covering"))


def message_delay_report(spark: SparkSession, tables_dir: str, watermark_minutes: int = 10) -> DataFrame:
    """Per topic how late messages arrive, and how many a watermark of ten minutes would give up."""
    delays = materialize(message_delays(read_table(spark, tables_dir, "messages")), "message-delays")
    late, expired = F.col("delay") > 0, F.col("delay") >= watermark_minutes * 60_000_000
    figures = delays.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late"), F.count_if(expired).alias("expired"),
        F.max("delay").alias("max_delay_us"))
    return figures.join(smallest_covering(delays, "topic", "delay", 99), "topic").withColumnRenamed("covering", "delay_99_us")


FIXED_VOCABULARY = ["error", "qui", "ze"]


def fixed_vocab_counts(spark: SparkSession, tables_dir: str,
                       vocabulary: list[str] | None = None) -> DataFrame:
    """Per message, the occurrences of each vocabulary term among its tokens."""
    msgs = log_messages(spark, tables_dir).select(
        "topic", "partition", "offset", whitespace_tokens(F.col("value")).alias("tokens"))
    counted = count_fixed_vocab(msgs, "tokens", vocabulary or FIXED_VOCABULARY, "counts")
    return counted.select("topic", "partition", "offset", "counts")


# ------------------------- the same results in DuckDB SQL, for tests


HOURLY_ERROR_COUNTS_SQL = f"""SELECT topic, {window_start(utc('timestamp'), 3600)} AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE list_contains({sql_split('value', ' ')}, 'error')) AS error_messages
FROM messages WHERE topic IN ('app-log', 'web-log') GROUP BY ALL"""


FIXED_VOCAB_COUNTS_SQL = f"""WITH t AS (
  SELECT topic, partition, "offset", {sql_tokens('value')} AS tokens FROM messages
  WHERE topic IN ('app-log', 'web-log'))
SELECT topic, partition, "offset",
       [len(list_filter(tokens, lambda x: x = 'error')), len(list_filter(tokens, lambda x: x = 'qui')),
        len(list_filter(tokens, lambda x: x = 'ze'))]::BIGINT[] AS counts
FROM t"""

MESSAGE_DELAY_REPORT_SQL = """WITH d AS (
  SELECT topic, max(epoch_us("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset") - epoch_us("timestamp") AS delay
  FROM messages)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE delay > 0) AS late,
       count(*) FILTER (WHERE delay >= 600000000) AS expired, max(delay) AS max_delay_us,
       quantile_disc(delay, 0.99) AS delay_99_us
FROM d GROUP BY topic"""
