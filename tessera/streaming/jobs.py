"""Streaming jobs.

Each job reads a stream source (a folder that files arrive in, or a message
topic), runs until all available input is processed, and returns its final
result as a batch DataFrame read from the job's sink folder.  ``work`` is
the job's folder for sinks and checkpoints; it defaults to a new folder
under the checkpoint root.  ``files_per_batch`` is how many files of a
message folder make up one batch.

Three kinds of result stay distinct:

* per batch (each micro-batch counted on its own, tagged with ``batch_id``);
* per event-time window;
* since the start (a running aggregate, emitted whole after every batch).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.json_lines import classify_json_lines
from tessera.functions.text import parse_int, space_words
from tessera.operators.aggregate import cogroup
from tessera.session import work_dir
from tessera.streaming.runner import (
    _await, last_batch, run_append, run_complete, run_per_batch, run_updates, start_per_batch,
)
from tessera.streaming.sources import message_stream, text_file_stream

LOG_TOPICS = ["app-log", "web-log"]


def _work(spark: SparkSession, work: str | None, job: str) -> str:
    return work or work_dir(spark, job)


def _words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.explode(space_words(F.col(line))).alias("word"))


def window_columns(window: str = "window") -> list[Column]:
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]


# --------------------------------------------------------------- per batch

def batch_word_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """Word counts of one batch, per file it came from."""
    return (_words(batch, keep=("file",)).groupBy("file", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def file_stream_word_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Word counts per batch of log files arriving in ``folder`` (one file per batch)."""
    work = _work(spark, work, "file-stream-word-count")
    stream = text_file_stream(spark, folder, files_per_batch=1)
    return run_per_batch(stream, batch_word_counts, f"{work}/out", f"{work}/checkpoint")


def distinct_lines(batch: DataFrame) -> DataFrame:
    """Distinct lines of a batch with their number of copies, per file."""
    return batch.groupBy("file", "line").agg(F.count(F.lit(1)).alias("copies"))


def batch_transform(fn: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], DataFrame]:
    """Turn a table-to-table function into a per-batch function."""
    def apply(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.transform(fn)
    return apply


def log_batch_distinct_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Distinct lines and copies of each batch of a log file stream."""
    work = _work(spark, work, "log-batch-distinct-lines")
    stream = text_file_stream(spark, folder, files_per_batch=1)
    return run_per_batch(stream, batch_transform(distinct_lines), f"{work}/out", f"{work}/checkpoint")


def number_summary(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per file of a batch: lines, counted integers, their exact sum, min and max."""
    v = parse_int(F.col("line"))
    return (batch.select("file", v.alias("value")).groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("value").alias("counted"),
                 F.sum(F.col("value").cast("bigint")).alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def number_batch_summary(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Line count, counted values, sum, min and max per batch of a number file stream."""
    work = _work(spark, work, "number-batch-summary")
    stream = text_file_stream(spark, folder, files_per_batch=1)
    return run_per_batch(stream, number_summary, f"{work}/out", f"{work}/checkpoint")


def residue_counts(batch: DataFrame, batch_id: int, modulus: int = 10) -> DataFrame:
    """Counted integers of a batch per file and remainder (sign of the value, like ``%``)."""
    v = parse_int(F.col("line"))
    return (batch.select("file", (v % modulus).alias("residue")).filter(F.col("residue").isNotNull())
            .groupBy("file", "residue").agg(F.count(F.lit(1)).alias("count")))


def queue_residue_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Replay one dataset (file) per batch and count values by remainder modulo 10."""
    work = _work(spark, work, "queue-residue-count")
    stream = text_file_stream(spark, folder, files_per_batch=1)
    return run_per_batch(stream, residue_counts, f"{work}/out", f"{work}/checkpoint")


def socket_batch_word_count(spark: SparkSession, lines: DataFrame, work: str | None = None) -> DataFrame:
    """Word counts per micro-batch of a line stream (``line`` column), e.g. a socket stream."""
    work = _work(spark, work, "batch-word-count")

    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        return _words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_per_batch(lines.select("line"), count, f"{work}/out", f"{work}/checkpoint")


# ------------------------------------------------------- since the start

def running_word_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Word counts since the start of a log line stream, emitted whole after each batch."""
    work = _work(spark, work, "running-word-count")
    counts = _words(text_file_stream(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_complete(counts, f"{work}/out", f"{work}/checkpoint")


def young_hobby_counts(spark: SparkSession, folder: str, max_age: int = 25, work: str | None = None) -> DataFrame:
    """People younger than ``max_age`` per hobby since the start of a JSON file stream."""
    work = _work(spark, work, "young-hobby-counts")
    people = (classify_json_lines(text_file_stream(spark, folder), "line").select("p")
              .filter(F.col("p.kind") == "object")
              .select(F.col("p.hobby").alias("hobby"), F.col("p.age").alias("age")))
    int32_age = F.col("age").between(-(1 << 31), (1 << 31) - 1)
    counts = people.filter(int32_age & (F.col("age") < max_age)).groupBy("hobby").agg(F.count(F.lit(1)).alias("count"))
    return run_complete(counts, f"{work}/out", f"{work}/checkpoint")


def hour_window(ts: Column) -> Column:
    return F.window(ts, "1 hour")


def topic_union_counts(spark: SparkSession, source: str, topics: tuple[str, str] = ("app-log", "web-log"),
                       work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Two topic streams merged into one; messages per topic and UTC hour."""
    work = _work(spark, work, "topic-union-counts")
    first = message_stream(spark, source, [topics[0]], files_per_batch=files_per_batch)
    second = message_stream(spark, source, [topics[1]], files_per_batch=files_per_batch)
    merged = first.unionByName(second)
    counts = merged.groupBy("topic", hour_window(F.col("timestamp")).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"))
    result = run_updates(counts, ["topic", "w"], f"{work}/out", f"{work}/checkpoint")
    return result.select("topic", F.col("w.start").alias("hour_start"), "messages")


def stream_word_counts(spark: SparkSession, source: str, topics: list[str], files_per_batch: int = 1) -> DataFrame:
    """Per-word occurrence counts of a message stream (one row per word and message chunk)."""
    msgs = message_stream(spark, source, topics, files_per_batch=files_per_batch)
    return _words(msgs, line="value")


def _sum_counts(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function: add this batch's partial counts of a word to its running total."""
    total = state.get[0] if state.exists else 0
    for part in batches:
        total += int(part["n"].sum())
    state.update((total,))
    yield pd.DataFrame({"word": [key[0]], "count": [total]})


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Combine words within each Arrow batch before the keyed shuffle."""
    for part in batches:
        if len(part):
            yield part.groupby("word", as_index=False, sort=False).size().rename(columns={"size": "n"})


def update_state_by_key(pairs: DataFrame, key: str, fn, state_schema: str, output_schema: str,
                        combine: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] | None = None,
                        combined_schema: str | None = None) -> DataFrame:
    """Fold each batch's rows of a key into that key's state with ``fn``.

    ``fn(key, batches, state)`` is applied with ``applyInPandasWithState``;
    the state never times out.  ``combine`` optionally pre-reduces rows
    within each task (a map-side combine), so a key with a large share of
    the rows reaches ``fn`` as a few partial rows per task.
    """
    if combine is not None:
        pairs = pairs.mapInPandas(combine, combined_schema)
    return pairs.groupBy(key).applyInPandasWithState(
        fn, outputStructType=output_schema, stateStructType=state_schema,
        outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)


def stateful_word_count(spark: SparkSession, source: str, topics: list[str] | None = None,
                        work: str | None = None, files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Running word counts kept as keyed state.

    The per-word totals live in the streaming state store (checkpointed,
    never expired) and are combined map-side before the keyed shuffle.  In
    ``update`` mode each batch emits only the words it changed, with their
    new totals.  Returns ``(totals, changes)``: the final count per word, and
    every batch's changed words with ``batch_id``.
    """
    work = _work(spark, work, "stateful-word-count")
    words = stream_word_counts(spark, source, topics or LOG_TOPICS, files_per_batch)
    updates = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    changes = run_per_batch(updates, lambda b, i: b, f"{work}/changes", f"{work}/checkpoint", "update")
    totals = changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    return totals, changes


def stateful_word_count_by_function(spark: SparkSession, source: str, topics: list[str] | None = None,
                                    work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The same running count with a user state function (:func:`update_state_by_key`)."""
    work = _work(spark, work, "stateful-word-count-fn")
    words = stream_word_counts(spark, source, topics or LOG_TOPICS)
    updates = update_state_by_key(words, "word", _sum_counts, "total long", "word string, count long",
                                  combine=_partial_counts, combined_schema="word string, n long")
    changes = run_per_batch(updates, lambda b, i: b, f"{work}/changes", f"{work}/checkpoint", "update")
    totals = changes.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    return totals, changes


def resumable_topic_counts(spark: SparkSession, source: str, stop_after_batches: int = 1,
                           work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Running message count per topic, stopped after some batches and resumed from its checkpoint.

    The first run is stopped once ``stop_after_batches`` batches have
    completed; the second run restarts from the same checkpoint and
    processes the rest.  Offsets and state in the checkpoint make every
    message count exactly once.
    """
    work = _work(spark, work, "resumable-topic-counts")

    def counts() -> DataFrame:
        return message_stream(spark, source, files_per_batch=files_per_batch).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))

    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    first = start_per_batch(counts(), lambda b, i: b, out, ckpt, "complete")
    while first.isActive and len(first.recentProgress) < stop_after_batches:
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    _await(start_per_batch(counts(), lambda b, i: b, out, ckpt, "complete"))
    return last_batch(spark, out)


# ---------------------------------------------------------------- windows

def event_windows(ts: Column, length: str, slide: str | None = None) -> Column:
    """Epoch-aligned ``[start, end)`` windows; sliding when ``slide`` is shorter than ``length``."""
    return F.window(ts, length, slide) if slide else F.window(ts, length)


def message_window_rows(spark: SparkSession, source: str, length: str = "10 minutes",
                        slide: str = "5 minutes", work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Each message once per window containing its timestamp."""
    work = _work(spark, work, "message-window-rows")
    rows = (message_stream(spark, source, files_per_batch=files_per_batch)
            .select(event_windows(F.col("timestamp"), length, slide).alias("w"), "topic", "partition", "offset")
            .select(*window_columns("w"), "topic", "partition", "offset"))
    return run_append(rows, f"{work}/out", f"{work}/checkpoint")


def windowed_counts(stream: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    return (stream.groupBy(event_windows(F.col("timestamp"), length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages")))


def message_window_counts(spark: SparkSession, source: str, length: str = "10 minutes",
                          work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Messages per tumbling event-time window, no lateness limit."""
    work = _work(spark, work, "message-window-counts")
    result = run_updates(windowed_counts(message_stream(spark, source, files_per_batch=files_per_batch), length), ["w"], f"{work}/out",
                         f"{work}/checkpoint")
    return result.select(*window_columns("w"), "messages")


def windowed_word_counts(words: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    return (words.groupBy(event_windows(F.col("timestamp"), length, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def seconds_of(interval: str) -> int:
    """A length such as ``2 minutes`` in seconds."""
    number, unit = interval.split()
    return int(number) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def run_sliding(rows: DataFrame, sums: dict[str, Column], keys: list[str], length: str, slide: str, work: str) -> DataFrame:
    """``sums`` over sliding windows of ``timestamp``, with each row kept once in the stream's state.

    The stream adds up slots as long as ``slide``; the windows, ``length`` being a multiple
    of it, are put together from their slots when the result is read.  So a
    row touches one entry of the state however many windows it is in.
    """
    if seconds_of(length) % seconds_of(slide):
        raise ValueError(f"windows of {length} are not made of slots of {slide}")
    slots = rows.groupBy(F.window("timestamp", slide).alias("slot"), *keys).agg(*[s.alias(n) for n, s in sums.items()])
    totals = run_updates(slots, ["slot", *keys], f"{work}/out", f"{work}/checkpoint")
    # The last window that holds a slot starts with it, the first one just long enough before.
    step = F.expr(f"interval {slide}")
    starts = F.sequence(F.col("slot.start") - F.expr(f"interval {length}") + step, F.col("slot.start"), step)
    windows = totals.select(F.explode(starts).alias("window_start"), *keys, *sums)
    summed = windows.groupBy("window_start", *keys).agg(*[F.sum(n).alias(n) for n in sums])
    return summed.select("window_start", (F.col("window_start") + F.expr(f"interval {length}")).alias("window_end"), *keys, *sums)


def event_time_word_count(spark: SparkSession, source: str, length: str = "10 minutes",
                          slide: str = "5 minutes", topics: list[str] | None = None,
                          work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Word counts per sliding event-time window; late messages count in their own windows."""
    work = _work(spark, work, "event-time-word-count")
    words = _words(message_stream(spark, source, topics or LOG_TOPICS, files_per_batch=files_per_batch), line="value", keep=("timestamp",))
    return run_sliding(words, {"count": F.count(F.lit(1))}, ["word"], length, slide, work)


def kafka_window_word_count(spark: SparkSession, source: str, topics: list[str] | None = None,
                            broker: str | None = None, work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Word counts over two-minute windows sliding every ten seconds, from several topics."""
    work = _work(spark, work, "kafka-window-word-count")
    msgs = message_stream(spark, source, topics or LOG_TOPICS, broker=broker, files_per_batch=files_per_batch)
    words = _words(msgs, line="value", keep=("timestamp",))
    return run_sliding(words, {"count": F.count(F.lit(1))}, ["word"], "2 minutes", "10 seconds", work)


def digit_tokens(value: Column) -> Column:
    """Tokens of a space-split value that are exactly one ASCII digit, as integers."""
    return F.transform(F.filter(F.split(value, " ", -1), lambda t: t.rlike("^[0-9]$")),
                       lambda t: t.cast("int"))


def digit_window_sums(spark: SparkSession, source: str, topic: str = "digits", length: str = "1 hour",
                      slide: str = "30 minutes", work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Number and sum of digits per sliding one-hour window of the digits topic."""
    work = _work(spark, work, "digit-window-sums")
    digits = (message_stream(spark, source, [topic], files_per_batch=files_per_batch)
              .select("timestamp", F.explode(digit_tokens(F.col("value"))).alias("digit")))
    sums = {"digits": F.count(F.lit(1)), "digit_sum": F.sum(F.col("digit").cast("bigint"))}
    return run_sliding(digits, sums, [], length, slide, work)


def watermarked_word_count(spark: SparkSession, source: str, length: str = "10 minutes",
                           delay: str = "10 minutes", topics: list[str] | None = None,
                           work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Word counts per tumbling window, emitted once the watermark passes the window's end.

    Rows older than the watermark (the latest event time seen minus
    ``delay``, as of the previous batch) are dropped; windows the watermark
    has not passed when the input ends are not emitted.
    """
    work = _work(spark, work, "watermarked-word-count")
    words = (_words(message_stream(spark, source, topics or LOG_TOPICS, files_per_batch=files_per_batch), line="value", keep=("timestamp",))
             .withWatermark("timestamp", delay))
    counts = windowed_word_counts(words, length).select(*window_columns("w"), "word", "count")
    return run_append(counts, f"{work}/out", f"{work}/checkpoint")


def windowed_counts_in_mode(spark: SparkSession, source: str, mode: str = "update",
                            length: str = "10 minutes", delay: str = "10 minutes",
                            work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Windowed message counts emitted in ``append``, ``update`` or ``complete`` mode.

    Returns what the sink received in each batch (``batch_id``): in append
    mode only windows the watermark has closed, in update mode the windows
    that changed, in complete mode the whole table.
    """
    work = _work(spark, work, f"windowed-counts-{mode}")
    stream = message_stream(spark, source, files_per_batch=files_per_batch).withWatermark("timestamp", delay)
    counts = windowed_counts(stream, length).select(*window_columns("w"), "messages")
    out = run_per_batch(counts, lambda b, i: b, f"{work}/out", f"{work}/checkpoint", mode)
    return out.withColumn("mode", F.lit(mode))


# ------------------------------------------------------ stateless streams

def error_line_stream(spark: SparkSession, source: str, text: str = "error",
                      work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Messages whose value contains ``text`` (case-sensitive), each once."""
    work = _work(spark, work, "error-line-stream")
    hits = (message_stream(spark, source, files_per_batch=files_per_batch).filter(F.col("value").contains(text))
            .select("topic", "partition", "offset", "timestamp", "value"))
    return run_append(hits, f"{work}/out", f"{work}/checkpoint")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def message_archive_sink(spark: SparkSession, source: str, archive: str | None = None,
                         stop_after_batches: int = 1, work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Archive the message stream into a folder table split by topic and UTC day.

    The query is stopped after ``stop_after_batches`` batches and restarted
    from its checkpoint; the file sink's commit log and the source offsets
    in the checkpoint keep every message exactly once.
    """
    work = _work(spark, work, "message-archive")
    archive = archive or f"{work}/archive"
    ckpt = f"{work}/checkpoint"

    def start():
        rows = message_stream(spark, source, files_per_batch=files_per_batch).withColumn("day", utc_day(F.col("timestamp")))
        return (rows.writeStream.outputMode("append").format("parquet").partitionBy("topic", "day")
                .option("checkpointLocation", ckpt).option("path", archive)
                .trigger(availableNow=True).start())

    first = start()
    while first.isActive and len(first.recentProgress) < stop_after_batches:
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    _await(start())
    return spark.read.parquet(archive).select("topic", "day", "partition", "offset", "timestamp", "key", "value")


def score_message_stream(spark: SparkSession, source: str, model_dir: str, topics: list[str] | None = None,
                         broker: str | None = None, work: str | None = None) -> DataFrame:
    """Score each message once with the text classifier stored in ``model_dir``.

    The pipeline is read when the query starts, so a newer model takes effect at
    the next start.  Scores are appended to a table under ``work``; progress is
    kept beside it, and a later call with the same ``work`` scores only what
    has arrived since.  Every row depends on its message alone.  A null value
    counts as an empty text.
    """
    work = _work(spark, work, "message-scores")
    messages = message_stream(spark, source, topics or LOG_TOPICS, files_per_batch=None, broker=broker)
    texts = messages.select("topic", "partition", "offset", F.coalesce("value", F.lit("")).alias("text"))
    scored = PipelineModel.load(model_dir).transform(texts)
    probability = vector_to_array("probability")[1]
    rows = scored.select("topic", "partition", "offset", probability.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    return run_append(rows, f"{work}/scores", f"{work}/checkpoint")


def first_arrivals(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """The message stream without producer retries.

    Messages that agree in topic, partition, timestamp, key and value are one
    message sent again; the one with the lowest offset stays.  What was seen is
    kept in the stream's state for good, so a copy may come at any time, after
    a restart too.
    """
    work = _work(spark, work, "first-arrivals")
    same = ["topic", "partition", "timestamp", "key", "value"]
    lowest = message_stream(spark, source, files_per_batch=None).groupBy(*same).agg(F.min("offset").alias("offset"))
    kept = run_updates(lowest, same, f"{work}/out", f"{work}/checkpoint")
    return kept.select("topic", "partition", "offset", "timestamp", "key", "value")


# ------------------------------------------------------ two-stream batches

def _tagged_pair(spark: SparkSession, source: str, left: str, right: str, files_per_batch: int = 1) -> DataFrame:
    a = message_stream(spark, source, [left], files_per_batch=files_per_batch).withColumn("side", F.lit("left"))
    b = message_stream(spark, source, [right], files_per_batch=files_per_batch).withColumn("side", F.lit("right"))
    return a.unionByName(b)


def newest_per_key(rows: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values for every ``key`` (one row per key)."""
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def same_batch_message_join(spark: SparkSession, source: str, left: str = "app-log", right: str = "web-log",
                            work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Join each keyed message of one stream to the other stream's message with the same key in the same batch.

    The right side is first reduced to its newest message per key within
    the batch (by timestamp, then partition and offset), so each left
    message gets at most one partner and the output grows with the input,
    not with the product of the two sides of a frequent key.  Left messages
    whose key has no right message in that batch are dropped (inner join).
    """
    work = _work(spark, work, "same-batch-join")

    def join(batch: DataFrame, batch_id: int) -> DataFrame:
        keyed = batch.filter(F.col("key").isNotNull())
        l_rows = keyed.filter(F.col("side") == "left").select(
            "key", F.col("offset").alias("left_offset"), F.col("value").alias("left_value"))
        newest = newest_per_key(keyed.filter(F.col("side") == "right"), "key",
                                ["timestamp", "partition", "offset"], ["offset", "value"])
        r_rows = newest.select("key", F.col("offset").alias("right_offset"), F.col("value").alias("right_value"))
        return l_rows.join(r_rows, "key")
    return run_per_batch(_tagged_pair(spark, source, left, right, files_per_batch), join, f"{work}/out", f"{work}/checkpoint")


def same_batch_message_cogroup(spark: SparkSession, source: str, left: str = "app-log",
                               right: str = "web-log", work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Per key and batch: the values of each of two streams (a missing side empty).

    A group never spans more than one micro-batch, whose size the source's
    per-trigger limit bounds; values are gathered as distinct runs first.
    """
    work = _work(spark, work, "same-batch-cogroup")

    def group(batch: DataFrame, batch_id: int) -> DataFrame:
        keyed = batch.filter(F.col("key").isNotNull())
        return cogroup(keyed.filter(F.col("side") == "left"), keyed.filter(F.col("side") == "right"),
                       "key", "value", "value", "left_values", "right_values")
    return run_per_batch(_tagged_pair(spark, source, left, right, files_per_batch), group, f"{work}/out", f"{work}/checkpoint")
