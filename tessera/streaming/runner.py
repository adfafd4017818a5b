"""Running streaming queries to completion and collecting what their sinks hold.

Sinks write to folders, never to driver memory:

* :func:`run_per_batch` hands each micro-batch to a table function and
  writes its result under ``batch_id=<n>``, overwriting on a retry, so a
  batch re-run after a failure replaces its own output (idempotent).
* :func:`run_complete` keeps the whole result table of a ``complete`` mode
  aggregation; the last batch folder is the final result.
* :func:`run_updates` runs an aggregation in ``update`` mode: each batch
  writes only the rows it changed, and the final table is the newest row
  of every key.  Use it when only the final result matters; the sink then
  receives work proportional to the changes, not to the whole table.
* :func:`run_append` uses the file sink, whose commit log makes the output
  exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.materialize import newest_partition


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB unless the session already chose a state store.

    The default store keeps every key's state on the JVM heap; sliding
    windows and word-level state outgrow it quickly.  RocksDB keeps state on
    local disk with a bounded memory footprint and checkpoints it like any
    other store.  The choice is recorded in each new query's checkpoint.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(out_dir: str, fn: Callable[[DataFrame, int], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], DataFrame], out_dir: str,
                    checkpoint: str, output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start a query that writes ``fn(batch, batch_id)`` for every micro-batch."""
    prefer_rocksdb_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(_batch_writer(out_dir, fn))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], DataFrame], out_dir: str,
                  checkpoint: str, output_mode: str = "append") -> DataFrame:
    """Process all available input batch by batch; returns every batch's rows with ``batch_id``."""
    _await(start_per_batch(stream, fn, out_dir, checkpoint, output_mode))
    return read_batches(stream.sparkSession, out_dir)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


def keep_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch


def run_complete(aggregated: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run a ``complete`` mode aggregation over all input; returns the final result table."""
    spark = aggregated.sparkSession
    _await(start_per_batch(aggregated, keep_rows, out_dir, checkpoint, "complete"))
    return last_batch(spark, out_dir)


def run_updates(aggregated: DataFrame, keys: list[str], out_dir: str, checkpoint: str) -> DataFrame:
    """Run an aggregation in ``update`` mode; returns the final value of every key."""
    spark = aggregated.sparkSession
    _await(start_per_batch(aggregated, keep_rows, out_dir, checkpoint, "update"))
    return latest_rows(spark.read.parquet(out_dir), keys)


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest ``batch_id`` for every key of a table of changes."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the newest ``batch_id`` folder (a complete-mode result)."""
    batches = spark.read.parquet(out_dir)
    newest = newest_partition(batches, "batch_id")
    return batches.filter(F.col("batch_id") == newest).drop("batch_id")


def run_append(stream: DataFrame, out_dir: str, checkpoint: str,
               partition_by: list[str] | None = None) -> DataFrame:
    """Append every output row to a Parquet folder table; returns the table."""
    prefer_rocksdb_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _await(writer.trigger(availableNow=True).start())
    return stream.sparkSession.read.parquet(out_dir)
