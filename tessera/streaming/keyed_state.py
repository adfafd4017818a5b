"""User functions over the state of each key, with a lateness allowance, and host sessions built on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.session import work_dir
from tessera.streaming.runner import prefer_rocksdb_state, run_per_batch
from tessera.streaming.sources import message_stream

#: Gets a key's entries and its new rows, and returns the entries that hold from now on.
StateFunction = Callable[[list[tuple], Iterator[pd.DataFrame]], Iterable[tuple]]


class _Entries(StatefulProcessor):
    """Keeps a list of entries for each key and reports which ones come and go."""

    def __init__(self, update: StateFunction, schema: T.StructType, done_at: Callable[[tuple], int]):
        self.update, self.schema, self.done_at = update, schema, done_at

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.entries = handle.getListState("entries", self.schema)

    def _keep(self, entries: list[tuple]) -> None:
        if entries:
            self.entries.put(entries)
            self.handle.registerTimer(min(map(self.done_at, entries)))
        else:
            self.entries.clear()

    def handleInputRows(self, key, rows, timerValues):
        before = [tuple(e) for e in self.entries.get()] if self.entries.exists() else []
        after = [tuple(e) for e in self.update(before, rows)]
        self._keep(after)
        changed = [(*key, *e, False) for e in set(before) - set(after)] + [(*key, *e, True) for e in set(after) - set(before)]
        if changed:
            yield pd.DataFrame(changed, columns=["key", *self.schema.fieldNames(), "holds"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        now = expiredTimerInfo.getExpiryTimeInMs()
        self._keep([tuple(e) for e in self.entries.get() if self.done_at(tuple(e)) > now] if self.entries.exists() else [])
        return iter(())

    def close(self) -> None:
        pass


def entries_by_key(rows: DataFrame, key: str, event_time: str, update: StateFunction, entry_schema: str,
                   done_at: Callable[[tuple], int], allowance: str, work: str) -> DataFrame:
    """Run ``update`` over every key's new rows until the input ends; returns ``key`` and the entries that hold then.

    Entries are tuples of ``entry_schema``.  A row older than the newest
    ``event_time`` by more than ``allowance`` is dropped, and an entry leaves the
    state, though not the result, once no row at or before ``done_at`` (epoch
    milliseconds) can still come.  Each batch writes what it changed only.
    """
    spark = rows.sparkSession
    prefer_rocksdb_state(spark)
    entry = T.StructType.fromDDL(entry_schema)
    output = T.StructType([T.StructField("key", rows.schema[key].dataType), *entry.fields, T.StructField("holds", T.BooleanType())])
    changes = rows.withWatermark(event_time, allowance).groupBy(key).transformWithStateInPandas(
        _Entries(update, entry, done_at), output, "Update", "EventTime")
    written = run_per_batch(changes, lambda batch, _: batch, f"{work}/changes", f"{work}/checkpoint", "update")
    held = written.groupBy("key", *entry.fieldNames()).agg(F.max_by("holds", "batch_id").alias("holds"))
    return held.where("holds").drop("holds").withColumnRenamed("key", key)


def merge_sessions(gap_seconds: int) -> StateFunction:
    """A state function that joins times at most ``gap_seconds`` apart into sessions ``(first, last, rows)`` in microseconds."""

    def update(sessions: list[tuple], batches: Iterator[pd.DataFrame]) -> list[tuple]:
        for batch in batches:
            # Every new row is a session of its own until it meets its neighbours.
            at = batch["at"].to_numpy(dtype=np.int64)
            known = np.array(sessions, dtype=np.int64).reshape(-1, 3)
            first, last = np.r_[known[:, 0], at], np.r_[known[:, 1], at]
            count = np.r_[known[:, 2], np.ones(len(at), dtype=np.int64)]
            order = np.argsort(first, kind="stable")
            first, last, count = first[order], np.maximum.accumulate(last[order]), count[order]
            new = np.flatnonzero(np.r_[True, first[1:] - last[:-1] > gap_seconds * 1_000_000])
            ends = np.r_[new[1:], len(first)] - 1
            sessions = list(zip(first[new].tolist(), last[ends].tolist(), np.add.reduceat(count, new).tolist()))
        return sessions

    return update


def host_sessions(spark: SparkSession, source: str, gap_minutes: int = 10, allowance: str = "3650 days",
                  update: StateFunction | None = None, work: str | None = None) -> DataFrame:
    """Messages of each host (the message key) in sessions that end with ``gap_minutes`` of silence.

    Late messages may extend sessions or join two, as long as they are within
    ``allowance``; only the sessions that remain are returned.  ``update`` replaces the
    rule by which a host's sessions take in new messages.
    """
    rows = (message_stream(spark, source, files_per_batch=None).where(F.col("key").isNotNull())
            .select("key", "timestamp", F.unix_micros("timestamp").alias("at")))
    gap = gap_minutes * 60
    found = entries_by_key(rows, "key", "timestamp", update or merge_sessions(gap), "first bigint, last bigint, messages bigint",
                           lambda session: session[1] // 1000 + gap * 1000 + 1, allowance, work or work_dir(spark, "host-sessions"))
    return found.select("key", F.timestamp_micros("first").alias("session_start"),
                        F.timestamp_micros("last").alias("session_end"), "messages")
