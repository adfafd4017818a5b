"""Handing the rows of a stream to a receiver outside Spark, exactly once.

Spark runs a batch again when it cannot tell whether it was finished.  The rows
of a batch are therefore dealt into numbered parts by what they are, not by where they
are processed, and a receiver is asked for each part whether it still wants it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import share, work_dir
from tessera.streaming.runner import _await, prefer_rocksdb_state
from tessera.streaming.sources import message_stream

PARTS = 8


class FolderReceiver:
    """Records alerts as JSON lines, one file for each part of a batch.

    Any object with these three methods can take its place.  A part that was not
    closed as complete must count as never received.  ``folder`` exists and can be
    written to by all executors.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, batch: int, part: int) -> bool:
        """Prepare for a part; false if it has been received before."""
        self.path = os.path.join(self.folder, f"{batch}-{part}.json")
        if os.path.exists(self.path):
            return False
        self.unfinished = f"{self.path}.{uuid.uuid4().hex}"
        self.file = open(self.unfinished, "w", encoding="utf-8")
        return True

    def receive(self, alert: dict) -> None:
        self.file.write(json.dumps(alert, default=str) + "\n")

    def close(self, complete: bool) -> None:
        self.file.close()
        if not complete:
            os.remove(self.unfinished)
            return
        try:
            # Fails if another attempt at this part was faster.
            os.link(self.unfinished, self.path)
        except FileExistsError:
            pass
        os.remove(self.unfinished)


def deliver(rows: DataFrame, batch: int, receiver: object, identity: list[str], parts: int = PARTS) -> int:
    """Hand the rows of one batch to ``receiver``, part by part; returns how many it took now.

    The columns ``identity`` decide a row's part and its place there, so a repeated
    batch has the same parts however many tasks run.
    """
    receiver = share(rows.sparkSession, receiver)
    columns = rows.columns
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*identity), F.lit(parts)).cast("int"))
    dealt = dealt.repartition(parts, "_part").sortWithinPartitions("_part", *identity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to, current, wanted, taken = receiver(), None, False, 0
        try:
            for piece in batches:
                for row in piece.to_pylist():
                    part = row.pop("_part")
                    if part != current:
                        if wanted:
                            to.close(True)
                        wanted = False
                        current, wanted = part, to.open(batch, part)
                    if wanted:
                        to.receive({c: row[c] for c in columns})
                        taken += 1
        except BaseException:
            if wanted:
                to.close(False)
            raise
        if wanted:
            to.close(True)
        yield pa.record_batch([pa.array([taken], pa.int64())], names=["taken"])

    return dealt.mapInArrow(run, "taken long").agg(F.sum("taken")).first()[0] or 0


def deliver_alerts(spark: SparkSession, source: str, receiver: object, text: str = "error", work: str | None = None,
                   files_per_batch: int | None = None, after_batch: Callable[[int], None] | None = None) -> None:
    """Hand every message whose value contains ``text`` to ``receiver`` once, until the input ends.

    Progress is kept under ``work``; a later call goes on from there.
    ``after_batch`` is called with the number of each delivered batch before it counts as
    finished; if it raises an error the stream stops, and the batch runs again next time.
    """
    work = work or work_dir(spark, "alerts")
    prefer_rocksdb_state(spark)
    alerts = message_stream(spark, source, files_per_batch=files_per_batch).where(F.col("value").contains(text))

    def hand_over(batch: DataFrame, number: int) -> None:
        deliver(batch, number, receiver, ["topic", "partition", "offset"])
        if after_batch:
            after_batch(number)

    _await(alerts.select("topic", "partition", "offset", "timestamp", "value").writeStream.foreachBatch(hand_over)
           .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
