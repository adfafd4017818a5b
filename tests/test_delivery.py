import json
import os
from collections import Counter

import pytest

from pyspark.errors import StreamingQueryException
from tessera.streaming.delivery import FolderReceiver, deliver_alerts


def received(folder):
    rows = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            rows += map(json.loads, file)
    return Counter((r["topic"], r["partition"], r["offset"], r["value"]) for r in rows)


def test_a_repeated_batch_is_not_delivered_again(spark, tables, scratch):
    messages = spark.read.parquet(os.path.join(tables, "messages.parquet"))
    for n in range(3):
        messages.where(f"offset % 3 = {n}").coalesce(1).write.parquet(f"{scratch}/in/{n}")
    os.mkdir(f"{scratch}/out")
    receiver, delivered = FolderReceiver(f"{scratch}/out"), []

    def stop_after_the_second(batch):
        delivered.append(batch)
        if batch == 1:
            raise RuntimeError("stopped before the batch counts as finished")

    run = lambda **kw: deliver_alerts(spark, f"{scratch}/in/*", receiver, work=f"{scratch}/work", files_per_batch=1, **kw)
    with pytest.raises(StreamingQueryException):
        run(after_batch=stop_after_the_second)
    before = received(receiver.folder)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        run(after_batch=delivered.append)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert delivered == [0, 1, 1, 2] and before
    expected = Counter((r.topic, r.partition, r.offset, r.value) for r in messages.where("value like '%error%'").collect())
    assert received(receiver.folder) == expected and set(expected.values()) == {1}


def test_an_unfinished_part_is_delivered_again(spark, scratch):
    from tessera.streaming.delivery import deliver

    class Failing(FolderReceiver):
        def receive(self, alert):
            super().receive(alert)
            if alert["offset"] == 7 and not os.path.exists(self.folder + "-failed"):
                open(self.folder + "-failed", "w").close()
                raise OSError("receiver went away")

    os.mkdir(f"{scratch}/out")
    rows = spark.createDataFrame([("t", 0, i, "error") for i in range(40)], "topic string, partition int, offset long, value string")
    with pytest.raises(Exception, match="receiver went away"):
        deliver(rows, 0, Failing(f"{scratch}/out"), ["offset"])
    deliver(rows, 0, Failing(f"{scratch}/out"), ["offset"])
    assert sorted(received(f"{scratch}/out")) == [("t", 0, i, "error") for i in range(40)]
    assert deliver(rows, 0, Failing(f"{scratch}/out"), ["offset"]) == 0
