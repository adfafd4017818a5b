import datetime
import os
from collections import defaultdict

from tessera.streaming.keyed_state import host_sessions

START = datetime.datetime(2024, 3, 1)
SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def at(minutes):
    return START + datetime.timedelta(minutes=minutes)


def write(spark, rows, folder):
    messages = [("t", 0, i, at(m), k, "") for i, (k, m) in enumerate(rows)]
    spark.createDataFrame(messages, SCHEMA).write.parquet(folder)


def sessions(df):
    naive = lambda t: t.replace(tzinfo=None)
    return sorted((r.key, naive(r.session_start), naive(r.session_end), r.messages) for r in df.collect())


def test_late_messages_join_sessions_across_restarts(spark, scratch):
    source, work = f"{scratch}/in/*", f"{scratch}/work"
    write(spark, [("a", 0), ("a", 20), ("", 5), (None, 5), ("a", 60), ("a", 60)], f"{scratch}/in/1")
    assert sessions(host_sessions(spark, source, work=work)) == [
        ("", at(5), at(5), 1), ("a", at(0), at(0), 1), ("a", at(20), at(20), 1), ("a", at(60), at(60), 2)]
    write(spark, [("a", 10), ("a", 70), ("a", 80.1)], f"{scratch}/in/2")
    assert sessions(host_sessions(spark, source, work=work)) == [
        ("", at(5), at(5), 1), ("a", at(0), at(20), 3), ("a", at(60), at(70), 3), ("a", at(80.1), at(80.1), 1)]


def test_finished_sessions_are_forgotten_but_stay_in_the_result(spark, scratch):
    seen = f"{scratch}/seen"
    os.mkdir(seen)

    def count_entries(state, batches):
        """Notes how many entries the state still has when rows come."""
        times = [t for batch in batches for t in batch["at"].tolist()]
        open(f"{seen}/{len(os.listdir(seen))}-{len(state)}", "w").close()
        return state + [(t, t, 1) for t in times]

    source, work = f"{scratch}/in/*", f"{scratch}/work"
    for turn, minutes in enumerate([0, 100, 200, 300]):
        write(spark, [("a", minutes)], f"{scratch}/in/{turn}")
        found = host_sessions(spark, source, allowance="20 minutes", update=count_entries, work=work)
    assert [r[1] for r in sessions(found)] == [at(0), at(100), at(200), at(300)]
    # Without expiry the last call would find three entries.
    assert max(int(name.split("-")[1]) for name in os.listdir(seen)) < 3


def test_sessions_of_all_hosts(spark, data_root, scratch):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.01", "messages.parquet"))
    messages.repartition(3).write.parquet(f"{scratch}/in")
    times = defaultdict(list)
    for row in messages.where("key is not null").select("key", "timestamp").collect():
        times[row.key].append(row.timestamp.replace(tzinfo=None))
    expected = []
    for key, found in times.items():
        found.sort()
        first = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > datetime.timedelta(minutes=10):
                expected.append((key, found[first], found[i - 1], i - first))
                first = i
    assert sessions(host_sessions(spark, f"{scratch}/in")) == sorted(expected)
