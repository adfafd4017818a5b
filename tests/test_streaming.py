"""Streaming jobs on small folders the tests write: per-batch, running, windowed and restart cases.

All lines and messages here are made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tessera.streaming import jobs

UTC = dt.timezone.utc


def _text_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _message_files(folder, batches):
    """One Parquet file per batch of (topic, key, value, timestamp) messages, offsets in arrival order."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for topic, key, value, ts in batch:
            rows.append({"topic": topic, "partition": 0, "offset": offset, "timestamp": ts, "key": key, "value": value})
            offset += 1
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())]))
        path = os.path.join(folder, f"m-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _t(h, m):
    return dt.datetime(2024, 3, 1, h, m, tzinfo=UTC)


def test_file_stream_counts_reset_each_batch(spark, scratch):
    folder = _text_files(os.path.join(scratch, "in"), [
        ("a.log", ["x y", "x", "x  y", ""]), ("b.log", ["y\r", "x y"]), ("c.log", [" ", "z "])])
    got = sorted(tuple(r) for r in jobs.file_stream_word_count(spark, folder, os.path.join(scratch, "w"))
                 .select("batch_id", "file", "word", "count").collect())
    assert got == [(0, "a.log", "", 2), (0, "a.log", "x", 3), (0, "a.log", "y", 2),
                   (1, "b.log", "x", 1), (1, "b.log", "y", 1), (1, "b.log", "y\r", 1),
                   (2, "c.log", "z", 1)]


def test_running_word_count_equals_one_batch_count(spark, scratch):
    files = [("a.log", ["is is x"]), ("b.log", ["is", "y  is"]), ("c.log", ["x"])]
    folder = _text_files(os.path.join(scratch, "in"), files)
    got = {r.word: r["count"] for r in jobs.running_word_count(spark, folder, os.path.join(scratch, "w")).collect()}
    assert got == {"is": 4, "x": 2, "y": 1, "": 1}


def test_number_batches(spark, scratch):
    folder = _text_files(os.path.join(scratch, "in"), [
        ("n1.txt", ["17", " -17 ", "n/a", "1e3", "", "+12", "7\r"]), ("n2.txt", ["99999999999", "x"])])
    summary = {r.file: tuple(r)[1:6] for r in jobs.number_batch_summary(spark, folder, os.path.join(scratch, "s")).collect()}
    assert summary == {"n1.txt": (7, 4, 19, -17, 17), "n2.txt": (2, 0, None, None, None)}
    residues = sorted((r.file, r.residue, r["count"]) for r in
                      jobs.queue_residue_count(spark, folder, os.path.join(scratch, "r")).collect())
    assert residues == [("n1.txt", -7, 1), ("n1.txt", 2, 1), ("n1.txt", 7, 2)]


def test_watermark_drops_rows_two_batches_late(spark, scratch):
    # One word, 10-minute windows, a 10-minute watermark, four batches.
    batches = [[("app-log", None, "w", _t(12, 1)), ("app-log", None, "w", _t(12, 12))],
               [("app-log", None, "w", _t(12, 31))],
               [("app-log", None, "w", _t(12, 32)), ("app-log", None, "w", _t(12, 3))],
               [("app-log", None, "w", _t(12, 4)), ("app-log", None, "w", _t(12, 33))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)
    out = jobs.watermarked_word_count(spark, folder, work=os.path.join(scratch, "w"))
    got = sorted((r.window_start.hour, r.window_start.minute, r["count"]) for r in out.collect())
    assert got == [(12, 0, 2), (12, 10, 1)]
    complete = jobs.message_window_counts(spark, folder, work=os.path.join(scratch, "c"))
    got = sorted((r.window_start.minute, r.messages) for r in complete.collect())
    assert got == [(0, 3), (10, 1), (30, 3)]


def test_stateful_and_resumed_counts_equal_batch_counts(spark, scratch):
    batches = [[("app-log", None, "a b a", _t(1, 0)), ("web-log", "k", "b", _t(1, 1))],
               [("app-log", "k", "a", _t(2, 0)), ("digits", None, "1 2 x 33", _t(2, 5))],
               [("web-log", None, "c  a", _t(3, 0))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)
    totals, changes = jobs.stateful_word_count(spark, folder, work=os.path.join(scratch, "s"))
    assert {r.word: r["count"] for r in totals.collect()} == {"a": 4, "b": 2, "c": 1, "": 1}
    assert changes.filter("batch_id = 1").count() == 1
    by_fn, fn_changes = jobs.stateful_word_count_by_function(spark, folder, work=os.path.join(scratch, "f"))
    assert {r.word: r["count"] for r in by_fn.collect()} == {"a": 4, "b": 2, "c": 1, "": 1}
    assert fn_changes.filter("batch_id = 1").count() == 1
    counts = jobs.resumable_topic_counts(spark, folder, stop_after_batches=1, work=os.path.join(scratch, "r"))
    assert {r.topic: r.messages for r in counts.collect()} == {"app-log": 2, "web-log": 2, "digits": 1}
    digits = jobs.digit_window_sums(spark, folder, work=os.path.join(scratch, "d"))
    assert sorted((r.window_start.hour, r.window_start.minute, r.digits, r.digit_sum) for r in digits.collect()) == [
        (1, 30, 2, 3), (2, 0, 2, 3)]


def test_archive_keeps_each_message_once_across_restart(spark, scratch):
    batches = [[("app-log", None, "a", _t(23, 59)), ("app-log", None, "a", _t(23, 59))],
               [("web-log", None, "b", dt.datetime(2024, 3, 2, 0, 1, tzinfo=UTC))],
               [("app-log", None, "late", dt.datetime(2024, 2, 28, 5, 0, tzinfo=UTC))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)
    archive = jobs.message_archive_sink(spark, folder, stop_after_batches=1, work=os.path.join(scratch, "a"))
    got = sorted((r.topic, str(r.day), r.offset) for r in archive.collect())
    assert got == [("app-log", "2024-02-28", 3), ("app-log", "2024-03-01", 0), ("app-log", "2024-03-01", 1),
                   ("web-log", "2024-03-02", 2)]


def test_same_batch_join_and_cogroup(spark, scratch):
    batches = [[("app-log", "h1", "a1", _t(1, 0)), ("web-log", "h1", "w1", _t(1, 0)), ("web-log", "h2", "w2", _t(1, 0)),
                ("app-log", "h1", "a0", _t(1, 2)), ("web-log", "h1", "w0", _t(1, 5))],
               [("app-log", "h2", "a2", _t(2, 0)), ("web-log", "h1", "w3", _t(2, 0))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)
    joined = jobs.same_batch_message_join(spark, folder, work=os.path.join(scratch, "j"))
    assert sorted((r.batch_id, r.key, r.left_value, r.right_value) for r in joined.collect()) == [
        (0, "h1", "a0", "w0"), (0, "h1", "a1", "w0")]
    grouped = jobs.same_batch_message_cogroup(spark, folder, work=os.path.join(scratch, "c"))
    got = sorted((r.batch_id, r.key, r.left_values, r.right_values) for r in grouped.collect())
    assert got == [(0, "h1", ["a0", "a1"], ["w0", "w1"]), (0, "h2", [], ["w2"]), (1, "h1", [], ["w3"]),
                   (1, "h2", ["a2"], [])]


def test_publish_stream_to_a_folder_topic(spark, scratch):
    from tessera.streaming.sources import message_stream, publish_stream
    batches = [[("app-log", None, "a", _t(1, 0))], [("web-log", "k", "b", _t(1, 1))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)
    out = os.path.join(scratch, "topic")
    query = publish_stream(message_stream(spark, folder), os.path.join(scratch, "ck"), folder=out)
    query.awaitTermination()
    got = sorted((r.topic, r.key, r.value) for r in spark.read.parquet(out).collect())
    assert got == [("app-log", None, "a"), ("web-log", "k", "b")]


def test_output_modes_on_late_data(spark, scratch):
    # One key, 10-minute windows, a 10-minute watermark; the 12:04 row arrives
    # two batches after the watermark passed its window.
    batches = [[("app-log", None, "w", _t(12, 1)), ("app-log", None, "w", _t(12, 12))],
               [("app-log", None, "w", _t(12, 31))],
               [("app-log", None, "w", _t(12, 32)), ("app-log", None, "w", _t(12, 3))],
               [("app-log", None, "w", _t(12, 4)), ("app-log", None, "w", _t(12, 33))]]
    folder = _message_files(os.path.join(scratch, "m"), batches)

    def emitted(mode):
        out = jobs.windowed_counts_in_mode(spark, folder, mode=mode, work=os.path.join(scratch, mode))
        return sorted((r.batch_id, r.window_start.minute, r.messages) for r in out.collect())

    assert [(m, n) for _, m, n in emitted("append")] == [(0, 2), (10, 1)]
    update = emitted("update")
    assert [n for _, m, n in update if m == 0] == [1, 2]
    assert [n for _, m, n in update if m == 30] == [1, 2, 3]
    complete = emitted("complete")
    last = max(b for b, _, _ in complete)
    assert sorted((m, n) for b, m, n in complete if b == last) == [(0, 3), (10, 1), (30, 3)]


def test_stored_classifier_scores_every_message_once(spark, tables, scratch):
    from tessera.plans.texts import fit_text_classifier, score_texts
    from tessera.sources.tables import read_table
    from tessera.streaming.jobs import score_message_stream

    texts = read_table(spark, tables, "labelled_texts")
    model = fit_text_classifier(texts)
    model.write().save(f"{scratch}/model")
    training = texts.where("text is not null and label is not null")
    right = score_texts(model, training).join(training, "id").selectExpr("avg(cast(prediction = label as int))").first()[0]
    assert right >= 0.8
    messages = read_table(spark, tables, "messages")
    first, rest = messages.where("offset % 3 = 0"), messages.where("offset % 3 > 0")
    first.write.parquet(f"{scratch}/topic/a")
    source = f"{scratch}/topic/*"
    scored = score_message_stream(spark, source, f"{scratch}/model", work=f"{scratch}/parts").count()
    logs = messages.where("topic in ('app-log', 'web-log')")
    assert scored == logs.where("offset % 3 = 0").count()
    # More messages arrive; the same work folder takes up where the first run ended.
    rest.repartition(3).write.parquet(f"{scratch}/topic/b")
    parts = score_message_stream(spark, source, f"{scratch}/model", work=f"{scratch}/parts")
    whole = score_message_stream(spark, source, f"{scratch}/model", work=f"{scratch}/whole")
    assert parts.count() == logs.count()
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0
    assert whole.where("prediction <> cast(probability > 0.5 as double) or probability not between 0 and 1").count() == 0


def test_retries_are_removed_across_restarts(spark, scratch):
    import datetime

    at = datetime.datetime(2024, 3, 1, 12)
    rows = [("t", 0, 5, at, None, "x"), ("t", 0, 9, at, None, "x"), ("t", 0, 6, at, "", "x"), ("t", 1, 7, at, None, "x"),
            ("t", 0, 8, at, None, "X"), ("u", 0, 1, at, "k", "")]
    late = [("t", 0, 20, at, None, "x"), ("u", 0, 2, at, "k", ""), ("u", 0, 3, at, "k", "new")]
    write = lambda part, name: spark.createDataFrame(part, jobs_schema()).write.parquet(f"{scratch}/in/{name}")
    write(rows, "a")
    first = jobs.first_arrivals(spark, f"{scratch}/in/*", work=f"{scratch}/w")
    assert sorted((r.topic, r.offset) for r in first.collect()) == [("t", 5), ("t", 6), ("t", 7), ("t", 8), ("u", 1)]
    write(late, "b")
    again = jobs.first_arrivals(spark, f"{scratch}/in/*", work=f"{scratch}/w")
    assert sorted((r.topic, r.offset) for r in again.collect()) == [("t", 5), ("t", 6), ("t", 7), ("t", 8), ("u", 1), ("u", 3)]


def jobs_schema():
    from tessera.sources.messages import MESSAGE_SCHEMA

    return MESSAGE_SCHEMA


def test_topic_counts_take_several_files_a_batch(spark, scratch):
    source = _message_files(os.path.join(scratch, "in"), [
        [("app-log", None, "a", _t(1, m)), ("web-log", None, "b", _t(2, m)), ("digits", None, "1", _t(1, m))] for m in range(4)])
    work = os.path.join(scratch, "w")
    got = jobs.topic_union_counts(spark, source, work=work, files_per_batch=2).collect()
    assert sorted((r.topic, r.messages) for r in got) == [("app-log", 4), ("web-log", 4)]
    assert sorted(name for name in os.listdir(f"{work}/out") if name.startswith("batch_id=")) == ["batch_id=0", "batch_id=1"]
