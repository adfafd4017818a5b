"""Operators against brute-force versions computed in Python."""

import collections
import os
import random

from pyspark.sql import functions as F

from tessera.operators.aggregate import cogroup, mean_by_key_int, number_copies, sorted_values
from tessera.operators.joins import join_hot_keys
from tessera.operators.partitioning import modulo_partition, partition_by_key
from tessera.operators.ranking import global_rank, top_n, write_ranked


def test_global_rank_is_gap_free_and_ordered_with_a_hot_value(spark):
    rnd = random.Random(3)
    values = [7] * 3000 + [rnd.randint(-50, 50) for _ in range(2000)] + [-(2 ** 31), 2 ** 31 - 1]
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(7)
    ranked = global_rank(df, [F.col("value").asc()], "rank", job="test-rank").collect()
    got = sorted((r["rank"], r["value"]) for r in ranked)
    assert [r for r, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values)


def test_global_rank_multi_key_descending(spark):
    rows = [(1, 9, "1,9"), (10, 2, "10,2"), (2, 5, "2,5"), (10, 3, "10,3"), (10, 3, "10,3")]
    df = spark.createDataFrame(rows, "k1 long, k2 long, line string")
    ranked = global_rank(df, [F.col("k1").desc(), F.col("k2").desc(), F.col("line")], "position", job="t")
    assert [r.line for r in ranked.orderBy("position").collect()] == ["10,3", "10,3", "10,2", "2,5", "1,9"]


def test_ranked_text_and_rows_come_in_one_order(spark, scratch):
    rnd = random.Random(4)
    values = [7] * 2000 + [rnd.randint(-50, 50) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(7)
    folder = os.path.join(scratch, "text")
    ranked = write_ranked(df, [F.col("value").asc()], F.concat_ws(":", "rank", "value"), folder, "rank")
    expected = list(enumerate(sorted(values), 1))
    assert sorted(map(tuple, ranked.collect())) == expected
    lines = []
    files = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    for name in files:
        with open(os.path.join(folder, name), encoding="utf-8") as part:
            lines += part.read().splitlines()
    assert len(files) > 1 and lines == [f"{rank}:{value}" for rank, value in expected]


def test_ranked_output_of_no_rows(spark, scratch):
    df = spark.createDataFrame([], "value int")
    assert write_ranked(df, [F.col("value")], F.col("value").cast("string"), os.path.join(scratch, "none")).count() == 0


def test_top_n_ties_take_separate_ranks(spark):
    df = spark.createDataFrame([(p,) for p in [40, 90, 90, 10, 5, 90, 1]], "payment int")
    got = [(r["rank"], r.payment) for r in top_n(df, [F.col("payment").desc()], 5).orderBy("rank").collect()]
    assert got == [(1, 90), (2, 90), (3, 90), (4, 40), (5, 10)]
    assert top_n(df.limit(2), [F.col("payment").desc()], 5).count() == 2


def test_sorted_values_and_int_mean(spark):
    pairs = [(1, 5), (3, 4), (1, 7), (4, 3), (1, 5), (2, -13), (2, 0)]
    df = spark.createDataFrame(pairs, "k int, v int")
    got = {r.k: r.vs for r in sorted_values(df, ["k"], "v", "vs").collect()}
    assert got == {1: [5, 5, 7], 2: [-13, 0], 3: [4], 4: [3]}
    means = {r.k: r.m for r in mean_by_key_int(df, "k", "v", "m").collect()}
    assert means == {1: 5, 2: -6, 3: 4, 4: 3}


def test_cogroup_gives_empty_lists_for_missing_sides(spark):
    left = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id long, t string")
    right = spark.createDataFrame([(1, 2.0), (3, 1.0), (3, 1.0)], "id long, r double")
    got = {r.id: (r.ts, r.rs) for r in cogroup(left, right, "id", "t", "r", "ts", "rs").collect()}
    assert got == {1: (["a", "b"], [2.0]), 2: (["c"], []), 3: ([], [1.0, 1.0])}


def test_number_copies_numbers_each_copy_once(spark):
    rows = [("a",)] * 5 + [("b",)] * 2 + [("c",)]
    df = spark.createDataFrame(rows, "line string")
    got = sorted((r.line, r.copy) for r in number_copies(df, ["line"], chunk=2).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1), ("b", 2), ("c", 1)]


def test_join_hot_keys_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 40)] + [(None, 0)],
                                "user_id long, v long")
    small = spark.createDataFrame([(1, "x"), (1, "y"), (5, "z"), (77, "w")], "user_id long, name string")
    salted = sorted(tuple(r) for r in join_hot_keys(big, small, "user_id", keys=[1], buckets=8).collect())
    plain = sorted(tuple(r) for r in big.join(small, "user_id").collect())
    assert salted == plain and len(plain) == 1001
    left = sorted(map(repr, (tuple(r) for r in join_hot_keys(big, small, "user_id", "left").collect())))
    assert left == sorted(map(repr, (tuple(r) for r in big.join(small, "user_id", "left").collect())))


def test_partition_by_key_puts_each_residue_in_its_file(spark, scratch):
    df = spark.range(1, 51).select(F.col("id").alias("v"))
    out = os.path.join(scratch, "parts")
    partition_by_key(df.withColumn("p", modulo_partition(F.col("v"), 10)), F.col("p"), 10) \
        .select(F.col("v").cast("string")).write.text(out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    contents = {}
    for f in files:
        with open(os.path.join(out, f)) as fh:
            contents[int(f.split("-")[1])] = sorted(int(x) for x in fh.read().split())
    assert contents[0] == [10, 20, 30, 40, 50]
    assert contents[1] == [1, 11, 21, 31, 41]
    assert all(all(v % 10 == p for v in vs) for p, vs in contents.items())
    neg = spark.createDataFrame([(-3,), (-10,)], "v long").select(modulo_partition(F.col("v"), 10).alias("p"))
    assert sorted(r.p for r in neg.collect()) == [0, 7]


def test_user_payment_folds_match_brute_force(spark, tables):
    from tessera.plans.payments import user_payment_folds, valid_payments
    got = {r.user_id: r for r in user_payment_folds(spark, tables).collect()}
    payments = collections.defaultdict(list)
    for r in valid_payments(spark, tables).collect():
        payments[r.user_id].append(r.payment)
    assert set(got) == set(payments)
    for user, ps in payments.items():
        ps.sort()
        left = 10
        for p in ps:
            left -= p
        right = 10
        for p in reversed(ps):
            right = p - right
        row = got[user]
        assert row.payments == ps and row.doubled == [2 * p for p in ps]
        assert row.head == ps[0] and row.tail == ps[1:]
        assert (row.fold_left, row.fold_right) == (left, right)


def test_fold_example_from_one_to_five(spark, scratch):
    from tessera.plans.payments import user_payment_folds
    lines = [f"{i},1,{p},9" for i, p in enumerate([3, 1, 5, 2, 4])] + ["9,2,7,1", "bad", ""]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{scratch}/payment_lines.parquet")
    got = {r.user_id: (r.payments, r.fold_left, r.fold_right, r.tail) for r in user_payment_folds(spark, scratch).collect()}
    assert got[1] == ([1, 2, 3, 4, 5], -5, -7, [2, 3, 4, 5])
    assert got[2] == ([7], 3, -3, [])


def test_reduce_by_key_with_python_function(spark):
    from tessera.operators.aggregate import reduce_by_key_with
    rows = [(1, 2), (1, 3), (2, 5), (1, 4), (3, -1)] * 3
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    got = {r.k: r.v for r in reduce_by_key_with(df, "k", "v", lambda a, b: a * b, "bigint").collect()}
    assert got == {1: (2 * 3 * 4) ** 3, 2: 125, 3: -1}


def test_key_by_keys_values_and_map_values(spark):
    from tessera.operators.keyed import key_by, keys, map_values, values
    df = spark.createDataFrame([("Hadoop", 5), ("Spark", 2), ("Hadoop", 7)], "word string, n int")
    pairs = key_by(df, F.upper("word"))
    assert sorted(r.key for r in keys(pairs).collect()) == ["HADOOP", "HADOOP", "SPARK"]
    assert sorted(tuple(r) for r in values(pairs).collect()) == [("Hadoop", 5), ("Hadoop", 7), ("Spark", 2)]
    doubled = map_values(pairs, lambda v: v["n"] * 2)
    assert sorted((r.key, r.value) for r in doubled.collect()) == [("HADOOP", 10), ("HADOOP", 14), ("SPARK", 4)]


def test_reduce_all(spark):
    from tessera.operators.keyed import reduce_all
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5]], "v int").repartition(3)
    assert reduce_all(df, "v", "product").first()[0] == 120.0
    assert reduce_all(df, "v", "sum").first()[0] == 15
    assert reduce_all(df.limit(0), "v", "max").first()[0] is None


def test_reduce_by_key_keeps_large_keys_apart_beside_null(spark):
    from tessera.operators.aggregate import reduce_by_key_with
    rows = [(None, 1), (2**53, 2), (2**53 + 1, 3), (2**53, 4), (None, 5)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(3)
    got = {r.k: r.v for r in reduce_by_key_with(df, "k", "v", lambda a, b: a + b, "bigint").collect()}
    assert got == {None: 6, 2**53: 6, 2**53 + 1: 3}


def test_publishing_again_returns_only_its_own_rows(spark, scratch):
    from tessera.sources.messages import publish_messages
    df = spark.createDataFrame([("007", None, "a")], "topic string, key string, value string")
    for _ in range(2):
        assert [tuple(r) for r in publish_messages(df, folder=f"{scratch}/topics").collect()] == [("007", None, "a")]


def test_latest_attributes_follow_the_order_of_writes(spark):
    from tessera.plans.students import latest_attributes
    # Made-up members and cells for the test.
    members = spark.createDataFrame(
        [("7:Ann:F:30", 7, "Ann", "F", "30"), ("7:Bea:F: 31", 7, "Bea", "F", " 31"), ("8:Cy::4", 8, "Cy", "", "4")],
        "line string, id bigint, name string, gender string, age_text string")
    cells = spark.createDataFrame(
        [("7", "info", "name", 2, b"Dee"), ("7", "info", "name", 1, b"Eve"), ("7", "info", "gender", 1, b" "),
         ("8", "score", "math", 1, b"5"), ("9", "info", "name", 1, b"Flo"), ("08", "info", "name", 1, b"Gil")],
        "row_key string, family string, qualifier string, ts bigint, value binary")
    got = {r.id: (r.attributes, r.filled) for r in latest_attributes(members, cells).collect()}
    assert got == {7: ({"name": "Dee", "gender": " ", "age": " 31"}, {"name": "Dee", "age": " 31"}),
                   8: ({"name": "Cy", "gender": "", "age": "4"}, {"name": "Cy", "age": "4"})}
