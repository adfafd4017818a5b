"""Array and map expressions against Python folds."""

import functools

from pyspark.sql import functions as F

from tessera.functions.arrays import (
    exclusive_range, fold_left, fold_right, head, inclusive_range, map_upsert, map_values_where, range_sum, tail,
)


def test_folds_match_python(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5],), ([7],), ([],)], "a array<int>")
    got = df.select(fold_left("a", F.lit(10), lambda acc, x: acc - x).alias("l"),
                    fold_right("a", F.lit(10), lambda x, acc: x - acc).alias("r")).collect()
    want = []
    for a in ([1, 2, 3, 4, 5], [7], []):
        left = functools.reduce(lambda acc, x: acc - x, a, 10)
        right = functools.reduce(lambda acc, x: x - acc, reversed(a), 10)
        want.append((left, right))
    assert [(r.l, r.r) for r in got] == want
    assert want[0] == (-5, -7)


def test_range_sum_and_ranges(spark):
    df = spark.createDataFrame([(1, 6), (3, 1), (-2, 2)], "a int, b int")
    got = df.select(range_sum(F.col("a"), F.col("b"), lambda i: i * i).alias("sq"),
                    range_sum(F.col("a"), F.col("b"), lambda i: F.pow(F.lit(2), i)).alias("p2"),
                    inclusive_range(F.col("a"), F.col("b")).alias("to"),
                    exclusive_range(F.col("a"), F.col("b")).alias("until")).collect()
    assert [(r.sq, r.p2) for r in got] == [(91, 126), (0, 0), (10, 7)]
    assert [r.to for r in got] == [[1, 2, 3, 4, 5, 6], [], [-2, -1, 0, 1, 2]]
    assert [r.until for r in got] == [[1, 2, 3, 4, 5], [], [-2, -1, 0, 1]]


def test_edits_and_maps(spark):
    df = spark.createDataFrame([([3, 1, 2], {"a": "1", "b": "x"})], "a array<int>, m map<string,string>")
    r = df.select(head("a").alias("h"), tail("a").alias("t"),
                  F.array_prepend("a", 0).alias("pre"), F.array_append("a", 9).alias("app"),
                  map_upsert(F.col("m"), F.lit("b"), F.lit("y")).alias("up"),
                  map_upsert(F.col("m"), F.lit("c"), F.lit("z")).alias("ins"),
                  map_values_where(F.col("m"), lambda v: v.rlike("^[0-9]+$")).alias("num")).first()
    assert (r.h, r.t, r.pre, r.app) == (3, [1, 2], [0, 3, 1, 2], [3, 1, 2, 9])
    assert r.up == {"a": "1", "b": "y"} and r.ins == {"a": "1", "b": "x", "c": "z"} and r.num == {"a": "1"}


def test_ranges_with_steps(spark):
    row = spark.range(1).select(
        inclusive_range(F.lit(10), F.lit(1), -3).alias("down"), exclusive_range(F.lit(1), F.lit(5), 2).alias("odd"),
        exclusive_range(F.lit(3), F.lit(1), -1).alias("back"), inclusive_range(F.lit(1), F.lit(5), -1).alias("none")).first()
    assert tuple(row) == ([10, 7, 4, 1], [1, 3], [3, 2], [])
