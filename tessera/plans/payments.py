"""Jobs over the payments file (``order_id,user_id,payment,product_id``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import exclusive_range, head, inclusive_range, tail
from tessera.functions.text import field, is_blank, jvm_split, parse_int, parse_long, parse_once
from tessera.operators.aggregate import expand_runs, mean_by_key_int, reduce_by_key_with, sorted_values, value_runs
from tessera.operators.joins import hot_keys, join_hot_keys
from tessera.operators.partitioning import modulo_partition, partition_by_key, partition_profile
from tessera.operators.ranking import top_n, write_ranked
from tessera.session import work_dir
from tessera.sources.files import read_lines
from tessera.sources.records import member_records, payment_fields, payment_records
from tessera.sources.tables import table_path
from tessera.plans import duckdb_text as sqlx
from tessera.plans.ratings import valid_ratings
from tessera.plans.duckdb_text import MEMBER_RECORDS, PAYMENT_FIELDS, VALID_RATINGS


def _payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "payment_lines"))


def valid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_records(_payment_lines(spark, tables_dir))


def payment_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per quality reason: blank, field_count, bad_number or ok."""
    return (payment_fields(_payment_lines(spark, tables_dir))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


def payment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: valid lines, exact payment sum, smallest and largest payment."""
    return valid_payments(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("payment").cast("bigint")).alias("total_payment"),
        F.min("payment").alias("min_payment"),
        F.max("payment").alias("max_payment"))


def user_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, smallest and largest payment and line count per user."""
    return valid_payments(spark, tables_dir).groupBy("user_id").agg(
        F.sum(F.col("payment").cast("bigint")).alias("total_payment"),
        F.min("payment").alias("min_payment"),
        F.max("payment").alias("max_payment"),
        F.count(F.lit(1)).alias("lines"))


def user_mean_payment_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean payment per user (sum div count, truncated toward zero)."""
    return mean_by_key_int(valid_payments(spark, tables_dir), "user_id", "payment", "mean_payment")


def user_payment_folds(spark: SparkSession, tables_dir: str, seed: int = 10) -> DataFrame:
    """Per user: sorted payments, doubled, head, tail and left and right folds.

    Payments are reduced to ascending ``(value, copies)`` runs per user
    first.  The folds have closed forms over the runs, so they need no pass
    over the expanded list:

    * left fold with ``-`` from ``seed``: ``seed - sum(p)``;
    * right fold ``p1 - (p2 - (... - (pn - seed)))``: the alternating sum
      ``p1 - p2 + p3 ...`` plus ``(-1)^n * seed``.  A run of ``c`` copies of
      ``v`` starting at position ``s`` adds ``v * (-1)^(s-1)`` when ``c`` is
      odd and nothing when it is even.
    """
    runs = value_runs(valid_payments(spark, tables_dir), ["user_id"], "payment")
    n = F.aggregate(runs["runs"], F.lit(0).cast("bigint"), lambda acc, r: acc + r["copies"])
    total = F.aggregate(runs["runs"], F.lit(0).cast("bigint"),
                        lambda acc, r: acc + r["v"].cast("bigint") * r["copies"])
    start = F.struct(F.lit(1).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("acc"))

    def step(state, r):
        v = r["v"].cast("bigint")
        signed = F.when(state["pos"] % 2 == 1, v).otherwise(-v)
        return F.struct((state["pos"] + r["copies"]).alias("pos"),
                        (state["acc"] + F.when(r["copies"] % 2 == 1, signed)
                         .otherwise(F.lit(0).cast("bigint"))).alias("acc"))

    alternating = F.aggregate(runs["runs"], start, step, lambda state: state["acc"])
    sign_seed = F.when(n % 2 == 0, F.lit(seed)).otherwise(F.lit(-seed)).cast("bigint")
    payments = expand_runs(runs["runs"])
    return runs.select(
        "user_id",
        payments.alias("payments"),
        F.transform(payments, lambda p: p.cast("bigint") * 2).alias("doubled"),
        F.get(payments, 0).alias("head"),
        F.slice(payments, 2, F.greatest(F.size(payments) - 1, F.lit(0))).alias("tail"),
        (F.lit(seed).cast("bigint") - total).alias("fold_left"),
        (alternating + sign_seed).alias("fold_right"))


def order_array_slices(spark: SparkSession, tables_dir: str, before: int = 1, after: int = 4) -> DataFrame:
    """Per user, edits of the sorted payment list and every second of its positions.

    ``prepended`` has ``before`` put in front, ``extended`` also ``after`` at the end.
    """
    lists = sorted_values(valid_payments(spark, tables_dir), ["user_id"], "payment", "payments")
    payments, n = F.col("payments"), F.size("payments")
    prepended = F.array_prepend(payments, F.lit(before))
    return lists.select(
        "user_id", head(payments).alias("head"), tail(payments).alias("tail"), prepended.alias("prepended"),
        F.array_append(prepended, F.lit(after)).alias("extended"),
        exclusive_range(F.lit(1), n, 2).alias("range_exclusive"),
        inclusive_range(F.lit(1), n, 2).alias("range_inclusive"))


#: Size classes of payments: name, smallest and largest payment.
SIZE_CLASSES = (("small", 0, 49), ("medium", 50, 199), ("large", 200, 9999))


def payment_case_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid payment with its size class and the number of payments in that class."""
    label = F.lit("other")
    for name, low, high in SIZE_CLASSES:
        label = F.when(F.col("payment").between(low, high), name).otherwise(label)
    labelled = valid_payments(spark, tables_dir).withColumn("size_class", label)
    # One row per class, so the broadcast never grows.
    counts = labelled.groupBy("size_class").agg(F.count(F.lit(1)).alias("class_payments"))
    return labelled.join(F.broadcast(counts), "size_class").select(
        "order_id", "user_id", "payment", "product_id", "size_class", "class_payments")


@F.pandas_udf(T.LongType())
def plus_ten(payment: pd.Series) -> pd.Series:
    return payment + 10


def _wider(one: dict, other: dict) -> dict:
    return {"total": one["total"] + other["total"], "high": max(one["high"], other["high"]),
            "low": min(one["low"], other["low"])}


def user_udf_scores(spark: SparkSession, tables_dir: str, score=plus_ten, reduce=_wider) -> DataFrame:
    """Payments scored by a user function and reduced per user by another one.

    ``agrees`` tells whether built-in functions give the same figures, which
    they do for the default functions.
    """
    payments = valid_payments(spark, tables_dir).select("user_id", F.col("payment").cast("bigint").alias("payment"))
    scored = payments.select("user_id", score("payment").alias("s"))
    figures = scored.select("user_id", F.struct(F.col("s").alias("total"), F.col("s").alias("high"),
                                                F.col("s").alias("low")).alias("figures"))
    reduced = reduce_by_key_with(figures, "user_id", "figures", reduce, "struct<total:bigint,high:bigint,low:bigint>")
    plain = F.col("payment") + 10
    builtin = payments.groupBy("user_id").agg(
        F.struct(F.sum(plain).alias("total"), F.max(plain).alias("high"), F.min(plain).alias("low")).alias("builtin"))
    return reduced.join(builtin, "user_id").select(
        "user_id", F.col("figures.total").alias("total_score"), F.col("figures.high").alias("max_score"),
        F.col("figures.low").alias("min_score"), (F.col("figures") == F.col("builtin")).alias("agrees"))


def top_payment_values(lines: DataFrame) -> DataFrame:
    """Payments of the lines the top-n report counts.

    A line counts when it is not blank, splits into exactly four fields and
    its third field is a 32-bit integer.
    """
    def fields(p):
        return [F.size(p).alias("_n"), parse_int(field(p, 2)).alias("payment")]
    parsed = parse_once(lines.filter(~is_blank("line")), jvm_split(F.col("line"), ","), fields)
    return parsed.filter((F.col("_n") == 4) & F.col("payment").isNotNull()).select("payment")


def top_payments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest payments, ranked from 1."""
    return top_n(top_payment_values(_payment_lines(spark, tables_dir)),
                 [F.col("payment").desc()], n).select("rank", "payment")


def secondary_sort_keys(lines: DataFrame) -> DataFrame:
    """Lines with two leading integer fields ``k1, k2``; others are skipped."""
    def fields(p):
        return [parse_long(field(p, 0)).alias("k1"), parse_long(field(p, 1)).alias("k2")]
    parsed = parse_once(lines.filter(~is_blank("line")), jvm_split(F.col("line"), ","), fields, keep=("line",))
    return parsed.filter(F.col("k1").isNotNull() & F.col("k2").isNotNull())


def payment_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines ordered by k1 then k2 (both descending), then the text; with positions.

    The ordered lines are also written as text to a new folder.
    """
    keyed = secondary_sort_keys(_payment_lines(spark, tables_dir))
    order = [F.col("k1").desc(), F.col("k2").desc(), F.col("line").asc()]
    return write_ranked(keyed, order, F.col("line"), work_dir(spark, "payment-secondary-sort"),
                        job="sorted-payments").select("position", "line")


def payment_partitions(lines: DataFrame, n: int = 10) -> DataFrame:
    """Counted lines with ``partition = user_id mod n`` (non-negative) and the user id."""
    parsed = parse_once(lines, jvm_split(F.col("line"), ","),
                        lambda p: [parse_long(field(p, 1)).alias("user_id")], keep=("line",))
    return (parsed.filter(F.col("user_id").isNotNull())
            .select(modulo_partition(F.col("user_id"), n).alias("partition"), "user_id", "line"))


def payment_mod_partition(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Send each line to partition ``user_id mod n`` and write one file per partition."""
    rows = payment_partitions(_payment_lines(spark, tables_dir), n)
    out = work_dir(spark, "payment-mod-partition")
    partition_by_key(rows, F.col("partition"), n).select("line").write.text(out)
    return rows.select("partition", "line")


def payment_partition_profile(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Lines, distinct users and user range per user-modulo partition."""
    return partition_profile(payment_partitions(_payment_lines(spark, tables_dir), n),
                             "partition", "user_id")


def payments_with_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of valid payments with member records on the user id.

    A heavy payer holds a large share of the payment rows; the join splits
    such keys over several tasks (see :func:`join_hot_keys`).
    """
    lines = _payment_lines(spark, tables_dir)
    payments = payment_records(lines)
    # Hot users are found on a 1% sample of the raw lines, so only the
    # sample is parsed for the decision.
    hot = hot_keys(payment_records(lines.sample(fraction=0.01, seed=7)), "user_id", sample_fraction=1.0)
    members = member_records(read_lines(spark, table_path(tables_dir, "member_lines")))
    joined = join_hot_keys(payments, members.withColumnRenamed("id", "user_id"), "user_id", keys=hot)
    return joined.select("order_id", "user_id", "payment", "product_id", "name", "gender", "age")


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and total beside rating count and mean, per user of either file."""
    pay = valid_payments(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("payment").cast("bigint")).alias("total_payment"))
    rate = valid_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    joined = pay.join(rate, "user_id", "full_outer")
    return joined.select("user_id", F.coalesce("payments", F.lit(0)).alias("payments"), "total_payment",
                         F.coalesce("ratings", F.lit(0)).alias("ratings"), "mean_rating")


# ------------------------- the same results in DuckDB SQL, for tests


sql_split, sql_int, sql_long, sql_blank = sqlx.jvm_split, sqlx.parse_int, sqlx.parse_long, sqlx.is_blank

PAYMENT_LINE_QUALITY_SQL = f"""WITH {PAYMENT_FIELDS}
SELECT reason, count(*) AS lines FROM payment_fields GROUP BY reason"""

PAYMENT_TOTAL_SQL = f"""WITH {PAYMENT_FIELDS}
SELECT count(*) AS lines, sum(payment)::BIGINT AS total_payment, min(payment) AS min_payment,
       max(payment) AS max_payment FROM valid_payments"""

USER_PAYMENT_TOTALS_SQL = f"""WITH {PAYMENT_FIELDS}
SELECT user_id, sum(payment)::BIGINT AS total_payment, min(payment) AS min_payment, max(payment) AS max_payment,
       count(*) AS lines FROM valid_payments GROUP BY user_id"""

USER_MEAN_PAYMENT_INT_SQL = f"""WITH {PAYMENT_FIELDS},
s AS (SELECT user_id, sum(payment)::BIGINT AS total, count(*) AS n FROM valid_payments GROUP BY user_id)
SELECT user_id, (CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END)::BIGINT AS mean_payment FROM s"""

ORDER_ARRAY_SLICES_SQL = f"""WITH {PAYMENT_FIELDS},
l AS (SELECT user_id, list(payment ORDER BY payment) AS p FROM valid_payments GROUP BY user_id)
SELECT user_id, p[1] AS head, p[2:] AS tail, list_prepend(1, p) AS prepended,
       list_append(list_prepend(1, p), 4) AS extended, range(1, len(p), 2)::INT[] AS range_exclusive,
       range(1, len(p) + 1, 2)::INT[] AS range_inclusive FROM l"""

PAYMENT_CASE_LABELS_SQL = f"""WITH {PAYMENT_FIELDS},
c AS (SELECT order_id, user_id, payment, product_id,
             CASE WHEN payment BETWEEN 0 AND 49 THEN 'small' WHEN payment BETWEEN 50 AND 199 THEN 'medium'
                  WHEN payment BETWEEN 200 AND 9999 THEN 'large' ELSE 'other' END AS size_class FROM valid_payments)
SELECT *, count(*) OVER (PARTITION BY size_class) AS class_payments FROM c"""

USER_UDF_SCORES_SQL = f"""WITH {PAYMENT_FIELDS}
SELECT user_id, sum(payment + 10)::BIGINT AS total_score, max(payment::BIGINT + 10) AS max_score,
       min(payment::BIGINT + 10) AS min_score, true AS agrees FROM valid_payments GROUP BY user_id"""

USER_PAYMENT_FOLDS_SQL = f"""WITH {PAYMENT_FIELDS},
l AS (SELECT user_id, list(payment ORDER BY payment) AS payments FROM valid_payments GROUP BY user_id)
SELECT user_id, payments,
       list_transform(payments, lambda p: p::BIGINT * 2) AS doubled,
       payments[1] AS head,
       payments[2:] AS tail,
       list_reduce(list_transform(payments, lambda p: p::BIGINT), lambda acc, p: acc - p, 10::BIGINT) AS fold_left,
       list_reduce(list_reverse(list_transform(payments, lambda p: p::BIGINT)), lambda acc, p: p - acc, 10::BIGINT)
         AS fold_right
FROM l"""

TOP_PAYMENTS_SQL = f"""WITH counted AS (
  SELECT {sql_int('p[3]')} AS payment FROM (SELECT line, {sql_split('line', ',')} AS p FROM payment_lines)
  WHERE NOT {sql_blank('line')} AND len(p) = 4)
SELECT (row_number() OVER (ORDER BY payment DESC))::INTEGER AS rank, payment
FROM counted WHERE payment IS NOT NULL ORDER BY payment DESC LIMIT 5"""

PAYMENT_SECONDARY_SORT_SQL = f"""WITH keyed AS (
  SELECT line, {sql_long('p[1]')} AS k1, {sql_long('p[2]')} AS k2
  FROM (SELECT line, {sql_split('line', ',')} AS p FROM payment_lines) WHERE NOT {sql_blank('line')})
SELECT row_number() OVER (ORDER BY k1 DESC, k2 DESC, line ASC) AS position, line
FROM keyed WHERE k1 IS NOT NULL AND k2 IS NOT NULL"""

_PAYMENT_PARTITIONS = f"""parted AS (
  SELECT (((user_id % 10) + 10) % 10)::INTEGER AS partition, user_id, line
  FROM (SELECT line, {sql_long(sql_split('line', ',') + '[2]')} AS user_id FROM payment_lines)
  WHERE user_id IS NOT NULL)"""

PAYMENT_MOD_PARTITION_SQL = f"""WITH {_PAYMENT_PARTITIONS} SELECT partition, line FROM parted"""

PAYMENT_PARTITION_PROFILE_SQL = f"""WITH {_PAYMENT_PARTITIONS}
SELECT partition, count(*) AS line_count, count(DISTINCT user_id) AS distinct_users, min(user_id) AS min_user,
       max(user_id) AS max_user FROM parted GROUP BY partition"""

PAYMENTS_WITH_MEMBERS_SQL = f"""WITH {PAYMENT_FIELDS}, {MEMBER_RECORDS}
SELECT p.order_id, p.user_id, p.payment, p.product_id, m.name, m.gender, m.age
FROM valid_payments p JOIN member_records m ON p.user_id = m.id"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {PAYMENT_FIELDS}, {VALID_RATINGS},
p AS (SELECT user_id, count(*) AS payments, sum(payment)::BIGINT AS total_payment FROM valid_payments GROUP BY user_id),
r AS (SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM valid_ratings GROUP BY user_id)
SELECT coalesce(p.user_id, r.user_id) AS user_id, coalesce(p.payments, 0) AS payments, p.total_payment,
       coalesce(r.ratings, 0) AS ratings, r.mean_rating
FROM p FULL OUTER JOIN r ON p.user_id = r.user_id"""
