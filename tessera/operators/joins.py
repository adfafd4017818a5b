"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, sample_fraction: float = 0.01, min_share: float = 0.02,
             max_keys: int = 64, seed: int = 7) -> list:
    """Keys that hold at least ``min_share`` of a sample of ``df``.

    At most ``max_keys`` keys come back (no more than ``1 / min_share`` can
    qualify anyway), so the list is small enough to ship in the plan.  The
    sample only steers the work split; results never depend on it.
    """
    sample = df.select(key).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    rows = (counts.filter(F.col("count") >= F.lit(max(1.0, total * min_share)))
            .orderBy(F.col("count").desc()).limit(max_keys).collect())
    return [r[key] for r in rows if r[key] is not None]


def join_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                  keys: list | None = None, buckets: int | None = None, seed: int = 11) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading hot keys over ``buckets`` tasks.

    Rows of ``big`` with a hot key get a salt in ``[0, buckets)`` from a hash
    of their row id (stable when a task is rerun over the same split); the
    matching rows of ``small`` are copied once per salt value, so every pair
    is produced exactly once and no task holds a whole hot key.  By default
    there are as many buckets as shuffle partitions, so a hot key is spread as
    widely as the rest of the data.  Other keys
    join with salt 0 and are left to the adaptive planner (broadcast when
    ``small`` is small, sort-merge with skew splitting otherwise).  Supports
    ``inner`` and ``left`` joins with ``big`` on the left.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"unsupported join type {how}")
    if keys is None:
        keys = hot_keys(big, key)
    if not keys:
        return big.join(small, key, how)
    buckets = buckets or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(keys)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)),
                                       F.lit(buckets)).cast("int")).otherwise(F.lit(0)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
