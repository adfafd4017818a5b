"""Recommendations by matrix factorisation, without a table of all user and item pairs.

Ratings are explained by a damped mean per item and, for what that leaves
over, by factors of users and items that ``ALS`` learns.  The best items of
every user then come from bounded blocks of items.  Within a block, items of
about the same mean and length of factors form a group.  No prediction for a
group exceeds its highest mean plus the user's length times its greatest one,
so groups that cannot reach a user's best few are left out.  The result is
that of all pairs, at a small part of their cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize
from tessera.operators.ranking import global_rank
from tessera.sources.files import spread

RANK = 8                     # factors of each user and item
DAMPING = 10.0               # ratings of average value added to every item's mean
ITEMS_PER_BLOCK = 1 << 18    # items whose factors are broadcast together (about 25 MB)
ITEMS_PER_GROUP = 256        # items with one bound for all of them
SCORES_AT_ONCE = 1 << 21     # predictions or bounds that a task holds


def numbered(ids: DataFrame, id_col: str, number: str) -> DataFrame:
    """Distinct ids of any 64-bit value with the dense 32-bit numbers that the factorisation needs."""
    ranked = global_rank(ids.select(id_col).distinct(), [F.col(id_col)], number, job=f"{number}-numbers")
    return ranked.select(id_col, F.col(number).cast("int").alias(number))


def recommend(ratings: DataFrame, user: str, item: str, rating: str, count: int = 5, iterations: int = 8,
              regularisation: float = 0.1, seed: int = 42) -> DataFrame:
    """For every user the ``count`` items with the highest predicted rating that the user has not rated.

    Columns ``user``, ``rank`` from 1, ``item`` and ``predicted_rating``;
    equal predictions go by item id.  Every row of ``ratings`` counts, repeated
    ones too.  A user who has rated everything has no row.
    """
    names = [user, item, rating]
    ratings = materialize(ratings.select(*names).toDF("user", "item", "rating"), "ratings")
    users, items = numbered(ratings, "user", "u"), numbered(ratings, "item", "i")
    average = ratings.agg(F.avg("rating")).collect()[0][0] or 0.0
    means = ratings.groupBy("item").agg(
        ((F.sum("rating") + average * DAMPING) / (F.count(F.lit(1)) + DAMPING)).alias("base"))
    items = materialize(items.join(means, "item"), "rated-items")
    known = ratings.join(items, "item").join(users, "user")
    known = materialize(known.select("u", "i", (F.col("rating") - F.col("base")).alias("left")), "known-ratings")
    if known.isEmpty():
        none = ratings.select("user", F.lit(1).alias("rank"), "item", F.lit(0.0)).limit(0)
        return none.toDF(user, "rank", item, "predicted_rating")
    model = ALS(rank=RANK, maxIter=iterations, regParam=regularisation, seed=seed, userCol="u", itemCol="i",
                ratingCol="left", checkpointInterval=-1).fit(known)
    factors = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("factors"))
    factors = materialize(items.join(factors, "i").select("i", "item", "base", "factors"), "item-factors")
    # A user's list holds distinct items, so it never outgrows the items themselves.
    rated = known.groupBy("u").agg(F.sort_array(F.collect_set("i")).alias("rated"))
    takers = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("factors")).join(rated, "u")
    takers = spread(materialize(takers.join(users, "u").select("user", "rated", "factors"), "user-factors"))
    total = factors.count()
    best = None
    for low in range(1, total + 1, ITEMS_PER_BLOCK):
        block = factors.where(F.col("i").between(low, low + ITEMS_PER_BLOCK - 1)).orderBy("i").toArrow()
        found = _best_in_block(takers, block, low, count)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("user").orderBy(F.desc("predicted_rating"), F.asc("item"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("user", "rank", "item", "predicted_rating").toDF(user, "rank", item, "predicted_rating")


def _best_in_block(takers: DataFrame, block: pa.Table, low: int, count: int) -> DataFrame:
    """The best ``count`` items of one block for every user; the block's items are ordered by id."""
    matrix = np.array(block.column("factors").to_pylist(), dtype=np.float64).reshape(len(block), -1)
    shared = takers.sparkSession.sparkContext.broadcast(
        (block.column("item").to_numpy(), block.column("base").to_numpy(), matrix))
    schema = takers.select("user").schema.add("item", "long").add("predicted_rating", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = ItemGroups(*shared.value)
        step = max(1, SCORES_AT_ONCE // max(ITEMS_PER_GROUP, len(groups.starts)))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                own = np.array(part.column("factors").to_pylist(), dtype=np.float64)
                rated = part.column("rated")
                rows = np.repeat(np.arange(len(part)), rated.value_lengths().to_numpy())
                places = rated.flatten().to_numpy() - low
                inside = (places >= 0) & (places < len(groups.ids))
                items, scores = groups.best(own, rows[inside], places[inside], count)
                rows, picks = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [part.column("user").take(pa.array(rows)), pa.array(items[rows, picks]), pa.array(scores[rows, picks])],
                    names=schema.names)

    return takers.select("user", "rated", "factors").mapInArrow(run, schema)


class ItemGroups:
    """Items in groups of similar mean and length of factors, to find the best ones without computing all."""

    def __init__(self, ids: np.ndarray, base: np.ndarray, factors: np.ndarray):
        length = np.linalg.norm(factors, axis=1)
        # Slices by mean, each cut by length: about as many slices as groups in a slice.
        slice_size = ITEMS_PER_GROUP * max(1, round((len(ids) / ITEMS_PER_GROUP) ** 0.5))
        by_base = np.empty(len(ids), dtype=np.int64)
        by_base[np.argsort(-base, kind="stable")] = np.arange(len(ids))
        order = np.lexsort((-length, by_base // slice_size))
        self.place = np.empty(len(ids), dtype=np.int64)
        self.place[order] = np.arange(len(ids))
        self.ids, self.base, self.factors = ids[order], base[order], factors[order]
        self.starts = np.arange(0, len(ids), ITEMS_PER_GROUP)
        self.highest = np.maximum.reduceat(self.base, self.starts)
        self.longest = np.maximum.reduceat(length[order], self.starts)

    def best(self, own: np.ndarray, rated_rows: np.ndarray, rated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and predictions of the best ``count`` unrated items for each row of ``own``, equal ones by id.

        ``rated`` holds places of items in the order they were given, ``rated_rows``
        the row that has rated each.  Missing items have the prediction ``-inf``.
        """
        rated = self.place[rated]
        order = np.argsort(rated, kind="stable")
        rated, rated_rows = rated[order], rated_rows[order]
        cuts = np.searchsorted(rated, np.append(self.starts, len(self.ids)))
        items, scores = np.zeros((len(own), count), dtype=np.int64), np.full((len(own), count), -np.inf)
        bounds = self.highest + np.linalg.norm(own, axis=1)[:, None] * self.longest
        bounds += 1e-9 * (1 + np.abs(bounds))        # more than rounding can add to a prediction
        at = np.full(len(own), -1)
        for group in np.argsort(-bounds.mean(axis=0), kind="stable"):
            rows = np.flatnonzero(bounds[:, group] >= scores[:, -1])
            if not len(rows):
                continue
            low = self.starts[group]
            here = slice(low, low + ITEMS_PER_GROUP)
            found = own[rows] @ self.factors[here].T + self.base[here]
            at[rows] = np.arange(len(rows))
            known = slice(cuts[group], cuts[group + 1])
            known_rows = at[rated_rows[known]]
            found[known_rows[known_rows >= 0], rated[known][known_rows >= 0] - low] = -np.inf
            at[rows] = -1
            self._merge(items, scores, rows, found, self.ids[here], count)
        return items, scores

    @staticmethod
    def _merge(items: np.ndarray, scores: np.ndarray, rows: np.ndarray, found: np.ndarray, ids: np.ndarray, count: int) -> None:
        """Put the predictions ``found`` for ``rows`` among their best so far."""
        least = scores[rows, -1]
        short = np.isneginf(least)
        if short.any() and len(ids) > count:
            least[short] = np.partition(found[short], -count, axis=1)[:, -count]
        # All that tie with the last one kept take part in the ordering by id.
        hit, column = np.nonzero((found >= least[:, None]) & (found > -np.inf))
        changed = np.unique(hit)
        row = np.concatenate([hit, np.repeat(changed, count)])
        score = np.concatenate([found[hit, column], scores[rows[changed]].ravel()])
        item = np.concatenate([ids[column], items[rows[changed]].ravel()])
        order = np.lexsort((item, -score, row))
        kept = order[np.searchsorted(row[order], changed)[:, None] + np.arange(count)]
        scores[rows[changed]], items[rows[changed]] = score[kept], item[kept]
