"""Components of similar items from postings, without forming all pairs of a group.

Items posted under a common key may be alike.  Large groups of copies meet
under many keys, so comparing every pair would grow with the square of the
group.  Instead a few rounds compare each item with one pivot only and join
what is alike; afterwards only pairs that still lie in different components
are compared.  No pair that shares enough keys is left out: a pair within one
component could not change the result.

Many copies of one original may be just too different from it and from each
other to be linked.  So that these are not compared with the whole group, items
can be posted again under what sets them apart from the pivot: two that are
alike, but not both like the pivot, must have some of these differences in common.

Postings may carry traits of their nodes, such as a size or a sketch.  They
are compared within the joins, so that pairs which cannot be alike are never
written or counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.materialize import Steps

#: The columns of compared pairs.
COMPARED = "a long, b long, linked boolean, apart array<long>, places int, allowed double, parity array<long>"
#: 64-bit words of parity bits for the differences of two sets.
PARITY_WORDS = 8


def similar_components(postings: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                       shared_keys: int = 1, pivot_rounds: int = 2,
                       may_link: Callable[[Column, Column], Column] | None = None,
                       compare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Columns ``node`` and ``component`` for all nodes that are linked with another one.

    ``postings`` has a ``key`` and a ``node`` column without repeated rows, and
    a column ``traits`` if ``may_link`` is given: it gets the traits of two
    nodes and must be true for all that are linked.  A column ``weight``, an
    integer from 0 to 32767 that is the same in all rows of a node, says which
    nodes are likely to have the most links; it only saves comparisons.
    ``confirm`` gets written pairs ``a``, ``b`` and returns those that are linked.
    Pairs with fewer than ``shared_keys`` common keys are not linked.
    ``compare`` is for sets of elements: it also gets written pairs and returns all of them, with the
    columns of :func:`compared_pairs`.
    """
    if may_link is None:
        postings, may_link = postings.withColumn("traits", F.lit(0)), lambda one, other: F.lit(True)
    if "weight" not in postings.columns:
        postings = postings.withColumn("weight", F.lit(0))
    steps = Steps()
    members = steps.write(postings.withColumn("component", F.col("node")), "postings")
    components = members.select("node", "component").where(F.lit(False))
    found = compared = apart = None
    for turn in range(pivot_rounds + 1):
        if turn < pivot_rounds:
            pairs = _pivot_pairs(members, shared_keys, may_link, turn)
        elif compared is None:
            pairs = _open_pairs(members.withColumn("pivot", F.col("node")), shared_keys, may_link)
        else:
            pivots = compared.select(F.col("b").alias("node"), F.col("a").alias("pivot"))
            pairs = _open_pairs(members.join(pivots, "node", "left").withColumn("pivot", F.coalesce("pivot", "node")),
                                shared_keys, may_link)
            apart = steps.write(_postings_apart(compared, components), "postings-apart")
            pairs = pairs.unionByName(_open_pairs(apart, 1, _parities_agree))
        pairs = steps.write(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            continue
        if turn == 0 and compare is not None:
            found = steps.write(compare(pairs), "compared")
            links, compared = steps.write(found.where("linked").select("a", "b"), "links"), found.where("apart IS NOT NULL")
        else:
            links = steps.write(confirm(pairs).select("a", "b"), "links")
        steps.remove(pairs)
        if links.isEmpty():
            continue
        # Earlier links are kept as one edge from each node to its component.
        components = connected_components(links.unionByName(components.toDF("a", "b")), "a", "b")
        steps.remove(links)
        if turn < pivot_rounds:
            keys = steps.write(_mixed_keys(members, components), "mixed-keys")
            last, members = members, steps.write(_undecided(members, keys, components), "postings")
            steps.remove(last)
            steps.remove(keys)
            if members.isEmpty():
                break
    for table in (members, found, apart):
        steps.remove(table)
    return components


def _mixed_keys(members: DataFrame, components: DataFrame) -> DataFrame:
    """The keys whose nodes are in different components; found without the traits, which are wide."""
    now = (members.select("key", "node").join(components, "node", "left")
           .select("key", F.coalesce("component", "node").alias("component")))
    ends = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.where("low != high").select("key")


def _undecided(members: DataFrame, keys: DataFrame, components: DataFrame) -> DataFrame:
    """Postings under ``keys`` with their nodes' new components."""
    return (members.drop("component").join(keys, "key").join(components, "node", "left")
            .select("key", "node", "traits", "weight", F.coalesce("component", "node").alias("component")))


def _pivot_pairs(members: DataFrame, shared_keys: int, may_link: Callable[[Column, Column], Column], turn: int) -> DataFrame:
    """For each node the pivot of another component that it shares most keys with.

    The first turn takes each key's heaviest node: an original has links to most of its edited
    copies, which often have none to each other.  Copies meet the same pivot under all their
    keys; later turns take different ones.
    """
    order = F.xxhash64("node", F.lit(turn))
    if turn == 0:
        order = F.shiftrightunsigned(order, 16) - F.shiftleft(F.col("weight").cast("long"), 48)
    # Only numbers are aggregated; the traits of a pivot come from its own posting.  As no order is
    # below the least, "at most" picks that one, and both joins share a single shuffle by key.
    members = members.where("node IS NOT NULL")
    least = members.groupBy("key").agg(F.min(order).alias("least"))
    pivots = (members.join(least, "key").where(order <= F.col("least"))
              .select("key", F.col("node").alias("pivot"), F.col("component").alias("other"),
                      F.col("traits").alias("other_traits")))
    counts = (members.join(pivots, "key").where("component != other")
              .where(may_link(F.col("traits"), F.col("other_traits")))
              .groupBy("node", "pivot").count().where(F.col("count") >= shared_keys))
    return counts.groupBy(F.col("node").alias("b")).agg(F.max(F.struct("count", "pivot"))["pivot"].alias("a"))


def _open_pairs(members: DataFrame, shared_keys: int, may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """All pairs of nodes with different components and different pivots that share enough keys.

    Under each key the largest group, of one component or one pivot, is only on one side of the join.
    """
    def group(by_pivot: bool) -> Column:
        return F.struct(F.lit(by_pivot).alias("by_pivot"), F.col("pivot" if by_pivot else "component").alias("id"))

    sizes = members.select("key", F.explode(F.array(group(False), group(True))).alias("group")).groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    sided = members.join(largest, "key").withColumn(
        "main", F.when(F.col("largest.by_pivot"), F.col("pivot")).otherwise(F.col("component")) == F.col("largest.id"))
    left = sided.where("NOT main").select("key", F.col("node").alias("x"), F.col("component").alias("cx"),
                                          F.col("pivot").alias("px"), F.col("traits").alias("tx"))
    right = sided.select("key", F.col("node").alias("y"), F.col("component").alias("cy"), F.col("pivot").alias("py"),
                         F.col("traits").alias("ty"), "main")
    return (left.join(right, "key").where("cx != cy AND px != py AND (main OR x < y)")
            .where(may_link(F.col("tx"), F.col("ty")))
            .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .count().where(F.col("count") >= shared_keys).select("a", "b"))


def _parities_agree(one: Column, other: Column) -> Column:
    """Whether two sets with the same pivot may be alike.

    What both have apart from the pivot cancels out, so at least as many elements as differing bits are in one set only.
    """
    bits = (F.bit_count(one["parity"][k].bitwiseXOR(other["parity"][k])) for k in range(PARITY_WORDS))
    return reduce(add, bits) <= one["allowed"] + other["allowed"] + 0.001


def differences(pivot: np.ndarray, other: np.ndarray, percent: int) -> tuple[bool, np.ndarray | None, int, float]:
    """Whether two sets share ``percent`` of their union, the elements of only one of them, ``places`` and ``allowed``.

    Take two sets that are alike, but not both like the pivot.  They have so many of their
    differences from it in common that any ``places`` differences of either include one of these.
    Between alike sets at most the sum of what is ``allowed`` for each is in one only.
    For sets that have little in common the differences are none.
    """
    apart = np.setxor1d(pivot, other, assume_unique=True)
    both = (len(pivot) + len(other) - len(apart)) // 2
    linked = 100 * both >= percent * (both + len(apart))
    if 2 * both < len(apart):
        return linked, None, 0, 0.0
    # For alike sets, that is less / more of their sizes.
    more, less = 100 + percent, 100 - percent
    if linked:
        common = (more * len(apart) + less * (len(pivot) - len(other))) // (2 * more) + 1
    else:
        common = -((less * (len(pivot) + len(other) + 1) - more * (len(apart) + 1)) // (2 * more))
    return linked, apart, max(0, len(apart) - max(1, common) + 1), len(other) * less / more


def _parity(elements: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of elements falls on it."""
    at = (elements & elements.dtype.type(64 * PARITY_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=64 * PARITY_WORDS).astype(np.uint8) & 1).view(np.int64)


def compared_pairs(pairs: pa.RecordBatch, sets: Iterable[tuple[np.ndarray, np.ndarray]], percent: int) -> pa.RecordBatch:
    """The first two columns of ``pairs`` with the :func:`differences` of their sets of hashes."""
    found = [differences(one, other, percent) for one, other in sets]
    words = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pairs.column(0), pairs.column(1), pa.array([f[0] for f in found], pa.bool_()),
         pa.array([None if f[1] is None else f[1].astype(np.int64) for f in found], words),
         pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found], pa.float64()),
         pa.array([None if f[1] is None else _parity(f[1]) for f in found], words)],
        names=["a", "b", "linked", "apart", "places", "allowed", "parity"])


def _postings_apart(compared: DataFrame, components: DataFrame) -> DataFrame:
    """Each node under its rarest differences from its pivot, where a pivot's nodes are in several components."""
    mixed = compared.groupBy(F.col("a").alias("pivot")).agg(F.min("linked").alias("all")).where("NOT all").select("pivot")
    nodes = compared.withColumnsRenamed({"a": "pivot", "b": "node"}).join(mixed, "pivot")
    keys = nodes.select("node", "places", F.size("apart").alias("size"), F.explode("apart").alias("element"), "pivot").select(
        "node", "places", "size", F.xxhash64("pivot", "element").alias("key"))
    common = keys.groupBy("key").count().where("count > 1")
    # Differences of one node alone take places but no rows.
    ranked = keys.join(common, "key").groupBy("node", "places", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"))
    left = F.greatest(F.lit(0), F.col("places") - F.col("size") + F.size("keys"))
    return (ranked.select("node", F.explode(F.slice("keys", F.lit(1), left)).alias("k"))
            .join(nodes.select("node", F.struct("parity", "allowed").alias("traits")), "node")
            .join(components, "node", "left")
            .select("k.key", "node", "traits", F.coalesce("component", "node").alias("component"),
                    F.col("node").alias("pivot")))
