"""Array and map expressions: folds, ranges, edits and upserts, all inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_left(arr: Column, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """``fn(...fn(fn(zero, a1), a2)..., an)``: a left fold over the array."""
    return F.aggregate(arr, zero, fn)


def fold_right(arr: Column, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """``fn(a1, fn(a2, ... fn(an, zero)))``: a right fold, as a left fold over the reversed array."""
    return F.aggregate(F.reverse(arr), zero, lambda acc, x: fn(x, acc))


def range_sum(start: Column, end: Column, fn: Callable[[Column], Column]) -> Column:
    """Sum of ``fn(i)`` for ``i`` from ``start`` to ``end`` inclusive; 0 when ``start > end``.

    ``sequence`` counts down when ``start > end``, so the empty case is
    guarded explicitly.
    """
    total = F.aggregate(F.sequence(start, end), F.lit(0).cast("bigint"), lambda acc, i: acc + fn(i).cast("bigint"))
    return F.when(start <= end, total).otherwise(F.lit(0).cast("bigint"))


def inclusive_range(start: Column, end: Column, step: int = 1) -> Column:
    """``start to end by step``: both ends included; empty when the step leads away from ``end``."""
    ahead = start <= end if step > 0 else start >= end
    return F.when(ahead, F.sequence(start, end, F.lit(step))).otherwise(F.array().cast("array<int>"))


def exclusive_range(start: Column, end: Column, step: int = 1) -> Column:
    """``start until end by step``: the end excluded."""
    return inclusive_range(start, end - 1 if step > 0 else end + 1, step)


def head(arr: Column) -> Column:
    return F.get(arr, 0)


def tail(arr: Column) -> Column:
    """All but the first element; empty for arrays of at most one element."""
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def map_upsert(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value``: an existing entry is replaced (last write wins)."""
    kept = F.map_filter(m, lambda k, v: k != key)
    return F.map_concat(kept, F.create_map(key, value))


def map_values_where(m: Column, keep: Callable[[Column], Column]) -> Column:
    """Entries of ``m`` whose value satisfies ``keep``."""
    return F.map_filter(m, lambda k, v: keep(v))
