"""Runs of repeating word groups in whole texts, and the texts with the repeats taken out.

A run is a stretch of words that repeats one group of words over and over
("a b c a b c a b c a b c a"), as crawled pages and model output often do.
The words of many texts are searched together in one suffix array.  A square,
a group directly followed by itself, shows as two suffixes that lie a distance
``d`` apart and share exactly ``d`` words, so they part ways in an interval of
depth ``d`` of the LCP array: for every interval the suffixes of its smaller
side are tested for a partner ``d`` words before or after on the other side.
Rotating such a square to the left, as long as the words agree, gives the
whole run.  The intervals are plain index ranges; no tree is built.

A null or empty text has no words and no runs.  Rows are never dropped or merged,
so repeated rows and repeated ids give a result each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import NON_BLANK, Texts, Words, measure_texts, ranges

LEAST_WORDS = 6       # length of the shortest run
LEAST_REPEATS = 4     # times that a run holds its period, at least
EXPANDED = 1 << 20    # suffixes tested for partners at a time

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
RUN_FIELDS = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("runs", T.ArrayType(RUN, False), False),
    T.StructField("collapsed", T.StringType(), False)])


class SuffixArray:
    """Suffixes of a sequence of numbers in order, by prefix doubling.

    ``ranks[h][i]`` orders the stretches of ``2**h`` numbers that start at
    ``i``; equal stretches have equal ranks.  Every suffix must be unique,
    for example by an own number at the end of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        new = np.r_[True, symbols[order][1:] != symbols[order][:-1]]
        rank = np.empty(size, dtype=np.int32)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        self.ranks = [rank]
        # Only suffixes that still share their rank with another one are sorted again.
        alone = new & np.r_[new[1:], True]
        open_, step = order[~alone], 1
        while len(open_):
            rank = rank.copy()
            behind = open_ + step
            key = rank[open_].astype(np.int64) * (size + 1)
            key += np.where(behind < size, self.ranks[-1][np.minimum(behind, size - 1)] + 1, 0)
            order = np.argsort(key, kind="stable")
            open_, key = open_[order], key[order]
            old = rank[open_]
            new = np.r_[True, key[1:] != key[:-1]]
            at = np.arange(len(open_))
            group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
            rank[open_] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
            self.ranks.append(rank)
            open_, step = open_[~(new & np.r_[new[1:], True])], 2 * step
        self.place = rank                                   # of each suffix in the order
        self.suffixes = np.empty(size, dtype=np.int64)
        self.suffixes[rank] = np.arange(size)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``a`` and ``b`` share at their start."""
        size, shared = len(self.place), np.zeros(len(a), dtype=np.int64)
        for h in range(len(self.ranks) - 1, -1, -1):
            x, y = a + shared, b + shared
            inside = np.maximum(x, y) < size
            rank = self.ranks[h]
            same = inside & (rank[np.minimum(x, size - 1)] == rank[np.minimum(y, size - 1)])
            shared[same] += 1 << h
        return shared

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers directly before ``a`` and ``b`` agree."""
        shared = np.zeros(len(a), dtype=np.int64)
        for h in range(len(self.ranks) - 1, -1, -1):
            x, y = a - shared - (1 << h), b - shared - (1 << h)
            rank = self.ranks[h]
            same = (np.minimum(x, y) >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)])
            shared[same] += 1 << h
        return shared


def _reach(depths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the suffixes to the left and right of each place ``at`` in the LCP array.

    To the left the interval goes on over depths of at least ``depths[at]``,
    to the right over greater ones, so two suffixes are parted by one place.
    Each table holds the least depth of stretches of a power of two.
    """
    tables = [depths]
    while 1 << len(tables) < len(depths):
        low, half = tables[-1], 1 << (len(tables) - 1)
        tables.append(np.minimum(low[:-half], low[half:]))
    own, left, right = depths[at], at.copy(), at + 1
    for h in range(len(tables) - 1, -1, -1):
        table, step = tables[h], 1 << h
        go = left - step >= 0
        go &= table[np.clip(left - step, 0, len(table) - 1)] >= own
        left[go] -= step
        go = right + step <= len(depths)
        go &= table[np.minimum(right, len(table) - 1)] > own
        right[go] += step
    return left - 1, right


def _squares(suffixes: SuffixArray, deepest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods (up to ``deepest``) of the squares that no next number continues."""
    order, place = suffixes.suffixes, suffixes.place
    depths = np.zeros(len(order), dtype=np.int32)
    depths[1:] = suffixes.common(order[:-1], order[1:])
    at = np.flatnonzero((depths > 0) & (depths <= deepest))
    low, high = _reach(depths, at)
    low = np.maximum(low, 0)
    left_smaller = at - low <= high - at
    first = np.where(left_smaller, low, at)
    count = np.where(left_smaller, at - low, high - at)
    other = np.where(left_smaller, at, low), np.where(left_smaller, high, at)
    starts, periods = [], []
    upto = np.cumsum(count)
    done = 0
    while done < len(at):
        # At least one interval, and as many as fit the bound.
        end = max(done + 1, int(np.searchsorted(upto, (upto[done - 1] if done else 0) + EXPANDED, "right")))
        part = slice(done, end)
        suffix = order[ranges(first[part], count[part])]
        depth, bottom, top = (np.repeat(x[part], count[part]) for x in (depths[at], *other))
        for partner, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (partner >= 0) & (partner < len(order))
            met = place[np.where(inside, partner, 0)]
            found = inside & (met >= bottom) & (met < top)
            starts.append(start[found])
            periods.append(depth[found])
        done = end
    return np.concatenate(starts or [at]), np.concatenate(periods or [at]).astype(np.int64)


def find_runs(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, ordered by start, then period.

    ``codes`` numbers the words of some texts, ``text`` (ascending) the text of each.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(codes):
        return none, none, none
    symbols = text * (int(codes.max()) + 1) + codes
    _, symbols, copies = np.unique(symbols, return_inverse=True, return_counts=True)
    # All words of a run occur at least LEAST_REPEATS times in their text; others part the rest.
    often = copies[symbols] >= LEAST_REPEATS
    change = np.flatnonzero(np.r_[True, (often[1:] != often[:-1]) | (text[1:] != text[:-1]), True])
    length = np.diff(change)
    fits = often[change[:-1]] & (length >= LEAST_WORDS)
    change, length = change[:-1][fits], length[fits]
    if not len(change):
        return none, none, none
    # Each stretch is followed by a number of its own.
    place = ranges(change, length + 1)
    ends = np.cumsum(length + 1) - 1
    place[ends] = -1
    sequence = symbols[place]
    sequence[ends] = len(copies) + np.arange(len(ends))
    suffixes = SuffixArray(sequence)
    start, period = _squares(suffixes, int(length.max()) // LEAST_REPEATS)
    before = suffixes.common_before(start, start + period)
    start, length = start - before, 2 * period + before
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period = place[start[long]], length[long], period[long]
    # One stretch found with several periods has the smallest; the others are its multiples.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts with only the first period of each run, words joined by single spaces."""
    covers = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covers, start + period, 1)
    np.add.at(covers, start + length, -1)
    kept = np.flatnonzero(np.cumsum(covers[:-1]) == 0)
    sizes = words.ends[kept] - words.starts[kept] + 1       # with a space behind each word
    upto = np.r_[0, np.cumsum(sizes)]
    data = words.texts.data[np.minimum(ranges(words.starts[kept], sizes), max(0, len(words.texts.data) - 1))]
    data[upto[1:] - 1] = 32
    # Each text's last space is left out.
    bounds = np.searchsorted(kept, words.bounds)
    filled = bounds[1:] > bounds[:-1]
    inner = np.ones(len(data), dtype=bool)
    inner[upto[bounds[1:][filled]] - 1] = False
    offsets = upto[bounds] - np.r_[0, np.cumsum(filled)]
    return pa.LargeStringArray.from_buffers(
        len(words.texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inner])).cast(pa.string())


def text_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs``, then ``n_words``, ``runs`` and ``collapsed`` of each whole text.

    Words are separated by blanks (the space, U+0009 to U+000D) and numbered
    from 0.  ``runs`` lists ``start``, ``length`` and smallest ``period`` of all
    runs of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods that
    no neighbouring word continues, by start, then period.  ``collapsed`` holds
    the words outside runs and those of each run's first period.
    """

    def measure(texts: Texts) -> list:
        words = texts.words(NON_BLANK)
        codes, _ = words.codes()
        start, length, period = find_runs(codes, words.text_numbers())
        owner = np.searchsorted(words.bounds, start, "right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(x) for x in (start - words.bounds[owner], length, period)], names=RUN.fieldNames())
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [words.counts(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                _collapse(words, start, length, period)]

    return measure_texts(docs, keep, text, RUN_FIELDS, measure)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row's ``doc_id`` the number of runs, the most repetitive run, and digests.

    That run has the greatest exact quotient of length and period, then the
    smallest start, then the smallest period; a text without runs has nulls
    there.  ``runs_sha256`` covers the lines ``start,length,period`` of all
    runs, ``collapsed_sha256`` the collapsed text.
    """
    found = text_runs(docs, ["doc_id"])
    # Quotients of numbers below 2^26 differ as doubles wherever they differ.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
