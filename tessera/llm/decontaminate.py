"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of 13 words of a benchmark text is a pattern (a shorter text is one
pattern).  The search looks at the last two words under the pattern window: a
shift table tells how far the window may move on, mostly past all 13 words;
where no move is possible, the patterns that end in these two words are
compared word by word.  Many places of many texts are searched in step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import (
    ALPHANUMERIC, Texts, gram_hashes, lists, measure_texts, ranges, slices,
)
from tessera.operators.materialize import materialize
from tessera.session import share
from tessera.sources.tables import read_table

WINDOW_WORDS = 13
#: Benchmark text searched for in one pass over the documents; its tables take some 30 times that.
PATTERN_BYTES = 4 << 20
#: Starting places that one search lane covers.
LANE_WORDS = 512


class Patterns:
    """Equally long word runs with their shift table and their buckets by last words."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.length = words.shape[1]
        self.block = min(2, self.length)
        tails = np.array([gram_hashes(row, self.block) for row in words]) if len(words) < 2 else np.stack(
            [gram_hashes(words[:, k:k + self.block].ravel(), self.block)[::self.block]
             for k in range(self.length - self.block + 1)], axis=1)
        order = np.argsort(tails[:, -1], kind="stable")
        self.words, self.items, self.suffixes = words[order], items[order], tails[order, -1]
        # Per block of words, the least distance of its places from a pattern's end.
        self.blocks, where = np.unique(tails, return_inverse=True)
        self.shifts = np.full(len(self.blocks), self.length, dtype=np.int64)
        distance = np.arange(tails.shape[1])[::-1]
        np.minimum.at(self.shifts, where.ravel(), np.tile(distance, len(tails)))
        self.furthest = self.length - self.block + 1

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers at which patterns start, and the patterns' numbers; texts lie between ``bounds``."""
        starts = np.maximum(np.diff(bounds) - self.length + 1, 0)
        lanes = -(-starts // LANE_WORDS)
        at = np.repeat(bounds[:-1], lanes) + ranges(np.zeros(len(lanes), np.int64), lanes) * LANE_WORDS
        end = np.minimum(at + LANE_WORDS, np.repeat(bounds[:-1] + starts, lanes))
        tails = gram_hashes(hashes, self.block)
        places, numbers = [at[:0]], [at[:0]]
        while len(at):
            tail = tails[at + self.length - self.block]
            row = np.minimum(np.searchsorted(self.blocks, tail), len(self.blocks) - 1)
            shift = np.where(self.blocks[row] == tail, self.shifts[row], self.furthest)
            stop = shift == 0
            if stop.any():
                low = np.searchsorted(self.suffixes, tail[stop])
                count = np.searchsorted(self.suffixes, tail[stop], "right") - low
                place, number = np.repeat(at[stop], count), ranges(low, count)
                same = np.ones(len(place), dtype=bool)
                for k in range(self.length):
                    same[same] = hashes[place[same] + k] == self.words[number[same], k]
                places.append(place[same])
                numbers.append(number[same])
            at = at + np.maximum(shift, 1)
            at, end = at[at < end], end[at < end]
        return np.concatenate(places), np.concatenate(numbers)


def build_patterns(texts: pa.Array, window: int = WINDOW_WORDS) -> list[Patterns]:
    """Patterns of all texts, by length; a pattern's item is the number of its text."""
    found: dict[int, list] = {}
    first = 0
    for _, _, part in slices(texts):
        words = part.words(ALPHANUMERIC)
        hashes = words.hashes()
        for i, count in enumerate(words.counts()):
            size = min(window, int(count))
            if size:
                own = hashes[words.bounds[i]:words.bounds[i + 1]]
                runs = np.lib.stride_tricks.sliding_window_view(own, size)
                found.setdefault(size, []).append((runs, np.full(len(runs), first + i)))
        first += len(part)
    return [Patterns(np.concatenate([r for r, _ in own]), np.concatenate([i for _, i in own]))
            for _, own in sorted(found.items())]


def find_items(texts: Texts, patterns: list[Patterns]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word count per text, which words lie in an occurrence, and the sorted (text, item) pairs."""
    words = texts.words(ALPHANUMERIC)
    hashes = words.hashes()
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for own in patterns:
        places, numbers = own.search(hashes, words.bounds) if len(hashes) >= own.length else (cover[:0], cover[:0])
        np.add.at(cover, places, 1)
        np.add.at(cover, places + own.length, -1)
        owner = np.searchsorted(words.bounds, places, "right") - 1
        pairs.append(np.stack([owner, own.items[numbers]], axis=1))
    return words.bounds, np.cumsum(cover[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[list[Patterns], list[str]]]:
    """Search tables and item names, for so many benchmark texts at a time as fit the bound."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if text:
            names.append(name)
            texts.append(text)
            size += len(text)
        if size > PATTERN_BYTES:
            yield build_patterns(pa.array(texts), window), names
            names, texts, size = [], [], 0
    yield build_patterns(pa.array(texts, pa.string()), window), names


def _measure(shared: Callable[[], tuple[list[Patterns], list[str]]]):
    """Word count, hit words and items of each text, for one block of the benchmark."""
    block = []

    def measure(texts: Texts) -> list:
        if not block:
            block.append(shared())
        patterns, names = block[0]
        bounds, hit, pairs = find_items(texts, patterns)
        hits = np.flatnonzero(hit)
        owner = np.searchsorted(bounds, hits, "right") - 1
        items = [set() for _ in range(len(texts))]
        for text, item in pairs.tolist():
            if names[item] is not None:
                items[text].add(names[item])
        return [np.diff(bounds), lists(hits - bounds[owner], owner, len(texts), pa.int32()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

    return measure


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW_WORDS) -> DataFrame:
    """Columns ``keep`` of ``docs``, ``n_words``, ``hit_words`` and ``items`` for every row.

    Words are runs of digits, letters and non-ASCII characters, A-Z folded.
    ``hit_words`` lists the numbers (from 0) of the words inside an occurrence,
    ``items`` the ids of the benchmark texts met, both ascending.  Null and
    empty texts have no words; a benchmark text without an id marks words but
    is not listed.  A benchmark beyond ``PATTERN_BYTES`` is searched in several
    passes over the documents, each with tables of bounded size.
    """
    fields = T.StructType([T.StructField("n_words", T.LongType()),
                           T.StructField("hit_words", T.ArrayType(T.IntegerType())),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    found = docs.select(*keep, F.col("text").alias("_whole"))
    blocks = _blocks(benchmark, window)
    block, earlier = next(blocks), []
    while block:
        shared, block = share(docs.sparkSession, block), next(blocks, None)
        carried = [*keep, *earlier] + ["_whole"] * (block is not None)
        found = measure_texts(found, carried, "_whole", fields, _measure(shared))
        if earlier:
            found = found.withColumns({c: F.array_sort(F.array_union(c, f"_{c}")) for c in ("hit_words", "items")}).drop(*earlier)
        if block:
            earlier = ["_hit_words", "_items"]
            found = materialize(found.drop("n_words").withColumnsRenamed({"hit_words": "_hit_words", "items": "_items"}), "benchmark-pass")
    return found


def is_contaminated(n_hit, n_words):
    """A twentieth or more of the words lie inside occurrences."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that ``is_contaminated``."""
    own = [f"_{k}" for k in range(len(docs.columns))]
    numbered = docs.toDF(*own).withColumn("text", F.col(own[docs.columns.index("text")]))
    hits = benchmark_hits(numbered, benchmark, own)
    return hits.where(~is_contaminated(F.size("hit_words"), F.col("n_words"))).select(*own).toDF(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how much of it stands in benchmark texts, and in which."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))
