"""Collocations: phrases of two to four words that occur together unusually often.

Phrases are found by their fingerprints, so that text is only handled for
those that matter.  A prefix polynomial over the numbers of the words gives
the fingerprint of every phrase as a difference of two prefixes.  Three passes
over the texts count fingerprints, first of words, then of pairs, then of longer
phrases; each pass skips phrases with a part that the pass before found to be
too rare, since no phrase occurs more often than its parts.  A last pass reads the
frequent phrases from the text at one of their places, compares all other places
with it, and counts again by the text itself, so that no collision of
fingerprints can reach the result.

Phrases never go over a punctuation mark or a line break.  A null language
counts as ``und``; null and empty texts have no words.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import Texts, Words, byte_class, mix, ranges, slices, span_hashes
from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table

LONGEST = 4                  # words in a phrase
LEAST_COUNT = 30             # occurrences of a phrase
SCORE_SCALE = 2_000_000
ABSORBED = 80                # percent of its occurrences that a phrase has within a longer one to be dropped
KEPT = 2000                  # phrases reported for each language
GATHERED = 1 << 20           # rows that a task combines before it hands them on
MAX_FILTER_BITS = 1 << 28    # size of the filter of frequent fingerprints, at most (32 MB)

#: Words are separated by spaces and tabs; marks and line breaks also end a phrase.
BREAKS = ".,;:!?\n\v\f\r"
WORD = byte_class(" \t" + BREAKS)
BREAK = ~byte_class(BREAKS)
_BASE = 0x9E3779B97F4A7C15


class FrequentSet:
    """Which fingerprints are frequent, as bits of a bounded table; a few others may pass too.

    More fingerprints than the table can tell apart only let more phrases be
    counted in vain.
    """

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(8 * len(bits) - 1)

    def __call__(self, prints: np.ndarray) -> np.ndarray:
        at = prints & self.mask
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Phrases:
    """The words of some texts with the fingerprints of all phrases."""

    def __init__(self, words: Words, languages: np.ndarray):
        self.words = words
        self.codes, self.distinct = words.codes(lower=True)
        offsets = np.frombuffer(self.distinct.buffers()[1], dtype=np.int64)[:len(self.distinct) + 1]
        data = self.distinct.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])[self.codes] if len(words) else np.zeros(0, np.uint64)
        # Prefix sums of hash times a power of the base; powers of its inverse bring any
        # difference of two prefixes to the same scale.
        powers = _powers(_BASE, len(words))
        self.prefix = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers, out=self.prefix[1:])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), len(words))
        self.text = words.text_numbers()
        self.language = languages[self.text]
        broken = np.zeros(len(words.texts.data) + 1, dtype=np.int32)
        np.cumsum(BREAK[words.texts.data], out=broken[1:])
        breaks = broken[words.starts]
        follows = np.ones(len(words), dtype=bool)   # the word goes on in the piece of the one before
        follows[:1] = False
        follows[1:] = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])
        self.piece = np.cumsum(~follows)

    def prints(self, size: int) -> np.ndarray:
        """Fingerprint of the phrase of ``size`` words from each place on, whether or not it is one."""
        count = max(0, len(self.words) - size + 1)
        sums = (self.prefix[size:] - self.prefix[:count]) * self.inverse[:count] if count else np.zeros(0, np.uint64)
        return mix(sums ^ self.language[:count]) + np.uint64(size)

    def places(self, size: int, frequent: dict[int, FrequentSet]) -> np.ndarray:
        """Starts of the phrases of ``size`` words whose known parts are all frequent."""
        count = max(0, len(self.words) - size + 1)
        whole = self.piece[size - 1:] == self.piece[:count] if count else np.zeros(0, dtype=bool)
        known = max((n for n in frequent if n <= size), default=0)
        if known and count:
            part = frequent[known](self.prints(known))
            for k in range(size - known + 1):
                whole = whole & part[k:k + count]
        return np.flatnonzero(whole)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _over_phrases(docs: DataFrame, schema: T.StructType, find: Callable[[Phrases, pa.Array, dict], pa.Table],
                  keys: list[str], totals: list[tuple[str, str]], frequent: dict[int, bytes]) -> DataFrame:
    """What ``find`` gives for some texts at a time, combined over ``keys`` within each task."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def combine(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        table = table.group_by(keys, use_threads=False).aggregate(totals)
        return table.select([*keys, *(f"{name}_{how}" for name, how in totals)]).rename_columns(schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {size: FrequentSet(np.frombuffer(bits, dtype=np.uint8)) for size, bits in shared.value.items()}
        waiting, rows = [], 0
        for batch in batches:
            language = batch.column("language").to_numpy().view(np.uint64)
            for low, high, texts in slices(batch.column("text")):
                found = find(Phrases(texts.words(WORD), language[low:high]), batch.slice(low, high - low), known)
                waiting.append(found)
                rows += len(found)
                if rows > GATHERED:
                    waiting, rows = [combine(waiting)], 0
                    if len(waiting[0]) > GATHERED // 2:
                        yield from waiting.pop().to_batches()
                    else:
                        rows = len(waiting[0])
        if waiting:
            yield from combine(waiting).to_batches()

    return docs.mapInArrow(run, schema)


def _frequent_prints(texts: DataFrame, sizes: list[int], least: int, frequent: dict[int, bytes]) -> DataFrame:
    """Fingerprints (``size``, ``print``) that at least ``least`` phrases of these sizes have."""
    schema = T.StructType().add("size", T.IntegerType()).add("print", T.LongType()).add("n", T.LongType())

    def find(phrases: Phrases, rows: pa.RecordBatch, known: dict) -> pa.Table:
        prints = [phrases.prints(size)[phrases.places(size, known)] for size in sizes]
        columns = []
        for size, found in zip(sizes, prints):
            found, counts = np.unique(found, return_counts=True)
            columns.append(pa.table([pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)),
                                     pa.array(counts)], names=schema.names))
        return pa.concat_tables(columns)

    counted = _over_phrases(texts, schema, find, ["size", "print"], [("n", "sum")], frequent)
    return counted.groupBy("size", "print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("size", "print")


def filter_bits(prints: DataFrame) -> dict[int, bytes]:
    """The bits of a ``FrequentSet`` for each size, put together from the words of bits that tasks combine."""
    counts = {r["size"]: r["count"] for r in prints.groupBy("size").count().collect()}
    bits = {n: min(MAX_FILTER_BITS, max(1 << 16, 1 << (16 * count).bit_length())) for n, count in counts.items()}
    found = {}
    for size, length in bits.items():
        at = F.col("print").bitwiseAND(length - 1)
        words = prints.where(F.col("size") == size).groupBy(F.shiftright(at, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(print & 63 as int))")).alias("bits")).toArrow()
        table = np.zeros(length // 64, dtype=np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        found[size] = table.tobytes()
    return found


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", place: str = "doc_id",
                  least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """All words and phrases of up to ``longest`` words with at least ``least`` occurrences in their language.

    Columns ``lang``, ``phrase`` (words joined by single spaces, A-Z in lower
    case), ``size`` in words, ``n`` occurrences, overlapping ones included,
    and ``seen_in``, the least value of ``place`` in a row with the phrase.  The
    empty phrase, of size 0, stands for every word of the language.
    """
    name = F.coalesce(docs[language].cast("string"), F.lit("und"))
    texts = docs.select(docs[text].cast("string").alias("text"), name.alias("lang"),
                        F.xxhash64(name).alias("language"), docs[place].alias("place"))
    frequent: dict[int, bytes] = {}
    for sizes in [[1], [2], list(range(3, longest + 1))]:
        sizes = [n for n in sizes if n <= longest]
        if sizes:
            frequent |= filter_bits(materialize(_frequent_prints(texts, sizes, least, frequent), "frequent-phrases"))
    schema = T.StructType().add("lang", T.StringType()).add("phrase", T.StringType()).add("size", T.IntegerType())
    schema = schema.add("n", T.LongType()).add("seen_in", texts.schema["place"].dataType)

    def find(phrases: Phrases, rows: pa.RecordBatch, known: dict) -> pa.Table:
        words = pa.table([rows.column("lang"), pa.array([""] * len(rows)), pa.array(np.zeros(len(rows), np.int32)),
                          pa.array(phrases.words.counts()), rows.column("place")], names=schema.names)
        return pa.concat_tables([words, *(_read_phrases(phrases, rows, n, known, schema.names) for n in known)])

    read = _over_phrases(texts, schema, find, ["lang", "phrase", "size"], [("n", "sum"), ("seen_in", "min")], frequent)
    return read.groupBy("lang", "phrase", "size").agg(
        F.sum("n").alias("n"), F.min("seen_in").alias("seen_in")).where(F.col("n") >= least)


def _read_phrases(phrases: Phrases, rows: pa.RecordBatch, size: int, known: dict, names: list[str]) -> pa.Table:
    """Text, count and first row of the phrases of one size with frequent fingerprints."""
    places = phrases.places(size, known)
    prints = phrases.prints(size)[places]
    order = np.argsort(prints, kind="stable")
    places, prints = places[order], prints[order]
    new = np.ones(len(places), dtype=bool)
    new[1:] = prints[1:] != prints[:-1]
    # Every place is compared with the first one of its fingerprint; if it differs, it stands for itself.
    first = places[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(places) else places
    same = phrases.language[places] == phrases.language[first]
    for k in range(size):
        same &= phrases.codes[places + k] == phrases.codes[first + k]
    alone = places[~same]
    groups = np.flatnonzero(new)
    counts = np.add.reduceat(same.astype(np.int64), groups) if len(groups) else groups
    shown = np.r_[places[groups], alone]
    words = phrases.distinct.take(pa.array(phrases.codes[ranges(shown, np.full(len(shown), size))]))
    joined = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(np.arange(len(shown) + 1) * size, pa.int32()), words.cast(pa.binary())), b" ")
    row = pa.array(phrases.text[shown])
    return pa.table([rows.column("lang").take(row), joined.cast(pa.string()),
                     pa.array(np.full(len(shown), size, np.int32)),
                     pa.array(np.r_[counts, np.ones(len(alone), np.int64)]), rows.column("place").take(row)], names=names)


def collocations(counts: DataFrame, least: int = LEAST_COUNT, absorbed: int = ABSORBED) -> DataFrame:
    """Phrases of ``counts`` with the score of their weakest cut, without those that mostly belong to a longer one.

    Cutting a phrase in two gives ``score``, ``SCORE_SCALE`` times its count ``a``
    over the sum of the counts ``l`` and ``r`` of both parts, rounded down; the
    lowest one counts, the earliest of equals.  A phrase goes if ``absorbed``
    percent of its occurrences lie in one longer phrase.
    """
    phrases = counts.where((F.col("size") > 1) & (F.col("n") >= least)).select(
        "lang", "phrase", "size", F.col("n").alias("a"), "seen_in", F.split("phrase", " ").alias("words"))
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    cuts = phrases.select("lang", "phrase", "size", "a", "seen_in", "words",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "seen_in", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = counts.select("lang", "phrase", "n")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr(f"cast({SCORE_SCALE} as decimal(8,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "seen_in").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every shorter phrase within a longer one, with the longer one's count.
    inner = phrases.where(F.col("size") > 2).select("lang", "words", "a", "size", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "words", "a", "length", F.explode(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    longer = inner.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = F.col("within").isNull() | (F.expr(f"100 * cast(within as decimal(19,0)) < {absorbed} * cast(a as decimal(19,0))"))
    return best.join(longer, ["lang", "phrase"], "left").where(kept).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "seen_in")


def best_by_language(found: DataFrame, kept: int = KEPT) -> DataFrame:
    """The first ``kept`` phrases of each language by score, count and text, with their ``rank`` from 1.

    Parts of each language are ranked first, so that one task never sorts all its phrases.
    """
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    parts = parts.where(F.col("rank") <= kept)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= kept).withColumn("rank", F.col("rank").cast("long")).drop("part")


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language in ``documents``, with the language's number of words ``n``."""
    counts = materialize(phrase_counts(read_table(spark, tables_dir, "documents")), "phrase-counts")
    words = counts.where(F.col("size") == 0).select("lang", "n")
    return best_by_language(collocations(counts)).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "seen_in")
