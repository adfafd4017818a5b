"""Near-duplicate documents: MinHash coordinates as postings, confirmed on full shingle sets.

Each distinct shingle set gets a signature of 64 minima.  A set is posted under
its rarest (coordinate, minimum) pairs; sets that agree in enough coordinates
must meet under several of these, so collisions are counted there and all
other coordinates are skipped.  What remains is compared on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import NON_BLANK, Texts, gram_hashes, measure_texts, mix, order_within, ranges, slices
from tessera.llm.linking import COMPARED, compared_pairs, similar_components
from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table

COORDINATES = 64
#: Two sets at the similarity 0.8 agree in 51 of 64 coordinates on average and in fewer than
#: this many once in some ten thousand cases.
LEAST_MATCHES = 38
#: Common keys asked for among the rarest ones; more keys posted, fewer chance pairs.
SHARED_KEYS = 8


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in one array, and their number per text.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as its one shingle.
    """
    words = texts.words(NON_BLANK)
    hashes, counts = words.hashes(), words.counts()
    grams = np.maximum(counts - size + 1, 0)
    shingles = gram_hashes(hashes, size)[ranges(words.bounds[:-1], grams)] if len(hashes) >= size else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), grams)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [gram_hashes(hashes[words.bounds[i]:words.bounds[i + 1]], int(counts[i]))[0] for i in short]
        shingles = np.concatenate([shingles, np.array(whole, dtype=np.uint64) + counts[short].astype(np.uint64)])
        owner = np.concatenate([owner, short])
    order = order_within(shingles, owner)
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of minima per text with shingles."""
    filled = counts > 0
    starts = (np.cumsum(counts) - counts)[filled]
    out = np.empty((len(starts), COORDINATES), dtype=np.uint32)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32)
    for k in range(COORDINATES if len(starts) else 0):
        values = (low ^ seeds[k]) * (seeds[k + COORDINATES] | np.uint32(1)) + high * (seeds[k] | np.uint32(1))
        values ^= values >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(values * np.uint32(0x85EBCA6B), starts)
    return out


def _describe(size: int):
    def measure(texts: Texts) -> list:
        shingles, counts = shingle_sets(texts, size)
        filled = counts > 0
        starts = (np.cumsum(counts) - counts)[filled]
        keys = []
        for seed in (1, 2):
            key = np.zeros(len(texts), dtype=np.uint64)
            if len(starts):
                key[filled] = np.add.reduceat(mix(shingles + np.uint64(seed)), starts)
            keys.append(key.view(np.int64))
        found = signatures(shingles, counts).view(np.int32).ravel()
        ends = np.r_[0, np.cumsum(filled * COORDINATES)]
        return [counts, *keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))]

    return measure


def _postings(sets: DataFrame) -> DataFrame:
    """Each set under the rarest of its coordinate values; values of one set alone take places but no rows."""
    values = sets.select("node", "n_shingles", F.posexplode("signature").alias("at", "value"))
    keys = values.select("node", "n_shingles", (F.shiftleft(F.col("value").cast("long"), 6) + F.col("at")).alias("key"))
    common = keys.groupBy("key").count().where("count > 1")
    places = COORDINATES - LEAST_MATCHES + SHARED_KEYS
    ranked = keys.join(common, "key").groupBy("node", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys"))
    left = F.greatest(F.lit(0), F.lit(places - COORDINATES) + F.size("keys"))
    # Sets that share their values with many others are in the middle of a group of copies.
    met = F.aggregate("keys", F.lit(0).cast("long"), lambda total, k: total + k["count"])
    weight = F.least(F.lit(32767), F.log2(met + 1) * 800).cast("int").alias("weight")
    return ranked.select("node", "n_shingles", weight, F.explode(F.slice("keys", F.lit(1), left)).alias("k")).select(
        F.col("k.key").alias("key"), "node", F.col("n_shingles").alias("traits"), "weight")


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The shingle set of each text."""
    out = []
    for _, _, texts in slices(column):
        shingles, counts = shingle_sets(texts, size)
        out += np.split(shingles, np.cumsum(counts)[:-1])
    return out


def _share_at_least(size: int, percent: int):
    """Keeps the pairs whose full shingle sets overlap by ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                keep = []
                for one, other in zip(_sets(part.column(2), size), _sets(part.column(3), size)):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * both >= percent * (len(one) + len(other) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(size: int, percent: int):
    """All pairs, with the differences of their full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                yield compared_pairs(part, zip(_sets(part.column(2), size), _sets(part.column(3), size)), percent)

    return run


def near_copy_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (orderable) and ``text``; other columns are
    ignored.  Documents are linked when their sets of word shingles share at
    least ``percent`` of their union (at least 80); a component is what links
    reach, named by its smallest ``doc_id``, and that document is ``kept``.
    Null, empty and blank texts have an empty set and no links.  Equal texts
    are one node.  A null ``doc_id`` never names a component with other ids.
    """
    fields = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()),
                           T.StructField("set_b", T.LongType()),
                           T.StructField("signature", T.ArrayType(T.IntegerType()))])
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = materialize(measure_texts(docs, ["doc_id", "text_hash"], "text", fields, _describe(shingle_words)), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    # Id and text come from one row, so that the text can be found again; null ids are last.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash", "signature")
    sets = materialize(
        described.where("n_shingles > 0").groupBy(*same).agg(F.min(place).alias("first"))
        .select(*same, F.col("first.doc_id").alias("first_doc"), "first.text_hash", "first.signature")
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    def with_texts(pairs: DataFrame) -> DataFrame:
        chosen = sets.select("node", "text_hash", "first_doc")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen, "node")
        texts = materialize(
            docs.join(wanted.select("node", "text_hash", F.col("first_doc").alias("id")),
                      F.col("id").eqNullSafe(docs["doc_id"]) & (wanted["text_hash"] == docs["text_hash"]))
            .select("node", "text").dropDuplicates(["node"]), "pair-texts")
        both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return both.select("a", "b", "text_a", "text_b")

    def confirm(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs).mapInArrow(_share_at_least(shingle_words, percent), "a long, b long")

    def compare(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs).mapInArrow(_differences(shingle_words, percent), COMPARED)

    def sizes_allow(one: Column, other: Column) -> Column:
        return F.least(one, other) * 100 >= F.greatest(one, other) * percent

    # Sets of three shingles or fewer can only reach four fifths by being equal.
    components = similar_components(_postings(sets.where("n_shingles > 3")), confirm, SHARED_KEYS, may_link=sizes_allow,
                                    compare=compare)
    named = sets.join(components, "node", "left").select(
        *same, "first_doc", F.coalesce("component", "node").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(lowest, "component").select(*same, "component_id")
    return (described.join(classes, same, "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, all columns unchanged; rows that repeat its id and text count once."""
    own = [f"_{k}" for k in range(len(docs.columns))]
    doc_id, text = own[docs.columns.index("doc_id")], own[docs.columns.index("text")]
    dropped = near_copy_components(docs, shingle_words, percent).where("NOT kept").select("doc_id", "text_hash").distinct()
    rows = docs.toDF(*own)
    same = F.col(doc_id).eqNullSafe(dropped["doc_id"]) & (F.xxhash64(text) == dropped["text_hash"])
    return rows.join(dropped.hint("shuffle_hash"), same, "left_anti").toDF(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents, on sets of two-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_copy_components(docs, shingle_words=2).drop("text_hash")
