"""A quality classifier for whole texts: logistic regression over hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and pairs of neighbours
are hashed into a fixed number of weights.  A token that repeats the one before
it counts as "again", whatever it is.  Weights are learned by the
follow-the-regularised-leader rule, one document at a time, in one task over a
bounded sample; scoring is a sparse dot product per text, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import ALPHANUMERIC, NON_BLANK, Texts, gram_hashes, measure_texts, order_within, ranges, slices
from tessera.sources.tables import read_table

#: Words are 1, runs of other visible characters 2.
TOKENS = np.where(ALPHANUMERIC, 1, np.where(NON_BLANK, 2, 0)).astype(np.uint8)
AGAIN = np.uint64(1)
BUCKET_BITS = 18
#: Labelled documents learned from; those with the smallest id hashes.
FIT_DOCUMENTS = 8000
EPOCHS = 2
LEARNING_RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1
GOOD_SCORE = 0.3


def hashed_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and values of all texts' features, and the number of features of each text.

    A text's values are its n-gram counts scaled to length one.  The last
    bucket is the constant every text has.
    """
    words = texts.words(TOKENS)
    hashes, counts = words.hashes(), words.counts()
    same = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
    same[words.bounds[:-1][counts > 0]] = False
    hashes = np.where(same, AGAIN, hashes)
    pairs = np.maximum(counts - 1, 0)
    grams = gram_hashes(hashes, 2)[ranges(words.bounds[:-1], pairs)] if len(hashes) > 1 else hashes[:0]
    constant = 1 << BUCKET_BITS
    number = np.arange(len(texts))
    bucket = np.r_[np.r_[hashes, grams] >> np.uint64(64 - BUCKET_BITS), np.full(len(texts), constant, np.uint64)].astype(np.int64)
    owner = np.r_[words.text_numbers(), np.repeat(number, pairs), number]
    order = order_within(bucket, owner)
    bucket, owner = bucket[order], owner[order]
    first = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])])
    value = np.diff(np.r_[first, len(bucket)]).astype(float)
    bucket, owner = bucket[first], owner[first]
    value[bucket == constant] = 0
    length = np.sqrt(np.bincount(owner, value**2, minlength=len(texts)))
    value = value / np.maximum(1, length)[owner]
    value[bucket == constant] = 1
    return bucket, value, np.bincount(owner, minlength=len(texts))


class Learner:
    """Weights by the follow-the-regularised-leader rule with per-weight learning rates."""

    def __init__(self):
        self.sums = np.zeros((1 << BUCKET_BITS) + 1)
        self.squares = np.zeros_like(self.sums)

    def weights(self, at=slice(None)) -> np.ndarray:
        sums = self.sums[at]
        pull = (SMOOTHING + np.sqrt(self.squares[at])) / LEARNING_RATE + L2
        return -np.sign(sums) * np.maximum(np.abs(sums) - L1, 0) / pull

    def learn(self, bucket: np.ndarray, value: np.ndarray, label: int) -> None:
        weights = self.weights(bucket)
        slope = (1 / (1 + np.exp(-weights @ value)) - label) * value
        squares = self.squares[bucket]
        step = (np.sqrt(squares + slope**2) - np.sqrt(squares)) / LEARNING_RATE
        self.sums[bucket] += slope - step * weights
        self.squares[bucket] = squares + slope**2


def _learn_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for batch in batches:
        for low, high, texts in slices(batch.column(1)):
            bucket, value, counts = hashed_grams(texts)
            cuts = np.cumsum(counts)[:-1]
            found += zip(np.split(bucket.astype(np.int32), cuts), np.split(value.astype(np.float32), cuts),
                         batch.column(0).slice(low, high - low).to_pylist())
    learner = Learner()
    for _ in range(EPOCHS):
        for example in found:
            learner.learn(*example)
    weights = learner.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], names=["bucket", "weight"])


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> np.ndarray:
    """One weight per bucket, learned from at most ``documents`` rows of ``labels`` (``doc_id``, ``quality``).

    Rows with a null id or a label other than 0 and 1 are skipped; without any
    label all weights are 0 and every score is one half.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
             .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id"))
    rows = texts.select("quality", F.col("text").cast("string")).mapInArrow(_learn_all, "bucket int, weight double").toPandas()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    weights[rows["bucket"]] = rows["weight"]
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``score``, the probability that the text is good.

    Null and empty texts have the score of the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def measure(texts: Texts) -> list:
        bucket, value, counts = hashed_grams(texts)
        return [1 / (1 + np.exp(-np.add.reduceat(shared.value[bucket] * value, np.cumsum(counts) - counts)))]

    return measure_texts(docs, keep, "text", T.StructType([T.StructField("score", T.DoubleType())]), measure)


def is_held_out(doc_id: str) -> Column:
    """A fifth of the documents, told by a checksum of the id, are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the documents held out from learning marked."""
    docs = read_table(spark, tables_dir, "documents")
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~is_held_out("doc_id")))
    return score_quality(docs, weights, ["doc_id"]).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
