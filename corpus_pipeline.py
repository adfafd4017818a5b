"""Corpus pipeline: from raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns their tokens.  Every
stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.line_dedup import dedup_lines
from tessera.llm.line_labels import drop_low_quality, fit_line_model
from tessera.llm.near_copies import drop_near_copies
from tessera.llm.token_ids import decode_ids, encode_texts, vocabulary_path
from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those that are mostly boilerplate lines."""
    return drop_low_quality(docs, fit_line_model(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of alike lines."""
    return dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each remaining document, and the text that they stand for."""
    encoded = encode_texts(docs, vocabulary_path(), ["doc_id"]).withColumn("n_tokens", F.size("token_ids").cast("long"))
    return decode_ids(encoded, vocabulary_path(), ["doc_id", "token_ids", "n_tokens"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
