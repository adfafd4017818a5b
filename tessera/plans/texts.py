"""Text feature and classification jobs over labelled texts."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens
from tessera.operators.expand import expand_rows
from tessera.operators.features import bucket_counts, tfidf
from tessera.operators.materialize import persisted
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.plans.duckdb_text import whitespace_tokens as sql_tokens

log = logging.getLogger(__name__)


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_texts").select("id", "text", "label")


def _tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_texts(spark, tables_dir).filter(F.col("text").isNotNull())
            .select("id", whitespace_tokens(F.col("text")).alias("tokens")))


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens of every text, split at each white-space character."""
    return _texts(spark, tables_dir).select("id", whitespace_tokens(F.col("text")).alias("tokens"))


def split_at_white_space(text: str) -> list[str]:
    """Tokens of a lower-cased text, cut at each single white-space character; some may be empty."""
    return re.split("[ \\t\\n\\r\\f\\v]", text)


def search_index(texts: DataFrame, split: Callable[[str], Iterable[str]] = split_at_white_space) -> DataFrame:
    """Inverted index of ``id, text`` rows: ``term, id`` and the ascending ``positions`` from 1 of the term in the text.

    ``split`` gets a lower-cased text and returns its tokens; an empty token
    takes a position and is not indexed.  A text without tokens, or a null one, has no
    rows.  Each text is indexed where it is read, so the index needs no shuffle.
    """

    def places(text: str | None) -> Iterator[tuple[str, list[int]]]:
        found: dict[str, list[int]] = {}
        for position, term in enumerate(split(text) if text is not None else (), 1):
            if term:
                found.setdefault(term, []).append(position)
        return iter(found.items())

    lowered = texts.select("id", F.lower("text").alias("text"))
    return expand_rows(lowered, ["id"], "text", places, "term string, positions array<int>").select("term", "id", "positions")


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word of the labelled texts, the texts that contain it and where."""
    return search_index(_texts(spark, tables_dir))


def hashed_term_counts(spark: SparkSession, tables_dir: str, num_features: int = 1000) -> DataFrame:
    """Token counts per text in ``num_features`` hashed buckets."""
    return bucket_counts(_tokenized(spark, tables_dir), "id", "tokens", num_features)


def tfidf_features(spark: SparkSession, tables_dir: str, num_features: int = 2000) -> DataFrame:
    """TF-IDF weight per text and non-empty hashed bucket."""
    return tfidf(_tokenized(spark, tables_dir), "id", "tokens", num_features)


def top_terms(tokens: DataFrame, id_col: str, tokens_col: str, size: int = 5, min_df: int = 2) -> DataFrame:
    """The ``size`` most frequent terms found in at least ``min_df`` texts.

    Ordered by total count, then term; each term is counted per text first
    and then per term, both map-side combined.
    """
    per_doc = (tokens.select(id_col, F.explode(tokens_col).alias("term"))
               .groupBy("term", id_col).agg(F.count(F.lit(1)).alias("n")))
    stats = per_doc.groupBy("term").agg(F.sum("n").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
    order = [F.col("total_count").desc(), F.col("term").asc()]
    best = stats.filter(F.col("doc_freq") >= min_df).orderBy(*order).limit(size)
    # At most ``size`` rows reach this window.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "term", "total_count", "doc_freq")


def top_terms_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms(_tokenized(spark, tables_dir), "id", "tokens")


def word2vec_vectors(spark: SparkSession, tables_dir: str, size: int = 5, seed: int = 42,
                     partitions: int = 8) -> DataFrame:
    """Five-dimensional word vectors learnt from the texts; each text gets the mean of its words.

    Vectors are learnt in ``partitions`` parts and merged, so they depend on that number, not on the cores.
    """
    tokens = _tokenized(spark, tables_dir)
    w2v = Word2Vec(vectorSize=size, minCount=0, seed=seed, inputCol="tokens", outputCol="vec",
                   numPartitions=partitions)
    model = w2v.fit(tokens.repartition(partitions, "id").sortWithinPartitions("id"))
    return model.transform(tokens).select("id", vector_to_array("vec").alias("vector"))


def text_pipeline(num_features: int = 1000, max_iter: int = 20, reg: float = 0.01) -> Pipeline:
    """Tokenizer, hashed term counts and logistic regression as one estimator."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0),
    ])


def fit_text_classifier(texts: DataFrame) -> PipelineModel:
    """Fit the text pipeline on rows with a text and a label."""
    train = texts.filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    return text_pipeline().fit(train)


def score_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``id, probability`` of label 1.0 and ``prediction`` for texts to score."""
    scored = model.transform(texts)
    return scored.select("id", vector_to_array("probability")[1].alias("probability"), "prediction")


def text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on labelled texts, score the unlabelled ones."""
    texts = _texts(spark, tables_dir)
    model = fit_text_classifier(texts)
    return score_texts(model, texts.filter(F.col("text").isNotNull() & F.col("label").isNull()))


REGULARIZATIONS = (0.001, 0.01, 0.1, 1.0)


def tune_text_classifier(texts: DataFrame, model_dir: str, candidates: tuple[float, ...] = REGULARIZATIONS,
                         folds: int = 5, seed: int = 7) -> DataFrame:
    """Cross-validate the text classifier for each regularization and store the best one in ``model_dir``.

    Rows are dealt to folds by a seeded hash of their text, so equal texts are
    never in the training and the test part at once.  Returns ``regularization,
    rows_scored, accuracy`` and ``chosen``, true for the most accurate candidate (the
    strongest regularization among equals), which is then fitted on all rows.
    """
    train = texts.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    tokenizer, counts, classifier = text_pipeline().getStages()
    dealt = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(folds)).alias("fold")
    features = PipelineModel([tokenizer, counts]).transform(train.select("text", "label", dealt))
    results = []
    with persisted(features.select("features", "label", "fold")) as rows:
        for regularization in candidates:
            scored = right = 0
            for fold in range(folds):
                held_out = rows.where(F.col("fold") == fold)
                model = classifier.copy({classifier.regParam: regularization}).fit(rows.where(F.col("fold") != fold))
                found = model.transform(held_out).agg(
                    F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("right")).first()
                scored, right = scored + found["n"], right + found["right"]
            results.append((regularization, scored, right / scored if scored else None))
    best = max(results, key=lambda r: (r[2] or 0.0, r[0]))[0]
    text_pipeline(reg=best).fit(train).write().save(model_dir)
    return texts.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in results], "regularization double, rows_scored bigint, accuracy double, chosen boolean")


def text_classifier_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the text classifier for several regularizations; the best model is stored."""
    return tune_text_classifier(_texts(spark, tables_dir), work_dir(spark, "tuned-classifier") + "/model")


# ------------------------- the same results in DuckDB SQL, for tests


TEXT_TOKENS_SQL = f"SELECT id, {sql_tokens('text')} AS tokens FROM labelled_texts"

TEXT_SEARCH_INDEX_SQL = f"""WITH words AS (
  SELECT id, unnest(t) AS term, generate_subscripts(t, 1) AS position
  FROM (SELECT id, {sql_tokens('text')} AS t FROM labelled_texts WHERE text IS NOT NULL))
SELECT term, id, list(position::INTEGER ORDER BY position) AS positions FROM words WHERE term <> '' GROUP BY term, id"""

TOP_TERMS_VOCABULARY_SQL = f"""WITH terms AS (
  SELECT id, unnest({sql_tokens('text')}) AS term FROM labelled_texts WHERE text IS NOT NULL),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT id) AS doc_freq FROM terms GROUP BY term)
SELECT (row_number() OVER (ORDER BY total_count DESC, term))::INTEGER AS position, term, total_count, doc_freq
FROM stats WHERE doc_freq >= 2 ORDER BY total_count DESC, term LIMIT 5"""
