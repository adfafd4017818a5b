"""Text features with ``pyspark.ml`` transformers, flattened to plain columns."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_fixed_vocab(df: DataFrame, tokens: str, vocabulary: list[str], out: str) -> DataFrame:
    """Occurrences of each vocabulary term among ``tokens``, as ``array<bigint>``.

    Uses a ``CountVectorizerModel`` built from the given vocabulary; tokens
    outside it are ignored.
    """
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol="_tf")
    return (model.transform(df)
            .withColumn(out, vector_to_array("_tf").cast("array<bigint>")).drop("_tf"))


def hashed_counts(df: DataFrame, tokens: str, num_features: int, out: str = "tf") -> DataFrame:
    """Term counts in ``num_features`` hashed buckets (MurmurHash3 x86 32-bit, seed 42)."""
    return HashingTF(numFeatures=num_features, inputCol=tokens, outputCol=out).transform(df)


def nonzero_entries(vector: str, index: str = "bucket", value: str = "value") -> Column:
    """Explode a sparse vector column to the ``(index, value)`` entries that it stores.

    The vector's own index and value lists are read, so the work follows the
    number of entries, not the length of the vector.
    """
    parts = F.unwrap_udt(F.col(vector))
    return F.explode(F.arrays_zip(parts["indices"].alias(index), parts["values"].alias(value)))


def bucket_counts(df: DataFrame, id_col: str, tokens: str, num_features: int) -> DataFrame:
    """One row per id and bucket with at least one token: ``id, bucket int, count bigint``."""
    tf = hashed_counts(df.select(id_col, tokens), tokens, num_features)
    return (tf.select(id_col, nonzero_entries("tf", "bucket", "value").alias("e"))
            .select(id_col, F.col("e.bucket").cast("int").alias("bucket"),
                    F.col("e.value").cast("bigint").alias("count")))


def tfidf(df: DataFrame, id_col: str, tokens: str, num_features: int) -> DataFrame:
    """TF-IDF weights ``count * ln((N + 1) / (df + 1))`` per id and non-empty bucket.

    ``IDF`` is fitted on the hashed counts (a tree aggregate of one vector of
    ``num_features`` document frequencies).  Its weight vector, one number
    per bucket and so bounded by ``num_features``, is joined by broadcast
    to the non-zero ``(id, bucket, count)`` entries.
    """
    spark = df.sparkSession
    tf = hashed_counts(df.select(id_col, tokens), tokens, num_features)
    idf = IDF(minDocFreq=0, inputCol="tf", outputCol="w").fit(tf)
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(idf.idf.toArray())],
                                    "bucket int, idf double")
    counts = (tf.select(id_col, nonzero_entries("tf", "bucket", "value").alias("e"))
              .select(id_col, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.value").alias("count")))
    return (counts.join(F.broadcast(weights), "bucket")
            .select(id_col, "bucket", (F.col("count") * F.col("idf")).alias("weight")))
