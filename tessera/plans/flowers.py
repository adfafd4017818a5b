"""Classification jobs over flower measurements (``f1 f2 f3 f4 species``)."""

from __future__ import annotations

import logging

from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import number_copies
from tessera.operators.classify import (
    ClassifierRun, decision_tree, elastic_net, hash_split, indexed_classifier,
)
from tessera.session import work_dir
from tessera.sources.files import read_lines
from tessera.sources.records import FLOWER_FEATURES, flower_records
from tessera.sources.tables import table_path

log = logging.getLogger(__name__)

SPLIT_SEED = 42


def counted_flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flower_records(read_lines(spark, table_path(tables_dir, "flower_lines")))


def species_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species with their line count and index, most frequent first (ties by name)."""
    flowers = counted_flowers(spark, tables_dir)
    indexer = StringIndexer(inputCol="species", outputCol="label_index", stringOrderType="frequencyDesc")
    model = indexer.fit(flowers)
    counts = flowers.groupBy("species").agg(F.count(F.lit(1)).alias("rows"))
    return model.transform(counts).select("species", "label_index", "rows")


FEATURE_SETTINGS = [("all", 4, None), ("no_amber", 20, "amber-lily")]


def feature_categories(flowers: DataFrame, setting: str, max_categories: int) -> DataFrame:
    """Per feature: distinct values and whether ``VectorIndexer`` treats it as a category."""
    spark = flowers.sparkSession
    vectors = VectorAssembler(inputCols=list(FLOWER_FEATURES), outputCol="raw").transform(flowers)
    model = VectorIndexer(inputCol="raw", outputCol="idx", maxCategories=max_categories).fit(vectors)
    categorical = set(model.categoryMaps.keys())
    distinct = flowers.agg(*[F.countDistinct(c).alias(c) for c in FLOWER_FEATURES]).first()
    rows = [(setting, i, max_categories, int(distinct[c]), i in categorical)
            for i, c in enumerate(FLOWER_FEATURES)]
    return spark.createDataFrame(
        rows, "setting string, feature int, max_categories int, distinct_values bigint, is_categorical boolean")


def flower_feature_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    flowers = counted_flowers(spark, tables_dir)
    parts = []
    for setting, max_categories, left_out in FEATURE_SETTINGS:
        rows = flowers if left_out is None else flowers.filter(F.col("species") != left_out)
        parts.append(feature_categories(rows, setting, max_categories))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def split_flowers(flowers: DataFrame, test_share: float = 0.3, seed: int = SPLIT_SEED) -> DataFrame:
    """Each counted line (copies numbered) with its part, ``train`` or ``test``."""
    cols = ["line", *FLOWER_FEATURES, "species"]
    numbered = number_copies(flowers, cols, "copy")
    return numbered.withColumn("part", hash_split([F.col("line"), F.col("copy")], test_share, seed))


def flower_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/30 split of the counted flower lines."""
    return split_flowers(counted_flowers(spark, tables_dir)).select("line", "part")


def _report(name: str, run: ClassifierRun) -> None:
    log.info("%s: weighted F1 %.4f, accuracy %.4f", name, run.metrics["f1"], run.metrics["accuracy"])


def elastic_net_run(spark: SparkSession, tables_dir: str, left_out: str = "amber-lily") -> ClassifierRun:
    """Elastic-net logistic regression on the species other than ``left_out``."""
    rows = split_flowers(counted_flowers(spark, tables_dir).filter(F.col("species") != left_out))
    run = indexed_classifier(rows, list(FLOWER_FEATURES), "species", elastic_net(), max_categories=20)
    _report("flower elastic net", run)
    return run


def write_predictions(name: str, run: ClassifierRun, out_dir: str) -> DataFrame:
    """Write the predictions of the test part, and next to them in ``report`` the model's quality and parameters."""
    spark = run.predictions.sparkSession
    run.predictions.select("line", "species", "predicted_species", "probability").write.parquet(f"{out_dir}/predictions")
    spark.createDataFrame(model_figures(name, run), FIGURE_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/predictions")


def flower_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species predicted by the elastic net; its report is written beside them."""
    return write_predictions("elastic_net", elastic_net_run(spark, tables_dir), work_dir(spark, "flower-elastic-net"))


def tree_run(spark: SparkSession, tables_dir: str) -> ClassifierRun:
    """Decision tree on all species."""
    rows = split_flowers(counted_flowers(spark, tables_dir))
    run = indexed_classifier(rows, list(FLOWER_FEATURES), "species", decision_tree(), max_categories=4)
    _report("flower tree", run)
    return run


def flower_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species predicted by the tree; its report is written beside them."""
    return write_predictions("tree", tree_run(spark, tables_dir), work_dir(spark, "flower-tree"))


FIGURE_SCHEMA = "model string, figure string, species string, feature int, value double"


def model_figures(model: str, run: ClassifierRun) -> list[tuple]:
    """``(model, figure, species, feature, value)`` rows: quality on the test part, then fitted parameters."""
    rows = [(model, "test_lines", None, None, float(run.predictions.count())),
            (model, "accuracy", None, None, run.metrics["accuracy"]),
            (model, "weighted_f1", None, None, run.metrics["f1"])]
    # One row per species, so this is small whatever the input.
    for c in run.coefficients.collect() if run.coefficients is not None else []:
        rows.append((model, "intercept", c["class"], None, c.intercept))
        rows += [(model, "coefficient", c["class"], i, x) for i, x in enumerate(c.coefficients)]
    return rows


def flower_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well both classifiers predict the test part, and the parameters of the elastic net."""
    rows = (model_figures("elastic_net", elastic_net_run(spark, tables_dir))
            + model_figures("tree", tree_run(spark, tables_dir)))
    return spark.createDataFrame(rows, FIGURE_SCHEMA)
