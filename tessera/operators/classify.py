"""Classifier pipelines with ``pyspark.ml`` and their reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.materialize import persisted


def hash_split(key_cols: list[Column], test_share: float = 0.3, seed: int = 42) -> Column:
    """``'test'`` or ``'train'`` from a seeded 64-bit hash of the row's identity.

    The assignment depends only on the key values and the seed, never on
    partitioning or run, unlike ``randomSplit``.
    """
    scale = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(scale))
    return F.when(u < F.lit(int(test_share * scale)), F.lit("test")).otherwise(F.lit("train"))


@dataclass
class ClassifierRun:
    """Predictions of a fitted classifier on held-out rows, with its report."""

    model: PipelineModel
    predictions: DataFrame
    metrics: dict[str, float] = field(default_factory=dict)
    coefficients: DataFrame | None = None


def evaluate(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    """Weighted F1 and accuracy of predictions."""
    out = {}
    for metric in ("f1", "accuracy"):
        ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName=metric)
        out[metric] = ev.evaluate(predictions)
    return out


def indexed_classifier(rows: DataFrame, features: list[str], label: str, classifier,
                       max_categories: int, split: str = "part") -> ClassifierRun:
    """Index labels and features on all rows, fit on ``train`` rows, predict ``test`` rows.

    Indexers are fitted on every row before the split, so the held-out rows
    hold no unseen label or category.  Predictions carry
    ``predicted_<label>`` (the label name) and ``probability`` of the
    predicted class.
    """
    label_indexer = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features")
    feature_indexer = VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories)
    with persisted(rows):
        # The indexers, the classifier and the evaluation all read the rows.
        prepared = Pipeline(stages=[label_indexer, assembler, feature_indexer]).fit(rows)
        label_names = prepared.stages[0].labels
        data = prepared.transform(rows)
        classifier = classifier.setFeaturesCol("features").setLabelCol("label_index")
        to_names = IndexToString(inputCol="prediction", outputCol=f"predicted_{label}", labels=label_names)
        fitted = Pipeline(stages=[classifier, to_names]).fit(data.filter(F.col(split) == "train"))
        scored = fitted.transform(data.filter(F.col(split) == "test"))
        metrics = evaluate(scored, "label_index")
    predictions = scored.withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))
    model = PipelineModel(stages=prepared.stages + fitted.stages)
    run = ClassifierRun(model=model, predictions=predictions, metrics=metrics)
    if isinstance(classifier, LogisticRegression):
        run.coefficients = logistic_coefficients(rows.sparkSession, fitted.stages[0], label_names)
    return run


def logistic_coefficients(spark, lr_model, label_names: list[str]) -> DataFrame:
    """Coefficients and intercept per class of a fitted logistic regression.

    A model of two classes has parameters for the second one only; the first
    one's are zero, so that differences between classes are log-odds.
    """
    matrix = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    if len(intercepts) == 1 and len(label_names) == 2:
        matrix, intercepts = [[0.0] * matrix.shape[1], matrix[0]], [0.0, intercepts[0]]
    names = label_names if len(label_names) == len(intercepts) else [str(i) for i in range(len(intercepts))]
    rows = [(names[i], float(intercepts[i]), [float(x) for x in matrix[i]]) for i in range(len(intercepts))]
    return spark.createDataFrame(rows, "class string, intercept double, coefficients array<double>")


def elastic_net(max_iter: int = 20, reg: float = 0.3, mix: float = 0.8) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=mix)


def decision_tree(depth: int = 5, bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=depth, maxBins=bins, seed=seed)
