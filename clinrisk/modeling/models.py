"""MLlib classifiers on prepared feature tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.sources.feature_tables import FEATURES
from clinrisk.spec import MODEL_SEED

#: Rows of a training partition: some 100 MB with a hundred features.
PARTITION_ROWS = 100_000
#: Small tables are spread over so many tasks all the same.
LEAST_PARTITIONS = 8


@dataclass(frozen=True)
class ForestSettings:
    """The project's forest: 200 trees of depth 10, entropy, at least 6 rows
    per leaf, square-root feature sampling, seed 101."""
    num_trees: int = 200
    max_depth: int = 10
    impurity: str = "entropy"
    min_instances_per_node: int = 6
    feature_subset: str = "sqrt"
    seed: int = MODEL_SEED

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            featuresCol="fvec", labelCol="label_d", numTrees=self.num_trees, maxDepth=self.max_depth,
            impurity=self.impurity, minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset, seed=self.seed, cacheNodeIds=True,
        )


def ml_input(df: DataFrame, label: str = "label") -> DataFrame:
    """Add the vector and the double label MLlib reads.

    Models are fitted for class 1 against every other label: cleaned labels
    may hold values such as 2 or -1, which binary families reject, and the
    risk score is the probability of class 1 either way.
    """
    out = df.withColumn("fvec", array_to_vector(F.col(FEATURES)))
    if label in df.columns:
        out = out.withColumn("label_d", (F.col(label) == 1).cast("double"))
    return out


def training_input(df: DataFrame, key: str = "_id", label: str = "label") -> DataFrame:
    """MLlib input spread over tasks by hashing the record key.

    A feature table written from few rows may be one file, and tree growing
    would then run in one task.  The number of partitions follows from the number
    of rows, so partitions stay small enough for any executor, and the same data
    and seed give the same model on every cluster.  Rows are sorted within each
    partition, since bagging draws them in order.
    """
    n = max(LEAST_PARTITIONS, math.ceil(df.count() / PARTITION_ROWS))
    return ml_input(df.repartition(n, key).sortWithinPartitions(key), label)


def positive_score(column: str = "probability"):
    """The score of class 1 from a probability or raw-prediction vector."""
    return vector_to_array(F.col(column))[1]


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings(), key: str = "_id"):
    return settings.estimator().fit(training_input(train, key))


def score(model, df: DataFrame, keep) -> DataFrame:
    """``keep`` columns, ``risk_score`` (probability of class 1) and
    ``prediction`` (1 exactly when the risk score exceeds 0.5)."""
    scored = model.transform(ml_input(df))
    risk = positive_score()
    return scored.select(*[F.col(c) for c in keep], risk.alias("risk_score")).withColumn(
        "prediction", (F.col("risk_score") > 0.5).cast("int")
    )


def model_families(settings: ForestSettings = ForestSettings()) -> dict:
    """Classifier families compared on the same data, with ``(estimator, score column)``."""
    common = {"featuresCol": "fvec", "labelCol": "label_d"}
    return {
        "logistic_regression": (LogisticRegression(**common), "probability"),
        "random_forest": (settings.estimator(), "probability"),
        "gradient_boosted_trees": (GBTClassifier(seed=settings.seed, **common), "probability"),
        "linear_svm": (LinearSVC(**common), "rawPrediction"),
        "gaussian_naive_bayes": (NaiveBayes(modelType="gaussian", **common), "probability"),
    }


def tune_forest(train_with_folds: DataFrame, grid_trees=(50, 200), grid_depth=(5, 10),
                settings: ForestSettings = ForestSettings(), folds: int = 5, parallelism: int = 2):
    """Cross-validate the forest over the grid with the given fold column;
    class-1 F1 is the metric.  Returns the fitted CrossValidatorModel and the
    settings in grid order (fewer trees first, then smaller depth)."""
    rf = settings.estimator()
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(grid_trees)).addGrid(rf.maxDepth, list(grid_depth)).build()
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label_d", predictionCol="prediction", metricName="fMeasureByLabel", metricLabel=1.0
    )
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        foldCol="fold", parallelism=parallelism, seed=settings.seed)
    model = cv.fit(training_input(train_with_folds))
    settings_order = [(pm[rf.numTrees], pm[rf.maxDepth]) for pm in grid]
    return model, settings_order
