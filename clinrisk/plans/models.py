"""Queries that prepare features, fit models, and score with them.

Each function runs the stages it depends on in a fresh run folder: ingest and
split, validation, transformation, and (where needed) training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.modeling.boosting import BoostedTrees, fit_boosted_trees
from clinrisk.modeling.bundle import Bundle, Registry
from clinrisk.modeling.kernel_machine import KernelMachine, fit_kernel_machine
from clinrisk.modeling.models import (
    fit_forest, ml_input, model_families, positive_score, score, training_input, tune_forest,
)
from clinrisk.modeling.ordered_boosting import OrderedBoosting
from clinrisk.modeling.preprocessing import Preprocessing
from clinrisk.operators.category_codes import category_statistics, codes_of_new
from clinrisk.operators.category_codes import ordered_codes as codes_by_order
from clinrisk.operators.metrics import confusion_metrics, roc_auc
from clinrisk.operators.neighbours import classify_by_neighbours
from clinrisk.operators.sampling import fold_of
from clinrisk.plans import training as stages
from clinrisk.session import new_run_dir, read_table
from clinrisk.sources.csv import read_csv_text
from clinrisk.sources.feature_tables import FEATURES, feature_names, read_feature_table, to_long
from clinrisk.spec import HEART, HEART_TABLE, SCORING_TABLE, SPLIT_SEED


def _layout(spark: SparkSession, job: str) -> stages.TrainingLayout:
    return stages.TrainingLayout(new_run_dir(spark, job))


def _collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEART_TABLE)


def prepared(spark: SparkSession, tables_dir: str, job: str):
    """Run ingest, validation and transformation; return (layout, transform output)."""
    layout = _layout(spark, job)
    stages.ingest_split(_collection(spark, tables_dir), layout)
    stages.validation_stage(spark, layout)
    return layout, stages.transform_stage(spark, layout)


def _both(out: stages.TransformOutput) -> DataFrame:
    return out.train.unionByName(out.test)


# ------------------------------------------------------------------ stages

def ingest_split(spark, tables_dir):
    """Documents with their split; the snapshot and both splits are written as CSV."""
    return stages.ingest_split(_collection(spark, tables_dir), _layout(spark, "ingest_split"))


def validation_stage(spark, tables_dir):
    layout = _layout(spark, "validation_stage")
    stages.ingest_split(_collection(spark, tables_dir), layout)
    stages.validation_stage(spark, layout)
    return spark.read.schema("validation_status boolean, message string").json(layout.report)


def transform_stage(spark, tables_dir):
    """Both feature tables in long form: one row per kept record and feature."""
    _, out = prepared(spark, tables_dir, "transform_stage")
    return to_long(_both(out), HEART.key)


def assemble_features(spark, tables_dir):
    _, out = prepared(spark, tables_dir, "assemble_features")
    return _both(out).select(HEART.key, "split", "features", "label")


def feature_table_io(spark, tables_dir):
    """Both feature tables as saved by the preparation and loaded for training, in long form."""
    layout, _ = prepared(spark, tables_dir, "feature_table_io")
    train, test = (read_feature_table(spark, path) for path in (layout.features_train, layout.features_test))
    return to_long(train.unionByName(test), HEART.key)


def preprocessing_statistics(spark, tables_dir):
    """The learned values of the saved preprocessing, as reloaded."""
    layout, _ = prepared(spark, tables_dir, "preprocessing_statistics")
    return Preprocessing.load(spark, HEART, layout.preprocessing).to_frame(spark)


def train_stage(spark, tables_dir):
    layout, out = prepared(spark, tables_dir, "train_stage")
    return stages.train_stage(spark, layout, out.preprocessing).metrics


def training_run(spark, tables_dir):
    return stages.training_run(spark, _collection(spark, tables_dir), _layout(spark, "training_run"))


def outlier_removal_comparison(spark, tables_dir):
    """The whole training job with and without outlier removal, one row of metrics each."""
    rows = None
    for fence in (True, False):
        run = stages.training_run(spark, _collection(spark, tables_dir), _layout(spark, "outlier_removal"), fence=fence)
        row = run.select(F.lit(fence).alias("outlier_removal"), "train_rows", "test_rows", "accuracy",
                         "precision_score", "recall_score", "f1_score", "train_accuracy")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def model_promotion(spark, tables_dir):
    """Publish the trained forest, then offer gradient-boosted trees fitted on the
    same train table; they replace it only if they are clearly better."""
    layout = _layout(spark, "model_promotion")
    stages.training_run(spark, _collection(spark, tables_dir), layout)
    registry, trained = Registry(spark, f"{layout.root}/registry"), Bundle.load(spark, HEART, layout.bundle)
    registry.publish(trained, 1)
    estimator, _ = model_families()["gradient_boosted_trees"]
    boosted = estimator.fit(training_input(read_feature_table(spark, layout.features_train), HEART.key))
    Bundle(trained.preprocessing, boosted).save(spark, f"{layout.root}/candidate")
    return stages.promote(spark, registry, f"{layout.root}/candidate", read_csv_text(spark, layout.test_csv),
                          read_feature_table(spark, layout.features_test))


# ------------------------------------------------------------------ models

def _forest(spark, tables_dir, job):
    layout, out = prepared(spark, tables_dir, job)
    model = fit_forest(out.train)
    model.write().overwrite().save(f"{layout.root}/forest")
    return layout, out, model


def train_forest(spark, tables_dir):
    """Fit the project's forest on the train table; predict the test table.
    The fitted model is kept under the run folder."""
    _, out, model = _forest(spark, tables_dir, "train_forest")
    return score(model, out.test, [HEART.key]).select(
        HEART.key, "prediction", F.col("risk_score").alias("probability")
    )


def batch_predict(spark, tables_dir):
    _, out, model = _forest(spark, tables_dir, "batch_predict")
    return score(model, out.test, [HEART.key]).select(HEART.key, "prediction")


def risk_score(spark, tables_dir):
    _, out, model = _forest(spark, tables_dir, "risk_score")
    return score(model, out.test, [HEART.key]).select(HEART.key, "risk_score")


def saved_model_predict(spark, tables_dir):
    """Save preprocessing and forest as one bundle, reload it in a new
    session, and score every raw test record of the ingestion split."""
    layout, out, model = _forest(spark, tables_dir, "saved_model_predict")
    Bundle(out.preprocessing, model).save(spark, layout.bundle)
    other = spark.newSession()
    bundle = Bundle.load(other, HEART, layout.bundle)
    raw_test = read_csv_text(other, layout.test_csv)
    return bundle.score_raw(raw_test, [HEART.key]).select(HEART.key, "prediction", "risk_score")


def with_gaps(spark, layout: stages.TrainingLayout, out: stages.TransformOutput) -> tuple[DataFrame, DataFrame]:
    """The rows of both feature tables, but NaN for each numeric that had no value."""
    tables = []
    for path, table in ((layout.train_csv, out.train), (layout.test_csv, out.test)):
        raw = stages.read_csv_typed(spark, path, stages.csv_types(HEART)).join(table.select(HEART.key, "label"), HEART.key)
        tables.append(out.preprocessing.prepare_with_gaps(raw, [HEART.key, "label"]))
    return tables[0], tables[1]


def train_second_order_boosting(spark, tables_dir):
    """Fit boosted trees that learn where missing measurements belong; save them
    beside the preprocessing, and predict the test records with the saved model."""
    layout, out = prepared(spark, tables_dir, "second_order_boosting")
    train, test = with_gaps(spark, layout, out)
    fit_boosted_trees(train).save(spark, f"{layout.root}/boosted_trees")
    return BoostedTrees.load(spark, f"{layout.root}/boosted_trees").score(test, [HEART.key])


def imputed_rows(spark, layout: stages.TrainingLayout, out: stages.TransformOutput) -> tuple[DataFrame, DataFrame]:
    """The records behind both feature tables, imputed but not encoded."""
    return tuple(spark.read.parquet(f"{layout.work}/imputed_{split}").join(table.select(HEART.key), HEART.key, "left_semi")
                 for split, table in (("train", out.train), ("test", out.test)))


def ordered_category_codes(spark, tables_dir):
    """Codes of all category levels, for train records from earlier ones only."""
    layout, out = prepared(spark, tables_dir, "ordered_category_codes")
    train, test = imputed_rows(spark, layout, out)
    statistics = category_statistics(train, HEART.categorical, HEART.label)
    coded = {"train": codes_by_order(train, HEART.categorical, HEART.key, HEART.label),
             "test": codes_of_new(test, statistics, HEART.categorical, HEART.key)}
    tagged = [codes.select(HEART.key, F.lit(split).alias("split"), "column_name", "code") for split, codes in coded.items()]
    return tagged[0].union(tagged[1])


def train_ordered_boosting(spark, tables_dir):
    """Fit boosted trees on ordered category codes; save them with the category
    statistics, and predict the test records with the saved model."""
    layout, out = prepared(spark, tables_dir, "ordered_boosting")
    train, test = imputed_rows(spark, layout, out)
    OrderedBoosting.fit(out.preprocessing, train).save(spark, f"{layout.root}/ordered_boosting")
    return OrderedBoosting.load(spark, HEART, f"{layout.root}/ordered_boosting").score(test)


def with_scaled_year(out: stages.TransformOutput) -> tuple[DataFrame, DataFrame]:
    """Both feature tables with the year scaled to the train range as well, for
    models that compare features by their distance."""
    at = feature_names(out.train).index(HEART.year_column)
    year = F.col(FEATURES)[at]
    low, high = out.train.agg(F.min(year), F.max(year)).first()
    span = (high - low) or 1.0 if low is not None else 1.0
    scaled = F.transform(FEATURES, lambda x, i: F.when(i == at, (x - F.lit(low or 0.0)) / F.lit(span)).otherwise(x))
    return tuple(table.withColumn(FEATURES, scaled) for table in (out.train, out.test))


def nearest_neighbour_predict(spark, tables_dir):
    """Classify each test record by the five most similar train records."""
    _, out = prepared(spark, tables_dir, "nearest_neighbours")
    return classify_by_neighbours(*with_scaled_year(out))


def train_kernel_svm(spark, tables_dir):
    """Fit a support vector machine with a radial kernel; save it, and predict the
    test records with the saved machine."""
    layout, out = prepared(spark, tables_dir, "kernel_svm")
    train, test = with_scaled_year(out)
    fit_kernel_machine(train).save(spark, f"{layout.root}/kernel_machine")
    return KernelMachine.load(spark, f"{layout.root}/kernel_machine").score(test, [HEART.key])


def compare_models(spark, tables_dir):
    """Five classifier families fitted on the same train table; class-1
    metrics and AUC on the same test table."""
    _, out = prepared(spark, tables_dir, "compare_models")
    train, test = training_input(out.train, HEART.key).cache(), ml_input(out.test)
    results = None
    for name, (estimator, score_col) in model_families().items():
        scored = estimator.fit(train).transform(test).select(
            HEART.key, "label", F.col("prediction").cast("int").alias("prediction"),
            positive_score(score_col).alias("score"),
        ).cache()
        m = confusion_metrics(scored, "label", "prediction").select(
            "accuracy", "precision_score", "recall_score", "f1_score"
        )
        auc = roc_auc(scored.withColumn("positive", (F.col("label") == 1).cast("int")), "positive", "score").select("auc")
        row = m.first().asDict()
        row["auc"] = auc.first()["auc"]
        part = spark.createDataFrame([(name, row["accuracy"], row["precision_score"], row["recall_score"],
                                       row["f1_score"], row["auc"])],
                                     "model string, accuracy double, precision_score double, "
                                     "recall_score double, f1_score double, auc double")
        results = part if results is None else results.unionByName(part)
        scored.unpersist()
    train.unpersist()
    return results


def tune_model(spark, tables_dir):
    """Five-fold cross-validation of the forest over trees {50, 200} and depth
    {5, 10}; the best mean class-1 F1 is refitted on all train rows and saved."""
    layout, out = prepared(spark, tables_dir, "tune_model")
    with_folds = out.train.withColumn("fold", fold_of(HEART.key, 5, SPLIT_SEED))
    cv_model, order = tune_forest(with_folds)
    means = list(cv_model.avgMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    cv_model.bestModel.write().overwrite().save(f"{layout.root}/tuned_forest")
    rows = [(t, d, float(m), i == best) for i, ((t, d), m) in enumerate(zip(order, means))]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_f1 double, chosen boolean")


# ------------------------------------------------------------------ scoring

def batch_scoring(spark, tables_dir):
    """Train and save the bundle, then load it and score every scoring
    request; the scored rows are written and returned as read back."""
    layout = _layout(spark, "batch_scoring")
    stages.training_run(spark, _collection(spark, tables_dir), layout)
    bundle = Bundle.load(spark, HEART, layout.bundle)
    requests = read_table(spark, tables_dir, SCORING_TABLE)
    scored = bundle.score_raw(requests, ["request_id", "received_at"]).select(
        "request_id", "received_at", "prediction", "risk_score"
    )
    scored.write.mode("overwrite").parquet(f"{layout.root}/scored")
    return spark.read.parquet(f"{layout.root}/scored")
