"""The training job: ingest → validate → transform → train.

Stages hand each other files, as a scheduled job would: a CSV snapshot and
CSV splits, a JSON validation report, Parquet feature tables, and the saved
bundle (preprocessing and forest).  Every statistic is fitted on train rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.modeling.bundle import Bundle, Registry
from clinrisk.modeling.models import ForestSettings, fit_forest, score
from clinrisk.modeling.preprocessing import FitResult, Preprocessing, fit_preprocessing
from clinrisk.operators.cleaning import FenceStep
from clinrisk.operators.metrics import GateError, accuracy, champion_challenger, check_gate, confusion_metrics
from clinrisk.operators.sampling import train_test_split
from clinrisk.operators.validation import ValidationError, split_report
from clinrisk.sources.csv import read_csv_text, read_csv_typed, write_csv
from clinrisk.sources.documents import read_json_export, scan_documents
from clinrisk.sources.feature_tables import read_feature_table, write_feature_table
from clinrisk.spec import (
    DOUBLE, HEART, INTEGER, MIN_TRAIN_ACCURACY, PROMOTION_THRESHOLD, SPLIT_SEED, TEST_RATIO, TableSpec,
)


@dataclass(frozen=True)
class TrainingLayout:
    """Where one run of the training job keeps its files."""
    root: str

    @property
    def snapshot(self): return f"{self.root}/ingest/snapshot"
    @property
    def splits(self): return f"{self.root}/ingest/splits"
    @property
    def train_csv(self): return f"{self.splits}/split=train"
    @property
    def test_csv(self): return f"{self.splits}/split=test"
    @property
    def report(self): return f"{self.root}/validation/report"
    @property
    def work(self): return f"{self.root}/transform/work"
    @property
    def features_train(self): return f"{self.root}/transform/features_train"
    @property
    def features_test(self): return f"{self.root}/transform/features_test"
    @property
    def bundle(self): return f"{self.root}/bundle"
    @property
    def preprocessing(self): return f"{self.root}/bundle/preprocessing"


def csv_types(spec: TableSpec) -> dict[str, str]:
    """Types a CSV export is read back with: numbers typed, the label and text left as text."""
    out = {}
    for name, kind in spec.columns:
        if name == spec.label:
            continue
        if kind == DOUBLE:
            out[name] = "double"
        elif kind == INTEGER:
            out[name] = "int"
    for stray in spec.stray:
        out[stray] = "bigint"
    return out


# ------------------------------------------------------------------ ingest

def ingest_split(collection: DataFrame, layout: TrainingLayout, spec: TableSpec = HEART,
                 seed=SPLIT_SEED, ratio: float = TEST_RATIO) -> DataFrame:
    """Snapshot the collection and cut it into hashed train and test splits.

    Returns the documents with ``split``; writes the snapshot and, in one pass,
    both splits as header CSV, overwriting.  It takes two documents to fill both.
    """
    docs = scan_documents(collection, spec.stray)
    split = train_test_split(docs, spec.key, seed, ratio)
    write_csv(docs, layout.snapshot)
    write_csv(split, layout.splits, ["split"])
    return split.select(spec.key, "split", *[c for c in docs.columns if c != spec.key])


def ingest_json_export(spark: SparkSession, path: str, layout: TrainingLayout, spec: TableSpec = HEART) -> DataFrame:
    """:func:`ingest_split` on a document store's JSON Lines export."""
    types = csv_types(spec)
    fields = {c: types.get(c, "string") for c in [*spec.column_names, *spec.stray]}
    return ingest_split(read_json_export(spark, path, fields, spec.key), layout, spec)


# ------------------------------------------------------------------ validate

def validation_stage(spark: SparkSession, layout: TrainingLayout, spec: TableSpec = HEART) -> DataFrame:
    """Check both splits' columns, write the JSON report, and raise
    :class:`ValidationError` when a check failed.  Reads only the headers."""
    splits = {"train": read_csv_text(spark, layout.train_csv), "test": read_csv_text(spark, layout.test_csv)}
    status, message = split_report(splits, spec)
    report = spark.createDataFrame([(status, message)], "validation_status boolean, message string")
    report.coalesce(1).write.mode("overwrite").json(layout.report)
    if not status:
        raise ValidationError(message)
    return report


# ------------------------------------------------------------------ transform

@dataclass
class TransformOutput:
    preprocessing: Preprocessing
    train: DataFrame
    test: DataFrame
    fences: list[FenceStep]


def transform_stage(spark: SparkSession, layout: TrainingLayout, spec: TableSpec = HEART,
                    fence: bool = True) -> TransformOutput:
    """Fit the preprocessing on the train split, write both feature tables and
    save the preprocessing.  Feature tables hold key, split, label, features."""
    types = csv_types(spec)
    train_raw = read_csv_typed(spark, layout.train_csv, types)
    test_raw = read_csv_typed(spark, layout.test_csv, types)
    fit: FitResult = fit_preprocessing(spark, train_raw, test_raw, spec, layout.work, fence=fence)
    p = fit.preprocessing
    keep = [spec.key, "split", "label"]
    for rows, split, path in ((fit.train, "train", layout.features_train), (fit.test, "test", layout.features_test)):
        tagged = rows.withColumn("split", F.lit(split)).withColumn("label", F.col(spec.label).cast("int"))
        write_feature_table(p.features(tagged, keep), path)
    p.save(spark, layout.preprocessing)
    return TransformOutput(p, read_feature_table(spark, layout.features_train),
                           read_feature_table(spark, layout.features_test), fit.fences)


# ------------------------------------------------------------------ train

@dataclass
class TrainOutput:
    bundle: Bundle
    metrics: DataFrame
    train_accuracy: float


def train_stage(spark: SparkSession, layout: TrainingLayout, preprocessing: Preprocessing,
                settings: ForestSettings = ForestSettings(), threshold: float = MIN_TRAIN_ACCURACY,
                spec: TableSpec = HEART) -> TrainOutput:
    """Fit the forest, gate on training accuracy, save the bundle, and report
    class-1 metrics on the test table.  Below the gate nothing is saved."""
    train = read_feature_table(spark, layout.features_train)
    test = read_feature_table(spark, layout.features_test)
    model = fit_forest(train, settings)
    train_acc = accuracy(score(model, train, [spec.key, "label"]))
    if not check_gate(train_acc, threshold):
        raise GateError(f"training accuracy {train_acc:.4f} is below {threshold}")
    bundle = Bundle(preprocessing, model)
    bundle.save(spark, layout.bundle)
    metrics = confusion_metrics(score(model, test, [spec.key, "label"])).select(
        "accuracy", "precision_score", "recall_score", "f1_score", F.lit(train_acc).alias("train_accuracy")
    )
    return TrainOutput(bundle, metrics, train_acc)


def training_run(spark: SparkSession, collection: DataFrame, layout: TrainingLayout, spec: TableSpec = HEART,
                 settings: ForestSettings = ForestSettings(), fence: bool = True) -> DataFrame:
    """The whole job.  One row: test metrics, training accuracy and the row
    counts of the prepared train and test tables.  ``fence`` switches the
    removal of outliers from the train rows."""
    ingest_split(collection, layout, spec)
    validation_stage(spark, layout, spec)
    transformed = transform_stage(spark, layout, spec, fence)
    trained = train_stage(spark, layout, transformed.preprocessing, settings, spec=spec)
    m = trained.metrics.first()
    counts = (read_feature_table(spark, layout.features_train).count(),
              read_feature_table(spark, layout.features_test).count())
    return spark.createDataFrame(
        [(m["accuracy"], m["precision_score"], m["recall_score"], m["f1_score"], m["train_accuracy"], *counts)],
        "accuracy double, precision_score double, recall_score double, f1_score double, "
        "train_accuracy double, train_rows bigint, test_rows bigint",
    )



def promote(spark: SparkSession, registry: Registry, candidate_path: str, raw: DataFrame, labels: DataFrame,
            spec: TableSpec = HEART, threshold: float = PROMOTION_THRESHOLD) -> DataFrame:
    """Compare a saved candidate bundle with the registry's current one.

    Both score the ``raw`` records that ``labels`` (key, label) names.  The
    candidate is published when its class-1 F1 gains more than ``threshold``.
    One row: ``test_rows``, both F1 values, ``gain`` and ``accepted``.
    """
    version, current = registry.current(spec)
    candidate = Bundle.load(spark, spec, candidate_path)
    holdout = labels.select(spec.key, "label")
    for name, bundle in (("current", current), ("candidate", candidate)):
        answers = bundle.score_raw(raw, [spec.key]).select(spec.key, F.col("prediction").alias(name))
        holdout = holdout.join(answers, spec.key)
    holdout = holdout.checkpoint()
    row = champion_challenger(holdout, "label", "current", "candidate", threshold).first()
    if row["accepted"]:
        registry.publish(candidate, version + 1)
    return spark.createDataFrame([(holdout.count(), *row)], "test_rows bigint, current_f1 double, candidate_f1 double, gain double, accepted boolean")
