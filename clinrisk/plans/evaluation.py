"""Evaluation jobs on prediction tables: the accuracy gate and promotion of
a challenger model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.operators.metrics import GateError, champion_challenger


def gate_and_save(spark: SparkSession, train_predictions: DataFrame, threshold: float,
                  save: Callable[[], None], report_path: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Training accuracy against ``threshold`` (inclusive).  ``save`` runs only
    when the gate passes; otherwise :class:`GateError` is raised.  Either way the
    report row is written to ``report_path`` first."""
    acc = train_predictions.agg(
        F.coalesce(F.avg((F.col(label) == F.col(prediction)).cast("double")), F.lit(0.0)).alias("a")
    ).first()["a"]
    passed = acc >= threshold
    report = spark.createDataFrame([(float(acc), float(threshold), passed)],
                                   "train_accuracy double, threshold double, passed boolean")
    report.coalesce(1).write.json(report_path)
    if not passed:
        raise GateError(f"training accuracy {acc:.4f} is below {threshold}")
    save()
    return report


def promote_if_better(holdout: DataFrame, label: str, champion: str, challenger: str, threshold: float,
                      publish: Callable[[], None]) -> DataFrame:
    """Compare class-1 F1 on one holdout; ``publish`` runs only when accepted."""
    result = champion_challenger(holdout, label, champion, challenger, threshold)
    row = result.first()
    if row["accepted"]:
        publish()
    return result.sparkSession.createDataFrame([tuple(row)], result.schema)
