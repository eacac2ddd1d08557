"""Evaluation: class-1 confusion metrics, ROC AUC, the accuracy gate and the
champion/challenger decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.operators.ordering import running_totals_before
from clinrisk.session import shared_root


class GateError(RuntimeError):
    """A model failed its accuracy gate; nothing is saved."""


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, and precision, recall and F1 of class
    1, each 0 when its denominator is 0.  Accuracy is the share of rows whose
    prediction equals the label, so a label such as 2 is never met by a 0."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"), F.count_if((y != 1) & (p != 1)).alias("tn"),
        F.count_if(y == p).alias("equal"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "tp", "fp", "fn", "tn",
        _ratio(F.col("equal"), tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision_score"), recall.alias("recall_score"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1_score"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return row["a"] if row["a"] is not None else 0.0


def check_gate(value: float, threshold: float) -> bool:
    """True when ``value`` reaches ``threshold`` (inclusive)."""
    return value >= threshold


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve with tied scores counted one half.

    Counts positives and negatives per distinct score, then adds, for every
    score, its positives times the negatives scoring lower plus half the
    negatives scoring the same.  Equal to the rank-sum form; null when either
    class is empty.  Rows with a null score or a label other than 0/1 are left out.
    """
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")) & F.col(label).isin(0, 1))
    per_score = rows.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    shared_root(df.sparkSession)  # makes sure that a checkpoint folder is set
    ranked = running_totals_before(per_score.checkpoint(), "s", ["neg"])  # the rows are scored once
    total = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return total.select(
        F.when((p > 0) & (n > 0), F.col("u") / (p.cast("double") * n)).alias("auc"),
        p.cast("long").alias("positives"), n.cast("long").alias("negatives"),
    )


def _f1(label: str, prediction: str):
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == 1) & (p == 1))
    precision = _ratio(tp, tp + F.count_if((y != 1) & (p == 1)))
    recall = _ratio(tp, tp + F.count_if((y == 1) & (p != 1)))
    return _ratio(F.lit(2.0) * precision * recall, precision + recall)


def champion_challenger(holdout: DataFrame, label: str, champion: str, challenger: str, threshold: float) -> DataFrame:
    """Class-1 F1 of both prediction columns on one holdout, in one aggregate;
    the challenger is accepted when it gains strictly more than ``threshold``."""
    both = holdout.agg(_f1(label, champion).alias("champion_f1"), _f1(label, challenger).alias("challenger_f1"))
    gain = F.col("challenger_f1") - F.col("champion_f1")
    return both.select("champion_f1", "challenger_f1", gain.alias("gain"), (gain > F.lit(threshold)).alias("accepted"))
