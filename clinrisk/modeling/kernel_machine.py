"""Support vector machine with a radial kernel, for class 1 against every other label.

The kernel is worked out against a few landmark records only.  In the space that
these span, the machine is a linear one, which MLlib fits over all rows.  With fewer
train records than landmarks the result is the exact machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.sources.feature_tables import FEATURES

LANDMARKS = 600
#: Rows that a task holds against the landmarks at a time.
PIECE = 1000
#: Directions of the landmark space that matter less than this are left out.
_LEAST = 1e-8


def _kernel(x: np.ndarray, landmarks: np.ndarray, g: float) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1) - 2 * x @ landmarks.T
    return np.exp(-g * np.maximum(squares, 0))


def _pieces(features: pd.Series) -> Iterator[np.ndarray]:
    """The feature arrays as matrices of a bounded number of rows."""
    for low in range(0, len(features), PIECE):
        yield np.array(features.iloc[low : low + PIECE].tolist())


def _decisions(features: pd.Series, landmarks: np.ndarray, weights: np.ndarray, g: float, shift: float) -> pd.Series:
    return pd.Series(np.concatenate([np.empty(0), *(_kernel(x, landmarks, g) @ weights + shift for x in _pieces(features))]))


def _placed(landmarks: np.ndarray, to_space: np.ndarray, g: float):
    """(place, y): each row's place in the landmark space, a piece at a time."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            labels = frame["y"].to_numpy()
            for k, x in enumerate(_pieces(frame[FEATURES])):
                yield pd.DataFrame({"place": list(_kernel(x, landmarks, g) @ to_space), "y": labels[k * PIECE : k * PIECE + len(x)]})
    return run


@dataclass
class KernelMachine:
    """``decision = sum(weight * exp(-g * |x - landmark|^2)) + shift``."""
    landmarks: np.ndarray
    weights: np.ndarray
    g: float
    shift: float

    def score(self, rows: DataFrame, keep) -> DataFrame:
        """``keep`` columns, ``decision`` and ``prediction`` (1 when it is above 0)."""
        @F.pandas_udf("double")
        def decision(features: pd.Series) -> pd.Series:
            return _decisions(features, self.landmarks, self.weights, self.g, self.shift)

        return rows.select(*keep, decision(FEATURES).alias("decision")).select(
            *keep, "decision", (F.col("decision") > 0).cast("int").alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per landmark, each with the machine's two numbers."""
        rows = [(x.tolist(), float(w), self.g, self.shift) for x, w in zip(self.landmarks, self.weights)]
        spark.createDataFrame(rows, f"{FEATURES} array<double>, weight double, g double, shift double").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KernelMachine":
        rows = spark.read.parquet(path).collect()
        return cls(np.array([r[FEATURES] for r in rows]), np.array([r["weight"] for r in rows]), rows[0]["g"], rows[0]["shift"])


def fit_kernel_machine(train: DataFrame, key: str = "_id", label: str = "label", cost: float = 1.0) -> KernelMachine:
    """Minimise half the squared norm plus ``cost`` times the hinge losses of all rows.

    The kernel's width is 1 / (features * variance of all feature values).  There must
    be a train row.  Landmarks are drawn by the hash of the key, so a rerun gives the
    same machine.
    """
    values = train.select(F.explode(FEATURES).alias("v")).agg(F.var_pop("v")).first()[0]
    drawn = train.orderBy(F.xxhash64(key), key).limit(LANDMARKS).select(FEATURES).toPandas()[FEATURES]
    landmarks = np.unique(np.array(drawn.tolist()), axis=0)
    g = 1 / (landmarks.shape[1] * (values or 1.0))
    spread, directions = np.linalg.eigh(_kernel(landmarks, landmarks, g))
    held = spread > _LEAST * spread[-1]
    to_space = directions[:, held] / np.sqrt(spread[held])

    labelled = train.select(FEATURES, F.coalesce((F.col(label) == 1).cast("double"), F.lit(0.0)).alias("y"))
    rows = labelled.mapInPandas(_placed(landmarks, to_space, g), "place array<double>, y double").select(
        array_to_vector("place").alias("place"), "y").persist()
    machine = LinearSVC(featuresCol="place", labelCol="y", regParam=1 / (cost * rows.count()), standardization=False, maxIter=250, tol=1e-7).fit(rows)
    rows.unpersist()
    return KernelMachine(landmarks, to_space @ machine.coefficients.toArray(), float(g), float(machine.intercept))
