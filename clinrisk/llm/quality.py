"""Quality scores by a support vector machine over naive Bayes features.

Each n-gram that a text has, and a mark for how much the text repeats itself, counts with the log ratio of its frequency in good and
bad texts.  A linear model with hinge loss is fitted to these features by dual
coordinate descent, and a logistic curve turns its margin into a probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.llm import byte_ngrams

ORDERS = (2, 3)
#: At most about so many labelled rows are used for fitting.
SAMPLE_ROWS = 16_000
EPOCHS = 8
PENALTY = 1.0


@dataclass
class QualityModel:
    """Weights per n-gram code, and the curve from margin to probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, codes: np.ndarray) -> float:
        return float(self.weights[codes].sum() / np.sqrt(len(codes))) if len(codes) else 0.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """log of how much more often good texts have each n-gram than bad ones."""
    counts = np.ones((2, byte_ngrams.SIZE))
    for codes, label in zip(texts, good, strict=True):
        counts[int(label), codes] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def dual_coordinate_descent(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights that minimise the squared hinge loss, one text's dual variable at a
    time.  The rarer class weighs as much as the other in total."""
    side = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    ease = share * 2 / (2 * PENALTY)  # diagonal that the squared loss adds to the dual
    scale = np.array([1 / np.sqrt(max(1, len(c))) for c in texts])
    norms = np.array([(ratios[c] ** 2).sum() for c in texts]) * scale**2 + ease
    alpha, weights, random = np.zeros(len(texts)), np.zeros(len(ratios)), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            codes = texts[i]
            values = ratios[codes] * scale[i]
            gradient = side[i] * (weights[codes] @ values) - 1 + ease[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / norms[i])
            if new != alpha[i]:
                weights[codes] += (new - alpha[i]) * side[i] * values
                alpha[i] = new
    return weights * ratios


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton's method on soft targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * beta)
        beta = beta - np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on texts given as n-gram codes.  A fifth is kept back for the curve.
    With one class only, every text gets that class's smoothed share."""
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(byte_ngrams.SIZE), 0.0, float(np.log(share / (1 - share))))
    back = np.random.default_rng(11).permutation(len(texts)) < len(texts) // 5
    if len(set(good[back].tolist())) < 2 or len(set(good[~back].tolist())) < 2:
        back = np.ones(len(texts), bool)
        used = texts, good
    else:
        used = [t for t, b in zip(texts, back, strict=True) if not b], good[~back]
    model = QualityModel(dual_coordinate_descent(*used, log_count_ratios(*used)), 1.0, 0.0)
    margins = np.array([model.margin(t) for t, b in zip(texts, back, strict=True) if b])
    return QualityModel(model.weights, *_curve(margins, good[back]))


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, good, ids = [], [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        good += batch.column(1).to_pylist()
        texts += byte_ngrams.of_texts(batch.column(2), ORDERS, repeats=True)
    order = sorted(range(len(ids)), key=lambda i: (ids[i], len(texts[i])))
    model = fit([texts[i] for i in order], np.array([good[i] for i in order], bool))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on the labelled documents, or on ``SAMPLE_ROWS`` of them chosen by the
    hash of their id, in one task.  Labels other than 0 and 1 are ignored."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropDuplicates(["id"])
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("id", "good", "text")
    fitted = rows.repartition(1).mapInArrow(_fitted, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], np.empty(0, bool))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with ``out_col``, the probability from 0 to 1 that a text is good.

    A null or empty text gets the score of no evidence.  A column already named
    ``out_col`` is replaced.
    """
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([model.margin(c) for c in byte_ngrams.of_texts(pa.array(texts, pa.large_string()), ORDERS, repeats=True)])), dtype="float64")

    return docs.withColumn(out_col, probability(text_col))


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
