"""Boosted trees with second-order steps, for class 1 against every other label.

Trees grow level by level.  Each level is one Spark job: tasks add up gradients and
curvatures of the logistic loss per node, feature and value range; the sums, whose
number depends on the tree's width and not on the rows, decide the splits.  A split
sends missing values (NaN) to the side where they lower the loss more.

Sums are kept in whole numbers, so that neither the order of rows nor their
partitions change the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.session import shared_root
from clinrisk.sources.feature_tables import FEATURES

#: Rows whose values place the cut points, drawn by the hash of their key.
CUT_ROWS = 100_000
#: Rows of one task.
TASK_ROWS = 500_000
#: After so many trees the scores are written down instead of worked out again.
SAVED_EVERY = 10
MISSING = 255
_UNIT = float(1 << 20)


@dataclass(frozen=True)
class BoostingSettings:
    """``l2`` is the penalty on squared leaf values; a leaf needs a curvature of
    ``least_curvature``; ``cuts`` is the number of cut points per feature, 254 at most."""
    rounds: int = 30
    max_depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    least_curvature: float = 2.0
    cuts: int = 64


def _leaf_of(trees: dict[str, np.ndarray], t: int, depth: int, right_of) -> np.ndarray:
    """The node that each row reaches within ``depth`` levels of tree ``t``;
    ``right_of(feature, node)`` says which rows go right."""
    node = None
    for _ in range(depth):
        node = right_of(None, None) if node is None else node
        feature = trees["feature"][t][node]
        inner = feature >= 0
        node = np.where(inner, 2 * node + 1 + right_of(np.maximum(feature, 0), node), node)
    return right_of(None, None) if node is None else node


@dataclass
class BoostedTrees:
    """A fitted model.  Node k of a tree has the children 2k + 1 and 2k + 2; its
    ``feature`` is -1 if it is a leaf.  Values up to ``threshold`` go left."""
    start: float
    max_depth: int
    nodes: dict[str, np.ndarray] = field(repr=False)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for rows of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for t in range(len(self.nodes["feature"])):
            def right(feature, node, t=t):
                if feature is None:
                    return np.zeros(len(x), np.int64)
                value = x[rows, feature]
                return np.where(np.isnan(value), ~self.nodes["missing_left"][t][node], value > self.nodes["threshold"][t][node])
            total += self.nodes["value"][t][_leaf_of(self.nodes, t, self.max_depth, right)]
        return total

    def score(self, rows: DataFrame, keep) -> DataFrame:
        """``keep`` columns, ``prediction`` and ``probability`` of class 1."""
        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            x = np.stack(features.to_numpy()) if len(features) else np.empty((0, 1))
            return pd.Series(1 / (1 + np.exp(-self.margins(x))))

        scored = rows.select(*keep, probability(FEATURES).alias("probability"))
        return scored.select(*keep, (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per node; the log odds that all rows start with are tree -1."""
        tree, node = np.nonzero(np.ones(self.nodes["feature"].shape, bool))
        table = pd.DataFrame({"tree": tree, "node": node} | {name: held.ravel() for name, held in self.nodes.items()})
        first = {"tree": -1, "node": self.max_depth, "feature": -1, "threshold": 0.0, "missing_left": False, "value": self.start}
        spark.createDataFrame(pd.concat([pd.DataFrame([first]), table], ignore_index=True)).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        table = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        first, rest = table.iloc[0], table.iloc[1:]
        size = (2 << int(first["node"])) - 1
        return cls(float(first["value"]), int(first["node"]),
                   {name: rest[name].to_numpy().reshape(-1, size) for name in ("feature", "threshold", "missing_left", "value")})


def _cut_points(train: DataFrame, key: str, rows: int, cuts: int) -> list[np.ndarray]:
    """Up to ``cuts`` values per feature, halfway between neighbouring ones if these
    are few, else quantiles."""
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 20)) < max(1, (CUT_ROWS << 20) // max(rows, 1))
    x = np.array([row[0] for row in train.where(drawn).select(FEATURES).collect()])
    points = []
    for column in x.T:
        values = np.unique(column[~np.isnan(column)])
        if len(values) > cuts + 1:
            values = np.unique(np.quantile(column[~np.isnan(column)], np.linspace(0, 1, cuts + 2), method="nearest"))
        points.append((values[1:] + values[:-1]) / 2)
    return points


def _ranged(points: list[np.ndarray]):
    """(y, margin, ranges): one byte per feature, the range that its value lies in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            ranges = np.empty(x.shape, np.uint8)
            for j, cuts in enumerate(points):
                ranges[:, j] = np.where(np.isnan(x[:, j]), MISSING, np.searchsorted(cuts, x[:, j], "left"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([r.tobytes() for r in ranges], pa.binary())], ["y", "margin", "ranges"])
    return run


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ranges = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    return batch.column(0).to_numpy(), batch.column(1).to_numpy(), ranges


def _reached(trees: dict[str, np.ndarray], t: int, depth: int, ranges: np.ndarray) -> np.ndarray:
    """The node that each row reaches within ``depth`` levels of tree ``t``."""
    rows = np.arange(len(ranges))

    def right(feature, node):
        if feature is None:
            return np.zeros(len(ranges), np.int64)
        value = ranges[rows, feature]
        return np.where(value == MISSING, ~trees["missing_left"][t][node], value > trees["cut"][t][node])
    return _leaf_of(trees, t, depth, right)


def _advanced(trees: dict[str, np.ndarray], done: range, depth: int):
    """The same rows with the margins after the trees ``done``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, margin, ranges = _read(batch)
            for t in done:
                margin = margin + trees["value"][t][_reached(trees, t, depth, ranges)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(margin), batch.column(2)], ["y", "margin", "ranges"])
    return run


def _summed(trees: dict[str, np.ndarray], done: range, level: int, depth: int, features: int):
    """(cell, gradient, curvature) over the nodes of one level of the next tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, width = (1 << level) - 1, 1 << level
        sums = np.zeros((2, width * features * 256), np.int64)
        for batch in batches:
            y, margin, ranges = _read(batch)
            for t in done:
                margin = margin + trees["value"][t][_reached(trees, t, depth, ranges)]
            p = 1 / (1 + np.exp(-margin))
            node = _reached(trees, done.stop, level, ranges) - first
            open_ = node >= 0  # others have come to a leaf above this level
            cells = ((node[open_, None] * features + np.arange(features)) * 256 + ranges[open_]).ravel()
            for total, part in zip(sums, (p - y, p * (1 - p))):
                # Sums of whole numbers below 2**53 are exact in doubles.
                whole = np.repeat(np.rint(part[open_] * _UNIT), features)
                total += np.bincount(cells, whole, len(total)).astype(np.int64)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["cell", "g", "h"])
    return run


def _best_splits(g: np.ndarray, h: np.ndarray, s: BoostingSettings):
    """For nodes with sums per feature and range: gain, feature, cut, missing_left,
    and the sums of both kinds on the left."""
    def value(a, b):
        return a * a / (b + s.l2)

    total_g, total_h = g[:, :1].sum(axis=2, keepdims=True), h[:, :1].sum(axis=2, keepdims=True)
    left_g, left_h = g[:, :, :MISSING].cumsum(axis=2), h[:, :, :MISSING].cumsum(axis=2)
    gains, lefts = [], []
    for missing in (1, 0):
        a, b = left_g + missing * g[:, :, MISSING:], left_h + missing * h[:, :, MISSING:]
        gain = value(a, b) + value(total_g - a, total_h - b) - value(total_g, total_h)
        gains.append(np.where((b >= s.least_curvature) & (total_h - b >= s.least_curvature), gain, -np.inf))
        lefts.append((a, b))
    both = np.stack(gains, axis=3).reshape(len(g), -1)
    best, nodes = both.argmax(axis=1), np.arange(len(g))
    feature, rest = np.divmod(best, MISSING * 2)
    cut, missing_right = np.divmod(rest, 2)
    left = np.array(lefts)[missing_right, :, nodes, feature, cut]
    return both[nodes, best], feature, cut, missing_right == 0, left.T


def fit_boosted_trees(train: DataFrame, settings: BoostingSettings = BoostingSettings(), key: str = "_id",
                      label: str = "label") -> BoostedTrees:
    """Fit on rows of ``key``, ``label`` and ``features`` (NaN: missing).

    Without rows of both kinds all records get the same probability.
    """
    spark, s = train.sparkSession, settings
    shared_root(spark)  # makes sure that a checkpoint folder is set
    y = F.coalesce((F.col(label) == 1).cast("double"), F.lit(0.0))
    rows, positive = train.agg(F.count("*"), F.sum(y)).first()
    share = ((positive or 0) + 0.5) / (rows + 1)
    start = float(np.log(share / (1 - share)))
    size = (2 << s.max_depth) - 1
    trees = {"feature": np.full((s.rounds, size), -1), "cut": np.zeros((s.rounds, size), np.int64), "threshold": np.zeros((s.rounds, size)),
             "missing_left": np.zeros((s.rounds, size), bool), "value": np.zeros((s.rounds, size))}
    model = BoostedTrees(start, s.max_depth, {name: trees[name] for name in ("feature", "threshold", "missing_left", "value")})
    if not rows:
        return model

    points = _cut_points(train, key, rows, s.cuts)
    schema, features = "y double, margin double, ranges binary", len(points)
    state = train.select(y.alias("y"), FEATURES, F.lit(start).alias("margin")).repartition(
        -(-rows // TASK_ROWS)).mapInArrow(_ranged(points), schema).checkpoint()
    saved = 0

    def leaf(gradient, curvature):
        return -s.learning_rate * gradient / (curvature + s.l2)

    for t in range(s.rounds):
        if t - saved == SAVED_EVERY:
            state, saved = state.mapInArrow(_advanced(trees, range(saved, t), s.max_depth), schema).checkpoint(), t
        for level in range(s.max_depth):
            sums = state.mapInArrow(_summed(trees, range(saved, t), level, s.max_depth, features), "cell long, g long, h long")
            found = sums.groupBy("cell").agg(F.sum("g"), F.sum("h")).toPandas().to_numpy()
            held = np.zeros((2, (1 << level) * features * 256))
            held[:, found[:, 0]] = found[:, 1:].T / _UNIT
            g, h = held.reshape(2, 1 << level, features, 256)
            nodes = (1 << level) - 1 + np.arange(1 << level)
            total = np.array([g[:, 0].sum(axis=1), h[:, 0].sum(axis=1)])
            if level == 0:
                trees["value"][t, 0] = leaf(*total)[0]
            gain, feature, cut, missing_left, left = _best_splits(g, h, s)
            split = gain > 1e-9
            if not split.any():
                break
            chosen = nodes[split]
            trees["feature"][t, chosen], trees["cut"][t, chosen] = feature[split], cut[split]
            trees["missing_left"][t, chosen] = missing_left[split]
            trees["value"][t, 2 * chosen + 1] = leaf(*left[:, split])
            trees["value"][t, 2 * chosen + 2] = leaf(*(total - left)[:, split])
            trees["threshold"][t, chosen] = [points[f][c] if c < len(points[f]) else np.inf for f, c in zip(feature[split], cut[split])]
    return model
