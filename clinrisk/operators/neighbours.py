"""Exact nearest neighbours without comparing all pairs.

A few training records serve as pivots, and every record belongs to the cell of its
nearest pivot.  A query first searches the cells around it, which bounds the distance
of its last neighbour; by the triangle inequality most other cells then can't hold a
nearer record and are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.session import shared_root
from clinrisk.sources.feature_tables import FEATURES

#: Pivots at most; their distances to every record are worked out.
PIVOTS = 512
#: Records and queries that one task compares, and about the records of a cell;
#: larger cells are cut up.
BLOCK = 16_000
#: Numbers that a task works on at a time.
PIECE = 2_000_000
#: Distances less than this apart are ties.
DIGITS = 9
_SLACK = 10.0 ** (1 - DIGITS)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, from differences so that equal records are at 0."""
    out = np.empty((len(a), len(b)))
    step = max(1, PIECE // max(1, b.size))
    for low in range(0, len(a), step):
        out[low : low + step] = np.sqrt(((a[low : low + step, None] - b) ** 2).sum(axis=2))
    return out


def _candidates(a: np.ndarray, b: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``a``, row of ``b``) with all that can be among the ``k`` nearest
    within each row's bound.  A matrix product gives nearly exact distances; the
    limits allow for its error and for ties."""
    ours, theirs = (a**2).sum(axis=1), (b**2).sum(axis=1)
    if np.isfinite(ours).all() and np.isfinite(theirs).all():
        squares = a @ b.T
        squares *= -2
        squares += ours[:, None]
        squares += theirs
        error = 1e-12 * (ours + theirs.max())
    else:
        squares, error = np.nan_to_num(_distances(a, b) ** 2, nan=np.inf, posinf=np.inf), np.zeros(len(a))
    limit = (bound + _SLACK) ** 2 + error
    many = np.flatnonzero(np.count_nonzero(squares <= limit[:, None], axis=1) > k)
    if len(many):
        last = np.partition(squares[many], k - 1, axis=1)[:, k - 1]
        limit[many] = np.minimum(limit[many], (np.sqrt(np.maximum(last, 0) + error[many]) + _SLACK) ** 2 + error[many])
    return np.nonzero(squares <= limit[:, None])


def _nearest(a: np.ndarray, b: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``a``, row of ``b``, distance) of the ``k`` nearest within each row's
    bound, ties to the first rows of ``b``; a piece of the pairs at a time."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    step = max(1, PIECE // len(b))
    for low in range(0, len(a), step):
        part = a[low : low + step]
        row, other = _candidates(part, b, bound[low : low + step], k)
        distance = np.empty(len(row))
        width = max(1, PIECE // b.shape[1])
        for at in range(0, len(row), width):
            cut = slice(at, at + width)
            distance[cut] = np.sqrt(((part[row[cut]] - b[other[cut]]) ** 2).sum(axis=1))
        order = np.lexsort((other, np.round(distance, DIGITS), row))
        row, other, distance = row[order], other[order], distance[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[first] + low, other[first], distance[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(features: pd.Series) -> np.ndarray:
    return np.array(features.tolist(), dtype=np.float64)


def _picked(keys: pd.Series, rows: np.ndarray) -> pd.Series:
    """The keys at the given places, as plain objects of any type."""
    return pd.Series(keys.to_numpy(dtype=object)[rows], dtype=object)


def _least_per_vector(train: DataFrame, k: int) -> DataFrame:
    """Of records with equal features only the ``k`` smallest keys can be neighbours.
    They are picked in two steps, so that a frequent vector doesn't load one task."""
    for group in ([FEATURES, F.pmod(F.xxhash64("neighbour"), F.lit(4096))], [FEATURES]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("neighbour"))
        train = train.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
    return train


def _searched(wanted: DataFrame, cells: DataFrame, sizes: dict[int, int], k: int, keys: str) -> DataFrame:
    """The ``k`` best neighbours of each query (query, features, bound, cell) within
    each of its cells and its bound, cut into blocks on both sides."""
    asked = {r["cell"]: r["n"] for r in wanted.groupBy("cell").agg(F.count("*").alias("n")).collect()}  # one row per pivot
    cuts = F.create_map(*(F.lit(x) for cell, n in asked.items() for x in (cell, math.ceil(n / BLOCK)))) if asked else F.create_map(F.lit(0), F.lit(1))
    parts = F.create_map(*(F.lit(x) for cell, n in sizes.items() for x in (cell, math.ceil(n / BLOCK))))

    def dealt(rows: DataFrame, id_: str, own, other) -> DataFrame:
        """Each row in one block of its own side, for all blocks of the other side."""
        own, other = F.coalesce(F.element_at(own, F.col("cell")), F.lit(1)), F.coalesce(F.element_at(other, F.col("cell")), F.lit(0))
        return rows.withColumn("mine", F.pmod(F.xxhash64(id_), own)).withColumn(
            "theirs", F.explode(F.when(other > 0, F.sequence(F.lit(0), other - 1)).otherwise(F.array().cast("array<int>"))))

    left = dealt(wanted, "query", cuts, parts).select("query", FEATURES, "bound", "cell", F.col("mine").alias("a"), F.col("theirs").cast("long").alias("b"))
    right = dealt(cells, "neighbour", parts, cuts).select("neighbour", F.col(FEATURES).alias("place"), "vote", "cell", F.col("mine").alias("b"), F.col("theirs").cast("long").alias("a"))

    def compare(queries: pd.DataFrame, records: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(records):
            none = np.empty(0, object)
            return pd.DataFrame({"query": none, "neighbour": none, "vote": np.empty(0, np.int32), "distance": np.empty(0)})
        records = records.sort_values("neighbour", ignore_index=True)
        row, other, distance = _nearest(_matrix(queries[FEATURES]), _matrix(records["place"]), queries["bound"].to_numpy(np.float64), k)
        return pd.DataFrame({"query": _picked(queries["query"], row), "neighbour": _picked(records["neighbour"], other),
                             "vote": records["vote"].to_numpy()[other], "distance": distance})

    return left.groupBy("cell", "a", "b").cogroup(right.groupBy("cell", "a", "b")).applyInPandas(
        compare, f"{keys}, vote int, distance double")


def nearest_neighbours(train: DataFrame, queries: DataFrame, k: int = 5, key: str = "_id", label: str = "label") -> DataFrame:
    """(query, neighbour, vote, distance): the ``k`` nearest ``train`` records of each
    query by Euclidean distance over ``features``, ties to the smaller key.

    ``vote`` is 1 for label 1, else 0.  All train records count if there are fewer
    than ``k``; copies under other keys count separately.  Keys are unique.
    """
    spark = train.sparkSession
    shared_root(spark)  # makes sure that a checkpoint folder is set
    kind = train.schema[key].dataType.simpleString()
    keys = f"query {kind}, neighbour {kind}"
    vote = F.coalesce((F.col(label) == 1).cast("int"), F.lit(0))
    records = _least_per_vector(train.select(F.col(key).alias("neighbour"), FEATURES, vote.alias("vote")), k).checkpoint()
    n = records.count()
    if not n:
        return spark.createDataFrame([], f"{keys}, vote int, distance double")
    count = min(PIVOTS, math.ceil(n / BLOCK))
    pivots = _matrix(records.orderBy(F.xxhash64("neighbour"), "neighbour").limit(count).select(FEATURES).toPandas()[FEATURES])

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                distance = _distances(_matrix(frame[FEATURES]), pivots)
                yield frame.assign(neighbour=frame["neighbour"].astype(object), cell=distance.argmin(axis=1), reach=distance.min(axis=1))

    cells = records.mapInPandas(placed, f"neighbour {kind}, {FEATURES} array<double>, vote int, cell int, reach double").checkpoint()
    known = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("radius")).collect()
    sizes, radius = np.zeros(count, np.int64), np.full(count, -np.inf)
    for row in known:
        sizes[row["cell"]], radius[row["cell"]] = row["n"], row["radius"]
    held = {row["cell"]: row["n"] for row in known}

    def close(distance: np.ndarray) -> np.ndarray:
        """The nearest cells that together hold ``k`` records."""
        order = np.argsort(distance, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        chosen = np.zeros(distance.shape, bool)
        np.put_along_axis(chosen, order, before < k, axis=1)
        return chosen & (sizes > 0)

    def cells_of(first: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if not len(frame):
                    continue
                distance = _distances(_matrix(frame[FEATURES]), pivots)
                chosen = close(distance)
                if not first:
                    chosen = ~chosen & (distance - radius <= frame["bound"].to_numpy()[:, None] + _SLACK)
                rows, cells = np.nonzero(chosen)
                width = max(1, PIECE // max(1, len(frame[FEATURES].iloc[0])))
                for low in range(0, len(rows), width):  # a query goes to many cells, with its features
                    row, cell = rows[low : low + width], cells[low : low + width]
                    yield pd.DataFrame({"query": _picked(frame["query"], row), FEATURES: _picked(frame[FEATURES], row),
                                        "bound": frame["bound"].to_numpy(np.float64)[row], "cell": cell})
        return run

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.round("distance", DIGITS), "neighbour")  # few rows per query
        return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")

    asked, shape = queries.select(F.col(key).alias("query"), FEATURES), f"query {kind}, {FEATURES} array<double>, bound double, cell int"
    near = best(_searched(asked.withColumn("bound", F.lit(math.inf)).mapInPandas(cells_of(True), shape), cells, held, k, keys)).checkpoint()
    # With fewer than k found, all records are; the bound then leaves nothing else to search.
    bounds = near.groupBy("query").agg(F.max("distance").alias("bound"))
    wanted = asked.join(bounds, "query").mapInPandas(cells_of(False), shape)
    return best(near.union(_searched(wanted, cells, held, k, keys)))


def classify_by_neighbours(train: DataFrame, queries: DataFrame, k: int = 5, key: str = "_id", label: str = "label") -> DataFrame:
    """Key, ``votes`` for class 1, ``prediction`` (1 when more than half of the
    neighbours vote for it) and ``farthest``, the distance of the last neighbour."""
    votes = nearest_neighbours(train, queries, k, key, label).groupBy("query").agg(
        F.sum("vote").cast("int").alias("votes"), F.count("*").alias("n"), F.max("distance").alias("farthest"))
    return queries.select(F.col(key).alias("query")).join(votes, "query", "left").select(
        F.col("query").alias(key), F.coalesce("votes", F.lit(0)).alias("votes"),
        F.coalesce((2 * F.col("votes") > F.col("n")).cast("int"), F.lit(0)).alias("prediction"), "farthest")
