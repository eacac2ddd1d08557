"""Exact quantiles of columns of any size.

An exact percentile aggregate keeps every distinct value of a column in one task.
Here a quantile sketch first brackets each wanted rank.  Then only the values inside
a bracket, about a five-hundredth of the rows, are counted one by one; of the rest
it is enough to know how many lie below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch errs by at most 1/ACCURACY of the rows; brackets leave ten times that room.
ACCURACY = 10000
MARGIN = 10 / ACCURACY
# Up to this many values the bracket is the whole column.
FEW = 2000


def _brackets(probabilities) -> list[float]:
    return [x for p in probabilities for x in (max(0.0, p - MARGIN), min(1.0, p + MARGIN))]


def _picked(counts: DataFrame, keys: list[str], probabilities) -> DataFrame:
    """(keys, i, q): quantile i from value counts (keys, i, n, v, c), v null for values below."""
    upto = F.sum("c").over(Window.partitionBy(*keys, "i").orderBy(F.col("v").asc_nulls_first()))
    position = F.get(F.array(*map(F.lit, probabilities)), F.col("i")) * (F.col("n") - 1)
    low, high = F.floor(position), F.ceil(position)
    near = counts.withColumn("upto", upto).groupBy(*keys, "i", "n").agg(
        F.min(F.when(F.col("upto") > low, F.col("v"))).alias("a"), F.min(F.when(F.col("upto") > high, F.col("v"))).alias("b"))
    between = (high - position) * F.col("a") + (position - low) * F.col("b")
    return near.select(*keys, "i", F.when(low == high, F.col("a")).otherwise(between).alias("q"))


def _inside(x: Column, i: int, low: Column, high: Column, n: Column) -> Column:
    """Quantile i's view of a value: itself inside the bracket, null below, no row above."""
    few = n <= FEW
    return F.when(few | (x <= high), F.struct(F.lit(i).alias("i"), F.when(few | (x >= low), x).alias("v")))


def quantile_values(df: DataFrame, values: dict[str, Column], probabilities) -> tuple[dict[str, list[float] | None], int]:
    """The quantiles of each named double expression, interpolated between ranks,
    and the row count.  Nulls are left out; without values the result is None."""
    names, p = list(values), list(probabilities)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, name in enumerate(names):
        aggs += [F.count(values[name]).alias(f"n{k}"), F.percentile_approx(values[name], _brackets(p), ACCURACY).alias(f"e{k}")]
    fitted = df.agg(*aggs).first()
    entries = []
    for k, name in enumerate(names):
        n, edges = fitted[f"n{k}"], fitted[f"e{k}"]
        for j in range(len(p)) if n else ():
            view = _inside(values[name], j, F.lit(edges[2 * j]), F.lit(edges[2 * j + 1]), F.lit(n))
            entries.append(F.when(values[name].isNotNull() & view.isNotNull(), F.struct(
                F.lit(k).alias("k"), F.lit(n).alias("n"), view["i"].alias("i"), view["v"].alias("v"))))
    out: dict[str, list[float] | None] = {name: [math.nan] * len(p) if fitted[f"n{k}"] else None for k, name in enumerate(names)}
    if entries:
        counts = df.select(F.explode(F.array(*entries)).alias("e")).where("e is not null").select("e.*").groupBy("k", "i", "n", "v").agg(F.count(F.lit(1)).alias("c"))
        for row in _picked(counts, ["k"], p).collect():  # one per column and quantile
            out[names[row["k"]]][row["i"]] = row["q"]
    return out, fitted["rows"]


def grouped_quantiles(values: DataFrame, keys: list[str], probabilities) -> DataFrame:
    """(keys, q): the quantiles of column x per key, as an array.  Keys may be many."""
    p = list(probabilities)
    present = values.where(F.col("x").isNotNull())
    fitted = present.groupBy(*keys).agg(F.count("x").alias("n"), F.percentile_approx("x", _brackets(p), ACCURACY).alias("edges"))
    views = F.array(*(_inside(F.col("x"), j, F.col("edges")[2 * j], F.col("edges")[2 * j + 1], F.col("n")) for j in range(len(p))))
    counts = present.join(fitted, keys).select(*keys, "n", F.explode(views).alias("e")).where("e is not null").groupBy(
        *keys, F.col("e.i").alias("i"), "n", F.col("e.v").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    return _picked(counts, keys, p).groupBy(*keys).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("i", "q"))), lambda s: s["q"]).alias("q"))
