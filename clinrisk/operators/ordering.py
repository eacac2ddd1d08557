"""Running totals and ranks over sorted rows without a one-task window.

For totals, rows are cut into ranges at approximate quantiles of the sort column, as many as
a shuffle has partitions.  Each range's totals give what comes before it, and a
window inside the range finishes the running sum.  The result is exact.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.session import shared_root


def running_totals_before(df: DataFrame, order_col: str, value_cols, by=()) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows with a smaller
    ``order_col`` and equal ``by`` columns.  ``order_col`` is a double without
    nulls and, within ``by``, unique (pre-aggregate ties)."""
    by, value_cols = list(by), list(value_cols)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(order_col, [i / parts for i in range(1, parts)] or [0.5], 10000)).first()[0] or [0.0]
    infinity = float("inf")
    ranges = Bucketizer(splits=[-infinity, *sorted(set(cuts) - {infinity, -infinity} or {0.0}), infinity],
                        inputCol=order_col, outputCol="__range")
    tagged = ranges.transform(df)
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*by, "__range").agg(*[F.sum(v).alias(v) for v in value_cols])
    starts = totals.select(*by, "__range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}_start") for v in value_cols])
    inside = Window.partitionBy(*by, "__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return tagged.join(starts, [*by, "__range"]).select(*df.columns, *[
        (F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.col(f"__{v}_start")).alias(f"{v}_before") for v in value_cols])


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, from 1 in the given order, without bringing the rows together.

    The sort deals rows into ranges; a row's rank is its place in its range plus
    the sizes of the ranges before it.
    """
    spark = rows.sparkSession
    shared_root(spark)  # makes sure that a checkpoint folder is set
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part, total, starts = F.shiftright("_place", 33), 0, []
    for number, size in sorted(placed.groupBy(part).count().collect()):  # one row per range
        starts.append((number, total))
        total += size
    before = spark.createDataFrame(starts, "_part long, _before long")
    return placed.join(F.broadcast(before), part == F.col("_part")).withColumn(
        "rank", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_place", "_part", "_before")
