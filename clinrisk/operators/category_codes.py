"""Category levels as numbers: the share of positive labels among other records.

A training record's code comes only from the records before it in a hashed order,
so that its own label never leaks into it.  Codes are ``(s + 0.5) / (n + 1)`` for n
records of the level, s of them positive.  Results have one row per record and
column: key, ``column_name``, ``code``.

The running counts of a frequent level don't meet in one task: they are worked out
within ranges of the order, on top of the totals of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.functions import hash_order
from clinrisk.spec import MODEL_SEED

_LEVEL = ["column_name", "level"]


def _levels(rows: DataFrame, columns: Sequence[str], *keep) -> DataFrame:
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns))
    return rows.select(*keep, F.inline(entries))


def _positive(label: str):
    """1 for label 1; any other label, a missing one included, counts as negative."""
    return F.coalesce((F.col(label) == 1).cast("long"), F.lit(0)).alias("positive")


def _code(n, s):
    return ((F.coalesce(s, F.lit(0)) + 0.5) / (F.coalesce(n, F.lit(0)) + 1)).alias("code")


def category_statistics(train: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Records and positive ones per ``column_name`` and ``level``: n, s."""
    return _levels(train, columns, _positive(label)).groupBy(*_LEVEL).agg(F.count("*").alias("n"), F.sum("positive").alias("s"))


def codes_of_new(rows: DataFrame, statistics: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Codes of records that weren't trained on; a level without statistics gets 0.5."""
    held = statistics.select(F.col("column_name").alias("held_column"), F.col("level").alias("held_level"), "n", "s")
    same = (F.col("column_name") == F.col("held_column")) & F.col("level").eqNullSafe(F.col("held_level"))
    return _levels(rows, columns, key).join(held, same, "left").select(key, "column_name", _code(F.col("n"), F.col("s")))


def ordered_codes(train: DataFrame, columns: Sequence[str], key: str, label: str, seed=MODEL_SEED) -> DataFrame:
    """Codes of the training records themselves, ordered by the md5 of
    ``'<seed>:<key>'``, then by key."""
    order = hash_order(key, seed)
    rows = _levels(train, columns, F.col(key).alias("key"), order.alias("hash"), F.substring(order, 1, 4).alias("part"), _positive(label))
    totals = rows.groupBy(*_LEVEL, "part").agg(F.count("*").alias("n"), F.sum("positive").alias("s"))
    earlier = Window.partitionBy(*_LEVEL).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # at most 65,536 rows each
    before = totals.select(F.col("column_name").alias("of_column"), F.col("level").alias("of_level"), F.col("part").alias("of_part"),
                           F.sum("n").over(earlier).alias("n"), F.sum("s").over(earlier).alias("s"))
    inside = Window.partitionBy(*_LEVEL, "part").orderBy("hash", "key").rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.select("key", *_LEVEL, "part", F.count("*").over(inside).alias("n_in"), F.sum("positive").over(inside).alias("s_in"))
    same = ((F.col("column_name") == F.col("of_column")) & F.col("level").eqNullSafe(F.col("of_level")) & (F.col("part") == F.col("of_part")))
    none = F.lit(0)
    return counted.join(before, same).select(F.col("key").alias(key), "column_name", _code(
        F.coalesce("n", none) + F.col("n_in"), F.coalesce("s", none) + F.coalesce("s_in", none)))
