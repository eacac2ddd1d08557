"""Merge rules for keyed tables: latest or earliest row per key, largest value per key.

All rules are idempotent and order-free, so merging a batch again, or merging
batches in any order, gives the same table.  All aggregate with map-side
combining, so a hot key costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` (a list of columns
    compared in turn).  A null in an order column ranks below every value."""
    rank_fields = []
    for i, c in enumerate(order):
        rank_fields += [F.col(c).isNotNull().alias(f"p{i}"), F.col(c).alias(f"v{i}")]
    return _picked(df, keys, F.max_by(_row(df), F.struct(*rank_fields)))


def earliest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep, per key, the row with the smallest ``order``; nulls rank first."""
    return _picked(df, keys, F.min_by(_row(df), F.struct(*order)))


def _row(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def _picked(df: DataFrame, keys, row) -> DataFrame:
    return df.groupBy(*keys).agg(row.alias("__row")).select("__row.*")


def max_per_key(df: DataFrame, keys, value_cols) -> DataFrame:
    """Largest non-null value of each column per key."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in value_cols])
