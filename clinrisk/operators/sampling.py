"""Exact, repeatable splits and samples by hashed order.

Records are ordered by the lower-case hex md5 of ``'<seed>:<key>'`` and then
by key.  Taking "the first m records" of that order exactly, without a global
sort or a one-task window, works in three bounded passes:

1. count records per 4-hex-digit hash prefix (at most 65,536 groups);
2. inside the prefix holding the cut-off, count per the next 4 digits;
3. rank only the records of that 8-digit prefix (about n / 2**32 of them)
   and read the hash and key of the m-th record.

The result is a literal range predicate on (hash, key), independent of row
order, partitioning and cluster size.  Keys must be unique.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.functions import hash_order

HASH = "__hash"


def _locate(counts: list[tuple[str, int]], m: int) -> tuple[str, int]:
    """The prefix holding the m-th record (1-based) and the rank inside it."""
    seen = 0
    for prefix, n in sorted(counts):
        if seen + n >= m:
            return prefix, m - seen
        seen += n
    raise ValueError("cut-off beyond the number of records")


def hash_cutoff(df: DataFrame, key: str, seed, m: int):
    """(hash, key) of the m-th record in hashed order, or None when m <= 0."""
    if m <= 0:
        return None
    h = hash_order(key, seed)
    keyed = df.select(F.col(key), h.alias(HASH))
    level1 = [(r[0], r[1]) for r in keyed.groupBy(F.substring(HASH, 1, 4)).count().collect()]
    p1, r1 = _locate(level1, m)
    inner = keyed.where(F.substring(HASH, 1, 4) == p1)
    level2 = [(r[0], r[1]) for r in inner.groupBy(F.substring(HASH, 5, 4)).count().collect()]
    p2, r2 = _locate(level2, r1)
    last = inner.where(F.substring(HASH, 1, 8) == p1 + p2)
    w = Window.orderBy(F.col(HASH), F.col(key))
    row = last.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == r2).first()
    return row[HASH], row[key]


def in_first(key: str, seed, cutoff):
    """Predicate: the record lies at or before ``cutoff`` in hashed order."""
    if cutoff is None:
        return F.lit(False)
    h = hash_order(key, seed)
    ch, ck = cutoff
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (F.col(key) <= F.lit(ck)))


def test_size(n: int, ratio: float) -> int:
    """ceil(ratio * n), computed exactly."""
    return math.ceil(Fraction(str(ratio)) * n)


def train_test_split(df: DataFrame, key: str, seed=42, ratio: float = 0.25, split_col: str = "split") -> DataFrame:
    """Add ``split``: 'test' for the first ceil(ratio * n) records in hashed order."""
    n = df.count()
    cutoff = hash_cutoff(df, key, seed, test_size(n, ratio))
    return df.withColumn(split_col, F.when(in_first(key, seed, cutoff), "test").otherwise("train"))


def sample_cap(df: DataFrame, key: str, n: int = 1000, seed=42) -> DataFrame:
    """The first ``n`` records in hashed order, or every record when there are fewer."""
    total = df.count()
    if total <= n:
        return df
    return df.where(in_first(key, seed, hash_cutoff(df, key, seed, n)))


def fold_of(key: str, k: int = 5, seed=42):
    """Fold number: the first eight hex digits of the hashed key, modulo k."""
    return (F.conv(F.substring(hash_order(key, seed), 1, 8), 16, 10).cast("long") % F.lit(k)).cast("int")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed=42, fold_col: str = "fold") -> DataFrame:
    return df.withColumn(fold_col, fold_of(key, k, seed))
