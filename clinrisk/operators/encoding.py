"""Encoding and scaling: value codes, year extraction, one-hot indicators,
column alignment, min-max scaling, standardisation, skew correction and
feature assembly.

Learned values (levels, bounds, means) are small: one per column or per
level.  They are computed by one aggregate and applied as literals.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.functions import first_year, map_codes, nan_to_null, signed_log1p

def map_values(df: DataFrame, column: str, mapping: dict, default: int = -1) -> DataFrame:
    """Replace ``column`` by its code: exact matches of ``mapping``, else ``default``."""
    return df.withColumn(column, map_codes(column, mapping, default))


def extract_year(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the first four-digit year in ``source``, and drop ``source``."""
    return df.withColumn(target, first_year(source)).drop(source)


def observed_levels(df: DataFrame, columns) -> dict[str, list[str]]:
    """Distinct non-null values of each column, sorted by code point.

    An encoding has one indicator per level, so its levels are part of the
    fitted preprocessing and come to the driver.
    """
    columns = list(columns)
    if not columns:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ]))
    distinct = df.select(pairs.alias("p")).select("p.*").where(F.col("level").isNotNull()).distinct()
    out = {c: [] for c in columns}
    for row in distinct.toLocalIterator():
        out[row["column_name"]].append(row["level"])
    return {c: sorted(v) for c, v in out.items()}


def indicator_levels(levels: dict[str, list[str]]) -> dict[str, list[str]]:
    """Levels that get an indicator: all but the first of each column."""
    return {c: lv[1:] for c, lv in levels.items()}


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def level_array(levels: list[str]):
    """The levels as one literal, so that a plan does not grow with them."""
    return F.from_json(F.lit(json.dumps(levels)), "array<string>")


def indicators(column: str, levels: list[str]):
    """An array with 1.0 where the value equals the level byte for byte, else 0.0."""
    return F.transform(level_array(levels), lambda lv: F.coalesce((F.col(column) == lv).cast("double"), F.lit(0.0)))


def one_hot_long(df: DataFrame, key: str, kept: dict[str, list[str]]) -> DataFrame:
    """Long-form indicators: one row per record, column and kept level."""
    return align_indicators_long(df, key, kept, kept)


def align_indicators_long(df: DataFrame, key: str, target: dict[str, list[str]], own: dict[str, list[str]]) -> DataFrame:
    """Indicators of ``df`` reshaped to the ``target`` indicator set.

    ``own`` is the indicator set ``df`` was encoded with on its own.  A target
    indicator ``df``'s own encoding also has keeps its value; a missing one is
    added as 0; indicators outside the target are dropped.  An empty target
    gives no rows.
    """
    def entries(c: str):
        mine = level_array(sorted(set(own.get(c, [])) & set(target[c])))
        value = F.when(F.array_contains(mine, F.col(c)), F.col(c))
        return F.transform(level_array(target[c]), lambda lv: F.struct(
            F.lit(c).alias("column_name"), lv.alias("level"), F.coalesce((value == lv).cast("int"), F.lit(0)).alias("value")))

    none = F.array().cast("array<struct<column_name:string,level:string,value:int>>")
    return df.select(F.col(key), F.explode(F.concat(none, *map(entries, target))).alias("e")).select(
        key, "e.column_name", "e.level", "e.value"
    )


# ---------------------------------------------------------------- scaling

def range_bounds(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column over the given rows, NaN ignored."""
    aggs = []
    for c in columns:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns}


def minmax_expr(c: str, lo, hi):
    """(x - min) / (max - min); a constant column divides by 1.  No clipping."""
    x = F.col(c).cast("double")
    if lo is None:
        return F.lit(None).cast("double")
    span = (hi - lo) if hi != lo else 1.0
    return (x - F.lit(lo)) / F.lit(span)


def moment_bounds(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None, float | None]]:
    """(mean, population standard deviation, population skewness) per column."""
    aggs = []
    for c in columns:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s"), F.skewness(x).alias(f"{c}__k")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"], row[f"{c}__k"]) for c in columns}


def standard_expr(c: str, mean, sd):
    """(x - mean) / sd; a constant column divides by 1."""
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    return (x - F.lit(mean)) / F.lit(sd if sd else 1.0)


def skew_expr(c: str, skew, threshold: float = 1.0):
    """Signed log transform when |skewness| exceeds ``threshold``; returns (value, transformed)."""
    x = F.col(c).cast("double")
    chosen = skew is not None and abs(skew) > threshold
    return (signed_log1p(x) if chosen else x), chosen


def long_values(df: DataFrame, ids, values: dict, extra: dict | None = None) -> DataFrame:
    """One row per record and named value: ids, column_name, value (and extras)."""
    extra = extra or {}
    entries = []
    for name, expr in values.items():
        fields = [F.lit(name).alias("column_name"), expr.cast("double").alias("value")]
        fields += [F.lit(v[name]).alias(k) for k, v in extra.items()]
        entries.append(F.struct(*fields))
    out = ["e.column_name", "e.value"] + [f"e.{k}" for k in extra]
    return df.select(*[F.col(i) for i in ids], F.explode(F.array(*entries)).alias("e")).select(*ids, *out)
