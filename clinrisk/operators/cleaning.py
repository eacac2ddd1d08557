"""Cleaning: drop columns, null markers, imputation, label cleaning, outlier fences.

Fitted values (medians, modes, fences) are computed with one aggregate per
pass; only those few numbers reach the driver, where they become literals of
the next projection or filter so that Catalyst folds and pushes them down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from clinrisk.functions import STORE_NULL_MARKER, nan_to_null, null_if_in, parse_finite_number, truncate_to_int
from clinrisk.operators.quantiles import quantile_values

# Accuracy of approximate quantiles: rank error at most 1/accuracy of the rows.
APPROX_ACCURACY = 10000


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop each named column that exists; absent names are skipped."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def null_sentinels(df: DataFrame, marker: str = STORE_NULL_MARKER) -> DataFrame:
    """Null every text cell exactly equal to ``marker`` and every NaN double."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = null_if_in(c, [marker])
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the numeric or the text columns of ``df``."""
    want = NumericType if kind == "numeric" else StringType
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, want)])


def column_kinds(df: DataFrame) -> list[tuple[str, int, str, str]]:
    """(name, position from 1, stored type, kind) for every column, from the schema only."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, StringType):
            kind = "string"
        else:
            kind = "other"
        out.append((f.name, i, f.dataType.simpleString(), kind))
    return out


# ---------------------------------------------------------------- imputation

def median_values(df: DataFrame, columns, approx: bool = False) -> dict[str, float | None]:
    """Median of the non-null values of each column.

    Exact medians interpolate between the two middle values; the approximate
    form returns a value of the column whose rank is within 1/APPROX_ACCURACY.
    """
    columns = list(columns)
    if not columns:
        return {}
    values = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    if approx:
        return df.agg(*[F.percentile_approx(x, 0.5, APPROX_ACCURACY).alias(c) for c, x in values.items()]).first().asDict()
    found, _ = quantile_values(df, values, [0.5])
    return {c: q[0] if q else None for c, q in found.items()}


def mode_values(df: DataFrame, columns, unknown: str = "Unknown") -> dict[str, str]:
    """Most frequent non-null value of each column; ties go to the smallest
    value by code point; a column with no values gets ``unknown``."""
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in columns]).first()
    return {c: (row[c] if row[c] is not None else unknown) for c in columns}


def fill_statistics(df: DataFrame, numeric, categorical, unknown: str = "Unknown",
                    approx: bool = False) -> tuple[dict, dict]:
    """Medians of ``numeric`` and modes of ``categorical``."""
    return median_values(df, numeric, approx), mode_values(df, categorical, unknown)


def fill_values(df: DataFrame, fills: dict, as_double=()) -> DataFrame:
    """Replace nulls by the given fill values; other values stay."""
    as_double = set(as_double)
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in as_double:
            c = nan_to_null(c.cast("double"))
        if name in fills and fills[name] is not None:
            c = F.coalesce(c, F.lit(fills[name]))
        cols.append(c.alias(name))
    return df.select(*cols)


def impute_median(df: DataFrame, columns, approx: bool = False) -> DataFrame:
    """Fill each numeric column, taken as double, with its median."""
    return fill_values(df, median_values(df, columns, approx), as_double=columns)


def impute_mode(df: DataFrame, columns, unknown: str = "Unknown") -> DataFrame:
    """Fill each categorical column with its most frequent value."""
    return fill_values(df, mode_values(df, columns, unknown))


# ---------------------------------------------------------------- label

def clean_label(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose label, trimmed, reads as a finite number; truncate it to int."""
    v = parse_finite_number(F.col(label))
    return df.where(v.isNotNull()).withColumn(label, truncate_to_int(v))


# ---------------------------------------------------------------- fences

@dataclass(frozen=True)
class FenceStep:
    step: int
    column: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    rows_before: int
    rows_after: int


class EmptyColumnError(ValueError):
    """A fenced column has no values left when its turn comes."""


def _quartiles(df: DataFrame, column: str, approx: bool):
    x = nan_to_null(F.col(column).cast("double"))
    if not approx:
        found, rows = quantile_values(df, {column: x}, [0.25, 0.75])
        return *(found[column] or [None, None]), rows
    row = df.agg(F.percentile_approx(x, [0.25, 0.75], APPROX_ACCURACY).alias("q"), F.count(F.lit(1)).alias("n")).first()
    q1, q3 = (row["q"] or [None, None])
    return q1, q3, row["n"]


def sequential_fences(
    df: DataFrame,
    columns,
    keep_nulls: bool = False,
    approx: bool = False,
    factor: float = 1.5,
) -> tuple[DataFrame, list[FenceStep]]:
    """Interquartile fences applied column by column, in the given order.

    Each column's quartiles come from the rows the earlier fences kept, so the
    result differs from computing every fence at once.  With ``keep_nulls``
    False a null value removes its row and a column without values raises
    :class:`EmptyColumnError`; with ``keep_nulls`` True nulls survive and a
    column without values keeps every row.

    One aggregate per column, each over the input with the earlier fences as
    literal filters; ``df`` should be a materialised (checkpointed or written)
    table so each pass is a scan.
    """
    steps: list[FenceStep] = []
    current = df
    for i, column in enumerate(columns, start=1):
        q1, q3, before = _quartiles(current, column, approx)
        x = nan_to_null(F.col(column).cast("double"))
        if q1 is None:
            if not keep_nulls:
                raise EmptyColumnError(f"column {column!r} has no values to fence")
            steps.append(FenceStep(i, column, None, None, None, None, before, before))
            continue
        iqr = q3 - q1
        lower, upper = q1 - factor * iqr, q3 + factor * iqr
        # A plain range on the stored column reaches the Parquet reader; NaN
        # compares above every number, so it falls outside like a null.
        raw = F.col(column) if isinstance(current.schema[column].dataType, (DoubleType, FloatType)) else x
        inside = raw.between(F.lit(lower), F.lit(upper))
        if keep_nulls:
            current = current.where(x.isNull() | inside)
        else:
            current = current.where(inside)
        steps.append(FenceStep(i, column, q1, q3, lower, upper, before, -1))
    # rows_after of a step is rows_before of the next; the last needs one count.
    final = current.count()
    fixed = []
    for j, s in enumerate(steps):
        after = steps[j + 1].rows_before if j + 1 < len(steps) else final
        fixed.append(FenceStep(s.step, s.column, s.q1, s.q3, s.lower, s.upper, s.rows_before, after))
    return current, fixed
