"""Validation against the declared table schema: counts, required names, types
and missing or unparseable values.  Count and name checks read only schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType

from clinrisk.functions import CSV_NULL_TOKENS, parse_finite_number
from clinrisk.spec import DOUBLE, INTEGER, TEXT, TableSpec


class ValidationError(RuntimeError):
    """The data failed validation; later stages must not run."""


def column_count(df: DataFrame, expected: int) -> tuple[int, int, bool]:
    n = len(df.columns)
    return n, expected, n == expected


def required_columns(df: DataFrame, spec: TableSpec) -> list[tuple[str, str, bool]]:
    """(name, role, present) for every numeric and categorical feature; exact, case-sensitive."""
    have = set(df.columns)
    return [(c, "numeric", c in have) for c in spec.numeric] + [(c, "categorical", c in have) for c in spec.categorical]


def split_report(splits: dict[str, DataFrame], spec: TableSpec) -> tuple[bool, str]:
    """Column-count and required-name checks for each split; (status, message).

    The message has one clause per failed check, naming the split and the
    missing columns, joined by ``'; '``; it is empty when every check passes.
    """
    clauses = []
    for name, df in splits.items():
        n, expected, ok = column_count(df, spec.column_count)
        if not ok:
            clauses.append(f"{name}: expected {expected} columns, found {n}")
    for name, df in splits.items():
        missing = [f"{c} ({role})" for c, role, present in required_columns(df, spec) if not present]
        if missing:
            clauses.append(f"{name}: missing columns " + ", ".join(missing))
    return (not clauses), "; ".join(clauses)


_KIND_TYPES = {TEXT: (StringType,), INTEGER: (IntegralType,), DOUBLE: (DoubleType, FloatType)}


def types_and_nulls(df: DataFrame, spec: TableSpec, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """One row per declared column: expected kind, stored type, whether the
    stored type is of that kind, missing values (null, NaN or a null token)
    and, where a number is expected, present values that do not read as a
    finite number.  One aggregate for all columns."""
    fields = {f.name: f for f in df.schema.fields}
    aggs, meta = [], []
    for name, kind in spec.columns:
        f = fields.get(name)
        if f is None:
            meta.append((name, kind, None, False))
            aggs += [F.lit(None).cast("long").alias(f"{name}__m"), F.lit(None).cast("long").alias(f"{name}__u")]
            continue
        c = F.col(name)
        t = f.dataType
        if isinstance(t, StringType):
            missing = c.isNull() | c.isin(list(null_tokens))
        elif isinstance(t, (DoubleType, FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        if kind in (INTEGER, DOUBLE) and not isinstance(t, NumericType):
            bad = ~missing & parse_finite_number(c).isNull()
        elif kind in (INTEGER, DOUBLE) and isinstance(t, (DoubleType, FloatType)):
            bad = ~missing & (F.abs(c) == float("inf"))
        else:
            bad = F.lit(False)
        aggs += [F.count_if(missing).alias(f"{name}__m"), F.count_if(bad).alias(f"{name}__u")]
        meta.append((name, kind, t.simpleString(), isinstance(t, _KIND_TYPES[kind])))
    counts = df.agg(*aggs)
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("expected_kind"),
                 F.lit(st).cast("string").alias("stored_type"), F.lit(ok).alias("type_ok"),
                 F.col(f"{n}__m").alias("missing"), F.col(f"{n}__u").alias("unparseable"))
        for n, k, st, ok in meta
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
