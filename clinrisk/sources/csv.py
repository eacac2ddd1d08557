"""Header CSV exports that read back losslessly.

Writing: a header row, doubled-quote escaping, nulls and NaN as empty fields,
empty text as ``""``, white space kept.  Reading binds columns by header name
(never by position), reads every field as text, and casts by name afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clinrisk.functions import CSV_NULL_TOKENS, nan_to_null, null_if_in

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "nullValue": "",
    "emptyValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# The reader turns a quoted empty field into this marker, and an unquoted one
# into null; the marker is then turned back into the empty string.
_EMPTY_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, partition_by=()) -> None:
    """Write ``df`` as header CSV without an index column, replacing ``path``,
    in one folder per value of the ``partition_by`` columns if there are any."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header; only unquoted empty fields
    are null, and a quoted empty field is the empty string."""
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns
    ])


def cast_by_name(df: DataFrame, types: dict[str, str], null_tokens=None) -> DataFrame:
    """Null the given tokens in every text field, then cast named columns.

    Columns absent from ``types`` stay text.  A value that does not parse as
    its type becomes null; NaN becomes null.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        if null_tokens:
            c = null_if_in(c, null_tokens)
        t = types.get(name)
        if t in ("double", "float"):
            c = nan_to_null(c.try_cast("double"))
        elif t is not None and t != "string":
            c = F.trim(c).try_cast(t)
        out.append(c.alias(name))
    return df.select(*out)


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, str], null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read header CSV with the common CSV null tokens as nulls and typed columns."""
    return cast_by_name(read_csv_text(spark, path), types, null_tokens)


def schema_types(df: DataFrame) -> dict[str, str]:
    """Column name to simple type name, to read a CSV export back as it was written."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}
