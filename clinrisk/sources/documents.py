"""Document collections: read a whole collection as a table, append new documents.

A collection is stored as files (Parquet by default, JSON Lines for exports of a
document store).  Exported JSON ids of the form ``{"$oid": "..."}`` are
flattened to text.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinrisk.functions import STORE_NULL_MARKER
from clinrisk.operators.cleaning import drop_columns, null_sentinels

# Wrappers that an export puts around numbers that plain JSON cannot hold.
NUMBER_TAGS = ("$numberDouble", "$numberInt", "$numberLong")


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every document of a collection with no filter or projection."""
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    if "_id" in df.columns:
        t = df.schema["_id"].dataType
        if isinstance(t, StructType) and "$oid" in t.names:
            df = df.withColumn("_id", F.col("_id").getField("$oid"))
    return df


def read_json_export(spark: SparkSession, path: str, types: dict[str, str], key: str = "_id") -> DataFrame:
    """Read a document store's JSON Lines export, binding fields by name.

    ``types`` names every field with its Spark type; a field that no document has
    is a column of nulls.  The key's ``{"$oid": ...}`` becomes plain text, and a
    number may be wrapped, as in ``{"$numberDouble": "NaN"}``.  A line that is not
    JSON raises.
    """
    # Read as text, a wrapped value arrives as its own JSON.
    as_text = StructType([StructField(name, StringType()) for name in types])
    docs = spark.read.schema(as_text).option("mode", "FAILFAST").json(path)

    def value(name: str, kind: str):
        text = F.col(name)
        if name == key:
            return F.coalesce(F.get_json_object(text, "$['$oid']"), text)
        if kind == "string":
            return text
        wrapped = F.coalesce(*(F.get_json_object(text, f"$['{tag}']") for tag in NUMBER_TAGS))
        return F.coalesce(text.try_cast(kind), wrapped.try_cast(kind))

    return docs.select(*[value(name, kind).alias(name) for name, kind in types.items()])


def scan_documents(df: DataFrame, stray=("id",), marker: str = STORE_NULL_MARKER) -> DataFrame:
    """The collection as the training job sees it: the stray row-number field
    is dropped, the store's missing marker and NaN become null."""
    return null_sentinels(drop_columns(df, stray), marker)


def _fresh_prefix(spark: SparkSession, collection_path: str, fmt: str, key: str) -> str:
    """An 8-hex-digit load prefix that no document of the collection starts with."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(collection_path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    existing = read_collection(spark, collection_path, fmt).select(key) if files.exists(folder) else None
    while True:
        prefix = secrets.token_hex(4)
        if existing is None or existing.where(F.col(key).startswith(prefix)).limit(1).count() == 0:
            return prefix


def append_documents(
    spark: SparkSession,
    rows: DataFrame,
    collection_path: str,
    fmt: str = "parquet",
    key: str = "_id",
) -> DataFrame:
    """Append every row as a new document with a fresh 24-hex-digit id.

    The id is an 8-digit load prefix, checked to be new to the collection,
    followed by the 16-digit hex of a per-load unique row number; nothing is
    matched or merged, so loading the same rows twice appends them twice.
    Returns the appended documents as read back from the collection.
    """
    prefix = _fresh_prefix(spark, collection_path, fmt, key)
    new_id = F.concat(F.lit(prefix), F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0"))
    docs = rows.select(new_id.alias(key), *[F.col(c) for c in rows.columns if c != key])
    docs.write.mode("append").format(fmt).save(collection_path)
    return read_collection(spark, collection_path, fmt).where(F.col(key).startswith(prefix))
