"""Prepared feature tables: one row per record with its ordered feature array.

The feature names travel as metadata of the ``features`` column, which
Parquet keeps in the file schema, so both tables carry their order with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = "features"
NAMES_KEY = "feature_names"


def with_feature_names(df: DataFrame, names: list[str], column: str = FEATURES) -> DataFrame:
    return df.withColumn(column, F.col(column).alias(column, metadata={NAMES_KEY: list(names)}))


def feature_names(df: DataFrame, column: str = FEATURES) -> list[str]:
    return list(df.schema[column].metadata.get(NAMES_KEY, []))


def write_feature_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def to_long(df: DataFrame, key: str = "_id", split: str = "split", label: str = "label") -> DataFrame:
    """One row per record and feature: key, split, feature name, value, label."""
    names = feature_names(df)
    name_arr = F.array(*[F.lit(n) for n in names])
    zipped = F.arrays_zip(name_arr.alias("feature"), F.col(FEATURES).alias("value"))
    return df.select(key, split, label, F.explode(zipped).alias("e")).select(
        key, split, F.col("e.feature").alias("feature"), F.col("e.value").alias("value"), label
    )
