"""Parquet tables that grow by merging: only the partitions that new rows fall into are rewritten.

The rule that combines stored and new rows must not mind seeing rows again (a
maximum, the latest row, distinct rows), so that a batch that is merged twice, as
after a restart, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clinrisk.session import checkpointed, path_exists

BUCKET = "bucket"


def merge_partitions(updates: DataFrame, path: str, partition: str, value: Column, rule: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into the table at ``path``, partitioned by ``value`` under the name ``partition``.

    ``rule`` gets the stored rows of the touched partitions together with the new
    ones.  Its result replaces these partitions.  A merge has one writer at a time,
    and readers should wait for its end.  Spark swaps the folders in when all
    tasks are done; if its driver is lost in that moment, build the table anew from
    its source.
    """
    spark = updates.sparkSession
    merged = updates
    stored = path_exists(spark, path)
    if stored:
        touched = [row[0] for row in updates.select(value).distinct().collect()]  # one per partition at most
        at = F.col(partition)
        old = read_rows(spark, path, updates.schema, partition, updates.select(value.alias(partition)).schema[0].dataType)
        wanted = at.isin([t for t in touched if t is not None])
        merged = old.where(wanted | at.isNull() if None in touched else wanted).select(updates.columns).unionByName(updates)
    # Large partitions are split over tasks and small ones share a task.
    merged = rule(merged).withColumn(partition, value).hint("rebalance", F.col(partition))
    if stored:  # the files that the rows come from are about to be replaced
        merged = checkpointed(merged)
    replaced = "dynamic" if stored else "static"  # a new table needs no swap of single folders
    merged.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(partition).parquet(path)


def read_rows(spark: SparkSession, path: str, schema: StructType | str, partition: str = BUCKET, kind: DataType | str = "integer") -> DataFrame:
    """The table's rows: the columns of ``schema``, then the partition."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(StructType(list(columns)).add(partition, kind)).parquet(path)


def merge_by_key(updates: DataFrame, path: str, keys: Sequence[str], rule: Callable[[DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``updates`` into a table with one row per key, which ``rule`` picks.

    Rows lie in buckets by the hash of their key.  Aim for buckets of about a
    gigabyte, since a small batch rewrites whole ones, and keep their number.
    """
    merge_partitions(updates, path, BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"), rule)
