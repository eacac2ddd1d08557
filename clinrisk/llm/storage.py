"""Intermediate tables that outlive lost executors, and picking rows by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.session import new_run_dir, shared_root

#: Ids that may be broadcast (16 MB); beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000
#: Bytes that a task gathers before it writes them to a step's file.
ROW_GROUP = 16 << 20


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    shared_root(df.sparkSession)  # makes sure that a checkpoint folder is set
    return df.checkpoint()


class Steps:
    """Tables that a job's later steps read, as files in the shared folder.

    They are smaller there than as checkpoints, and can go once nothing reads them.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once."""
        folder = new_run_dir(self._spark, "step")
        df.write.option("parquet.block.size", ROW_GROUP).parquet(folder)
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._folders[id(table)] = table, folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`keep` of this object returned."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(id(table))[1])
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def with_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The rows whose id is in ``ids``; texts stay where they are if the ids are few."""
    return rows.join(_sent(ids), on, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The rows whose id is not in ``ids``."""
    return rows.join(_sent(ids), on, "left_anti")


def _sent(ids: DataFrame) -> DataFrame:
    ids = kept(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
