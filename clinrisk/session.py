"""Session helpers: where a job may write its intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The setting ``spark.checkpoint.dir`` is read from the session; a checkpoint
    directory set through ``SparkContext.setCheckpointDir`` also counts.  Only a
    local-mode session without either gets a private folder of its own, since a
    machine-local folder is not visible to the executors of a real cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clinrisk-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Compute ``df`` once and keep its rows in the shared folder."""
    shared_root(df.sparkSession)  # makes sure that a checkpoint folder is set
    return df.checkpoint()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, local or remote, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts.

    The file source lists a directory; a single file is wrapped in a one-item
    glob so that it is listed as itself.
    """
    path = path.rstrip("/")
    files, place = _file_system(spark, path)
    if files.exists(place) and files.getFileStatus(place).isFile():
        head, _, tail = path.rpartition("/")
        return f"{head}/{{{tail}}}" if head else f"{{{tail}}}"
    return path
