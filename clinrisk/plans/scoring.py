"""Checks on incoming scoring requests: before they are scored, and month by
month against the training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions import CSV_NULL_TOKENS, null_if_in
from clinrisk.operators import drift
from clinrisk.session import new_run_dir, read_table
from clinrisk.spec import CATEGORICAL, HEART_TABLE, MEASUREMENTS, NUMERIC, SCORING_TABLE

# Copies of one row that are written out together.
COPIES = 100_000


def request_status(requests: DataFrame, reference: DataFrame, measurements=MEASUREMENTS,
                   categorical=CATEGORICAL) -> DataFrame:
    """Every request row with ``status``: duplicate (all but one copy of an
    identical row), no_measurements, unseen_level (a category level never seen
    in ``reference``, CSV null tokens as null in both), else ok.

    Identical rows are counted first, combined before the shuffle, and checked
    once; then each is written out as often as it came.
    """
    rows = requests.groupBy(*requests.columns).agg(F.count(F.lit(1)).alias("__copies"))
    unseen = F.lit(False)
    for i, c in enumerate(categorical):
        level, known = null_if_in(c, CSV_NULL_TOKENS), f"__known{i}"
        levels = reference.select(level.alias(known)).where(F.col(known).isNotNull()).distinct()
        rows = rows.withColumn(f"__level{i}", level).join(levels, F.col(f"__level{i}") == F.col(known), "left")
        unseen = unseen | (F.col(f"__level{i}").isNotNull() & F.col(known).isNull())
    no_values = F.lit(True)
    for c in measurements:
        no_values = no_values & (F.col(c).isNull() | F.isnan(c))
    status = F.when(no_values, "no_measurements").when(unseen, "unseen_level").otherwise("ok")
    checked = rows.select(*requests.columns, "__copies", status.alias("status"))
    # In blocks, so that no array grows with the number of copies.
    blocks = checked.where("__copies > 1").withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 2) / COPIES))))
    in_block = F.least(F.lit(COPIES), F.col("__copies") - 1 - F.col("__block") * COPIES)
    repeats = blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1), in_block))).withColumn("status", F.lit("duplicate"))
    return checked.drop("__copies").unionByName(repeats.select(*requests.columns, "status"))


def scoring_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every scoring request; rows that are not ok are written to
    the quarantine table (the ok ones beside them), in one pass."""
    requests = read_table(spark, tables_dir, SCORING_TABLE)
    status = request_status(requests, read_table(spark, tables_dir, HEART_TABLE))
    root = f"{new_run_dir(spark, 'scoring_input_validation')}/requests"
    status.write.mode("overwrite").partitionBy("status").parquet(root)
    return spark.read.schema(status.schema).parquet(root).select("request_id", "received_at", "status")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every month's scoring requests from the training records, per feature."""
    return drift.feature_drift(read_table(spark, tables_dir, SCORING_TABLE), read_table(spark, tables_dir, HEART_TABLE),
                               "received_at", NUMERIC, CATEGORICAL)
