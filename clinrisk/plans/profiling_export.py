"""The profiling job's cleaned export: fence outliers column by column,
keeping nulls, and write the cleaned table as header CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from clinrisk.operators.cleaning import sequential_fences
from clinrisk.sources.csv import read_csv_typed, write_csv


def eda_clean_export(spark: SparkSession, csv_path: str, out_dir: str, types: dict[str, str],
                     identifiers=("id", "_id")) -> tuple[DataFrame, DataFrame]:
    """Read a header CSV export (CSV null tokens as null, typed by name),
    fence every numeric column in table order except the identifiers,
    keeping rows with a null value, and write the survivors as header CSV.

    Returns (cleaned rows as read back, per-step removal report).  The report
    gives rows removed at each step and the percent of the previous step's rows.
    """
    rows = read_csv_typed(spark, csv_path, types)
    rows.write.mode("overwrite").parquet(f"{out_dir}/read")
    rows = spark.read.parquet(f"{out_dir}/read")
    numeric = [f.name for f in rows.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in identifiers]
    kept, steps = sequential_fences(rows, numeric, keep_nulls=True)
    write_csv(kept, f"{out_dir}/cleaned")
    report = spark.createDataFrame(
        [(s.step, s.column, s.lower, s.upper, s.rows_before, s.rows_before - s.rows_after,
          round(100.0 * (s.rows_before - s.rows_after) / s.rows_before, 2) if s.rows_before else 0.0)
         for s in steps],
        "step int, column_name string, lower double, upper double, rows_before bigint, removed bigint, "
        "pct_removed double",
    )
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    cleaned = read_csv_typed(spark, f"{out_dir}/cleaned", types)
    return cleaned.select(*rows.columns), report
