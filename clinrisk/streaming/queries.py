"""Streaming queries over a tables folder: each reads its table as a stream
to the end, in a fresh run folder, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinrisk.modeling.bundle import Bundle
from clinrisk.operators.quantiles import grouped_quantiles
from clinrisk.plans import training as stages
from clinrisk.plans.clinical import LAB_KEYS, LAB_ORDER
from clinrisk.session import new_run_dir, read_table, table_path
from clinrisk.sources.clinical import DECLARED_SCHEMAS, read_declared
from clinrisk.sources.keyed_table import read_rows
from clinrisk.spec import HEART, HEART_TABLE, MEASUREMENT_ITEMS, SCORING_TABLE
from clinrisk.streaming import jobs

# The four vital signs kept per patient, with their chart items.
VITALS = {name: ids for name, src, ids in MEASUREMENT_ITEMS if src == "chartevents"}


def stream_chartevents_ingest(spark: SparkSession, tables_dir: str):
    root = new_run_dir(spark, "stream_chartevents_ingest")
    schema = DECLARED_SCHEMAS["chartevents"]
    jobs.dedup_ingest(spark, table_path(tables_dir, "chartevents"), schema, f"{root}/chart", f"{root}/checkpoint")
    return jobs.read_ingested(spark, f"{root}/chart", schema)


def stream_lab_upsert(spark: SparkSession, tables_dir: str):
    root = new_run_dir(spark, "stream_lab_upsert")
    schema = DECLARED_SCHEMAS["labevents"]
    jobs.latest_upsert(spark, table_path(tables_dir, "labevents"), schema, f"{root}/current",
                       f"{root}/checkpoint", LAB_KEYS, LAB_ORDER)
    return read_rows(spark, f"{root}/current", schema).select(*schema.names)


def stream_patient_max(spark: SparkSession, tables_dir: str):
    root = new_run_dir(spark, "stream_patient_max")
    schema = DECLARED_SCHEMAS["chartevents"]
    jobs.max_upsert(spark, table_path(tables_dir, "chartevents"), schema, f"{root}/maxima",
                    f"{root}/checkpoint", "subject_id", VITALS)
    return read_rows(spark, f"{root}/maxima", "subject_id long, " + ", ".join(f"{v} double" for v in VITALS)).drop("bucket")


def _trained_bundle(spark: SparkSession, tables_dir: str, root: str) -> Bundle:
    """Run the training job and load the bundle that it saved."""
    layout = stages.TrainingLayout(f"{root}/training")
    stages.training_run(spark, read_table(spark, tables_dir, HEART_TABLE), layout)
    return Bundle.load(spark, HEART, layout.bundle)


def stream_scoring(spark: SparkSession, tables_dir: str):
    """Train and save the bundle, then score the request stream with it."""
    root = new_run_dir(spark, "stream_scoring")
    bundle = _trained_bundle(spark, tables_dir, root)
    schema = read_table(spark, tables_dir, SCORING_TABLE).schema
    answers = StructType([schema["request_id"], schema["received_at"]]).add("prediction", "integer").add("risk_score", "double")
    jobs.scoring_upsert(spark, table_path(tables_dir, SCORING_TABLE), schema, bundle, f"{root}/answers",
                        f"{root}/checkpoint")
    return read_rows(spark, f"{root}/answers", answers).drop("bucket")


def stream_scoring_latency(spark: SparkSession, tables_dir: str):
    """Seconds from a request's arrival to its first written answer, per micro-batch."""
    root = new_run_dir(spark, "stream_scoring_latency")
    schema = read_table(spark, tables_dir, "scoring_log").schema
    jobs.first_answers(spark, table_path(tables_dir, "scoring_log"), schema, f"{root}/answers", f"{root}/checkpoint")
    return latency_per_batch(read_rows(spark, f"{root}/answers", schema))


def latency_per_batch(answers):
    """Count and latencies, in seconds, of the answers of every ``batch_id``."""
    wait = "(written_at - received_at)"
    seconds = F.expr(f"extract(DAY FROM {wait}) * 86400 + extract(HOUR FROM {wait}) * 3600 "
                     f"+ extract(MINUTE FROM {wait}) * 60 + extract(SECOND FROM {wait})").cast("double")
    waits = answers.select("batch_id", "written_at", seconds.alias("x"))
    totals = waits.groupBy("batch_id").agg(F.count("x").alias("answers"), F.max("written_at").alias("last_written_at"),
                                           F.max("x").alias("max_seconds"))
    return totals.join(grouped_quantiles(waits, ["batch_id"], [0.5, 0.95]), "batch_id").select(
        "batch_id", "answers", "last_written_at", F.col("q")[0].alias("median_seconds"),
        F.col("q")[1].alias("p95_seconds"), "max_seconds")


def stream_early_warning(spark: SparkSession, tables_dir: str):
    """Train and save the bundle, then keep every patient's risk current as rows arrive."""
    root = new_run_dir(spark, "stream_early_warning")
    bundle = _trained_bundle(spark, tables_dir, root)
    sources = {name: (table_path(tables_dir, name), DECLARED_SCHEMAS[name]) for name in ("labevents", "chartevents")}
    jobs.early_warning(spark, sources, read_declared(spark, tables_dir, "patients"),
                       read_declared(spark, tables_dir, "admissions"), bundle, root)
    return read_rows(spark, f"{root}/risks", jobs.RISKS).select(
        "subject_id", "measurements", "prediction", "risk_score")
