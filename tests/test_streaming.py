"""Streaming jobs survive stops: input arrives as several files, the job is
started, stopped and started again, and late repeats still count once."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinrisk.operators.merging import latest_per_key
from clinrisk.session import read_table
from clinrisk.sources.clinical import DECLARED_SCHEMAS
from clinrisk.sources.keyed_table import read_rows
from clinrisk.streaming import jobs
from clinrisk.streaming.queries import VITALS


def _drop_files(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (one arrival)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _forget_end_of_batch(checkpoint, batch):
    """As after a crash between writing a batch's rows and recording its end."""
    os.remove(f"{checkpoint}/commits/{batch}")
    os.remove(f"{checkpoint}/commits/.{batch}.crc")


def test_dedup_ingest_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    schema = DECLARED_SCHEMAS["chartevents"]
    chart = read_table(spark, sf0001, "chartevents").select(*schema.names)
    first, second = chart.randomSplit([0.5, 0.5], seed=1)
    inbox = f"{scratch}/inbox"
    _drop_files(first, inbox, 2)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    # A later arrival repeats rows of the first one and brings the rest.
    _drop_files(second.unionByName(first.limit(50)), inbox, 2)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    out = jobs.read_ingested(spark, f"{scratch}/out", schema)
    assert out.count() == chart.distinct().count()
    assert out.exceptAll(chart.distinct()).count() == 0 and chart.distinct().exceptAll(out).count() == 0
    assert "chart_date=" in " ".join(spark.read.parquet(f"{scratch}/out").inputFiles())


def test_lab_upsert_equals_batch_latest(spark, sf0001, scratch):
    schema = DECLARED_SCHEMAS["labevents"]
    labs = read_table(spark, sf0001, "labevents").select(*schema.names)
    newer, older = labs.randomSplit([0.3, 0.7], seed=2)
    inbox = f"{scratch}/inbox"
    # Later results arrive first; order must not matter.
    _drop_files(newer, inbox, 1)
    keys, order = ["specimen_id", "itemid"], ["storetime", "labevent_id"]
    jobs.latest_upsert(spark, inbox, schema, f"{scratch}/t", f"{scratch}/ckpt", keys, order)
    _drop_files(older, inbox, 2)
    jobs.latest_upsert(spark, inbox, schema, f"{scratch}/t", f"{scratch}/ckpt", keys, order)
    out = read_rows(spark, f"{scratch}/t", schema).drop("bucket")
    want = latest_per_key(labs, keys, order)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_patient_max_stream_equals_batch(spark, sf0001, scratch):
    schema = DECLARED_SCHEMAS["chartevents"]
    chart = read_table(spark, sf0001, "chartevents").select(*schema.names)
    inbox = f"{scratch}/inbox"
    _drop_files(chart, inbox, 3)
    jobs.max_upsert(spark, inbox, schema, f"{scratch}/t", f"{scratch}/ckpt", "subject_id", VITALS, files_per_batch=1)
    out = read_rows(spark, f"{scratch}/t", "subject_id long, " + ", ".join(f"{v} double" for v in VITALS)).drop("bucket")
    v = F.when(~F.isnan("valuenum"), F.col("valuenum"))
    want = chart.where(F.col("itemid").isin(8301, 8305, 8309, 8313)).groupBy(
        "subject_id").agg(*[F.max(F.when(F.col("itemid") == ids[0], v)).alias(n) for n, ids in VITALS.items()])
    assert out.exceptAll(want.select(out.columns)).count() == 0 and want.count() == out.count()


def test_dedup_ingest_replayed_batch_changes_nothing(spark, sf0001, scratch):
    schema = DECLARED_SCHEMAS["chartevents"]
    chart = read_table(spark, sf0001, "chartevents").select(*schema.names)
    inbox = f"{scratch}/inbox"
    _drop_files(chart, inbox, 1)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    _forget_end_of_batch(f"{scratch}/ckpt", 0)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    out = jobs.read_ingested(spark, f"{scratch}/out", schema)
    assert out.count() == chart.distinct().count()
    assert out.exceptAll(chart.distinct()).count() == 0


def test_dedup_ingest_survives_an_empty_first_file(spark, sf0001, scratch):
    schema = DECLARED_SCHEMAS["chartevents"]
    chart = read_table(spark, sf0001, "chartevents").select(*schema.names).limit(200)
    inbox = f"{scratch}/inbox"
    _drop_files(chart.limit(0), inbox, 1)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    _drop_files(chart, inbox, 1)
    jobs.dedup_ingest(spark, inbox, schema, f"{scratch}/out", f"{scratch}/ckpt")
    assert jobs.read_ingested(spark, f"{scratch}/out", schema).count() == chart.distinct().count()


class _CreatinineRule:
    """Stands in for a fitted bundle: positive above 1.0."""

    def score_raw(self, rows, keep):
        return rows.select(*keep, F.coalesce(F.col("creatinine_max"), F.lit(0.0)).alias("risk_score")).withColumn(
            "prediction", (F.col("risk_score") > 1.0).cast("int"))


def test_early_warning_alerts_once_when_a_patient_turns_positive(spark, scratch):
    # Made-up patients and laboratory results (item 7101 is creatinine, 8301 the heart rate).
    patients = spark.createDataFrame([(i, "F", 60, "2011 - 2013") for i in (1, 2, 3)],
                                     "subject_id bigint, gender string, anchor_age int, anchor_year_group string")
    admissions = spark.createDataFrame([], DECLARED_SCHEMAS["admissions"])
    schema = StructType.fromDDL("subject_id bigint, itemid bigint, valuenum double")
    sources = {name: (f"{scratch}/{name}", schema) for name in ("labevents", "chartevents")}

    def arrive(labs, charts):
        for name, rows in (("labevents", labs), ("chartevents", charts)):
            _drop_files(spark.createDataFrame(rows, schema), f"{scratch}/{name}", 1)
        jobs.early_warning(spark, sources, patients, admissions, _CreatinineRule(), f"{scratch}/warn")
        risks = read_rows(spark, f"{scratch}/warn/risks", jobs.RISKS)
        alerts = spark.read.schema("subject_id bigint, batch bigint").parquet(f"{scratch}/warn/alerts")
        return ({r.subject_id: (r.measurements, r.prediction) for r in risks.collect()},
                sorted((r.batch, r.subject_id) for r in alerts.collect()))

    assert arrive([(1, 7101, 0.8), (2, 7101, 3.0), (9, 7101, 3.0)], [(1, 8301, 70.0), (3, 8301, float("nan"))]) == (
        {1: (2, 0), 2: (1, 1)}, [(0, 2)])
    # Patient 1 turns positive; patient 2 was so already; a late smaller value changes nothing.
    second = {1: (2, 1), 2: (1, 1), 3: (1, 0)}, [(0, 2), (1, 1)]
    assert arrive([(1, 7101, 2.0), (2, 7101, 0.1)], [(3, 8301, 90.0)]) == second
    # The same batch again gives the same alerts.
    _forget_end_of_batch(f"{scratch}/warn/checkpoint", 1)
    assert arrive([], []) == second
