"""Queries over the raw clinical extract: loading, checks, de-duplication,
merges of amended results, and curation of the balanced cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.modeling.propensity import propensity_scores
from clinrisk.operators import cohort
from clinrisk.operators.matching import nearest_matches
from clinrisk.operators.merging import latest_per_key, max_per_key
from clinrisk.operators.profiling import missing_by_group
from clinrisk.plans import training as stages
from clinrisk.session import new_run_dir
from clinrisk.sources.clinical import DECLARED_SCHEMAS, load_extract, read_declared
from clinrisk.sources.keyed_table import merge_by_key, read_rows
from clinrisk.spec import ADMISSION_ATTRIBUTES, CATEGORICAL, HEART, MEASUREMENTS, NUMERIC, SPLIT_SEED

# A lab result is replaced by one stored later; ties go to the larger id.
LAB_KEYS = ("specimen_id", "itemid")
LAB_ORDER = ("storetime", "labevent_id")


def _tables(spark, tables_dir, *names):
    return [read_declared(spark, tables_dir, n) for n in names]


def clinical_extract_load(spark, tables_dir):
    """Check each extract table against its declared schema and write it,
    overwriting; rows read and written per table."""
    return load_extract(spark, tables_dir, f"{new_run_dir(spark, 'clinical_extract_load')}/extract")


def chartevents_dedup(spark, tables_dir):
    (chart,) = _tables(spark, tables_dir, "chartevents")
    return cohort.chartevents_dedup(chart)


def chartevents_quarantine(spark, tables_dir):
    """Tag every chart row with its first failing check; write clean rows to
    the chart table and failing rows, with reason, to the quarantine table.

    Both tables come from one pass: the tagged rows are written once,
    partitioned by outcome.  Returns the quarantine table.
    """
    chart, items, admissions = _tables(spark, tables_dir, "chartevents", "d_items", "admissions")
    tagged = cohort.quarantine_reasons(chart, items, admissions)
    root = f"{new_run_dir(spark, 'chartevents_quarantine')}/chart"
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    written = spark.read.schema(tagged.withColumn("outcome", outcome).schema).parquet(root)  # there may be no file
    return written.where("outcome = 'quarantine'").select(*chart.columns, "reason")


def labevents_latest_upsert(spark, tables_dir):
    """Merge the lab results into the current-results table by specimen and
    item, keeping the latest stored result of each."""
    (labs,) = _tables(spark, tables_dir, "labevents")
    table = f"{new_run_dir(spark, 'labevents_latest_upsert')}/current_results"
    merge_by_key(labs, table, LAB_KEYS, lambda rows: latest_per_key(rows, LAB_KEYS, LAB_ORDER))
    return read_rows(spark, table, labs.schema).select(*DECLARED_SCHEMAS["labevents"].names)


def cohort_by_code_prefix(spark, tables_dir):
    (diagnoses,) = _tables(spark, tables_dir, "diagnoses_icd")
    return cohort.cohort_by_code_prefix(diagnoses)


def balanced_controls(spark, tables_dir):
    patients, diagnoses = _tables(spark, tables_dir, "patients", "diagnoses_icd")
    return cohort.balanced_controls(patients, cohort.cohort_by_code_prefix(diagnoses), SPLIT_SEED)


def cohort_matched_controls(spark, tables_dir):
    """Cases, and controls matched to them on gender and age band."""
    patients, diagnoses = _tables(spark, tables_dir, "patients", "diagnoses_icd")
    return cohort.matched_controls(patients, cohort.cohort_by_code_prefix(diagnoses), SPLIT_SEED)


#: Farthest scores that may be matched, in standard deviations of the score.
CALIPER = 0.2


def propensity_matched_controls(spark, tables_dir):
    """Match each case with the non-case patient whose demographics and admission
    details made them as likely a case; write the matched ones as a cohort."""
    patients, admissions, diagnoses = _tables(spark, tables_dir, "patients", "admissions", "diagnoses_icd")
    cases = cohort.cohort_by_code_prefix(diagnoses).select("subject_id", F.lit(1).alias("heart_flag"))
    people = cohort.patient_demographics(patients, admissions).join(cases, "subject_id", "left").fillna(0, ["heart_flag"])
    scored = propensity_scores(people, "anchor_age", ["gender", *ADMISSION_ATTRIBUTES], "heart_flag").select(
        "subject_id", "heart_flag", "score").checkpoint()
    limit = CALIPER * (scored.agg(F.stddev_pop("score")).first()[0] or 0.0)
    matches = nearest_matches(scored, limit, "subject_id", "heart_flag")
    out = scored.join(matches, "subject_id", "left").select("subject_id", "heart_flag", "score", "match_id").checkpoint()
    out.where("match_id is not null").write.parquet(f"{new_run_dir(spark, 'propensity_matched_controls')}/cohort")
    return out


def entity_max_features(spark, tables_dir):
    labs, chart = _tables(spark, tables_dir, "labevents", "chartevents")
    return cohort.entity_max_features(labs, chart)


def patient_demographics(spark, tables_dir):
    patients, admissions = _tables(spark, tables_dir, "patients", "admissions")
    return cohort.patient_demographics(patients, admissions)


def _cohort(spark, tables_dir) -> DataFrame:
    return cohort.cohort_build(*_tables(spark, tables_dir, "patients", "admissions", "diagnoses_icd",
                                        "labevents", "chartevents"), seed=SPLIT_SEED)


def cohort_build(spark, tables_dir):
    """The curated cohort, written as the training collection and returned as read back."""
    path = f"{new_run_dir(spark, 'cohort_build')}/collection"
    _cohort(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cohort_missing_by_label(spark, tables_dir):
    return missing_by_group(_cohort(spark, tables_dir), list(NUMERIC[:8]) + ["gender", "anchor_age"] +
                            [c for c in CATEGORICAL if c != "gender"], HEART.label)


def cohort_training_run(spark, tables_dir):
    """Curate the cohort, store it as the collection, and run the training job on it."""
    root = new_run_dir(spark, "cohort_training_run")
    _cohort(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/collection")
    collection = spark.read.parquet(f"{root}/collection")
    counts = collection.agg(F.count_if(F.col(HEART.label) == 1).alias("cases"),
                            F.count_if(F.col(HEART.label) == 0).alias("controls")).first()
    # The collection stores the label as an integer; the job reads it as text, as from the store.
    as_documents = collection.withColumn(HEART.label, F.col(HEART.label).cast("string"))
    m = stages.training_run(spark, as_documents, stages.TrainingLayout(f"{root}/training")).first()
    return spark.createDataFrame(
        [(counts["cases"], counts["controls"], m["accuracy"], m["precision_score"], m["recall_score"],
          m["f1_score"], m["train_accuracy"])],
        "cases bigint, controls bigint, accuracy double, precision_score double, recall_score double, "
        "f1_score double, train_accuracy double",
    )


# ------------------------------------------------------------------ incremental maxima

def refresh_maxima(spark: SparkSession, table: str, labevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Merge the maxima of newly arrived rows into the per-patient maxima stored
    at ``table``: the larger of old and new, new subjects inserted.  Merging the
    same rows again changes nothing."""
    updates = cohort.entity_max_features(labevents, chartevents)
    merge_by_key(updates, table, ["subject_id"], lambda rows: max_per_key(rows, ["subject_id"], MEASUREMENTS))
    return read_rows(spark, table, updates.schema).select(updates.columns)
