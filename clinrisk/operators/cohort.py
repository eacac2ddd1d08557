"""Cohort curation from the raw clinical extract.

Cases are patients with a myocardial-infarction code; controls are an equal
number of other patients in a repeatable hashed order; each selected patient
gets the maxima of eight measurements and the details of the latest
admission.  Every step is a filter, a map-side-combined aggregate by patient,
or an equi-join on the patient id whose sides are unique per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.functions import hash_order, map_codes, nan_to_null, strip
from clinrisk.operators.sampling import hash_cutoff, in_first
from clinrisk.spec import ADMISSION_ATTRIBUTES, GENDER_CODES, INFARCTION_PREFIXES, MEASUREMENT_ITEMS, PATIENT_ATTRIBUTES


def normalised_code(c="icd_code"):
    """Diagnosis code with surrounding white space removed and letters upper-cased."""
    return F.upper(strip(c))


def infarction_rows(diagnoses: DataFrame, prefixes=INFARCTION_PREFIXES) -> DataFrame:
    """Diagnosis rows whose code starts with the version's infarction prefix."""
    code = normalised_code()
    match = None
    for version, prefix in prefixes:
        m = (F.col("icd_version") == F.lit(version)) & code.startswith(prefix)
        match = m if match is None else (match | m)
    return diagnoses.where(match)


def cohort_by_code_prefix(diagnoses: DataFrame, prefixes=INFARCTION_PREFIXES) -> DataFrame:
    """One row per case subject: admissions with a matching code, smallest matching version."""
    return infarction_rows(diagnoses, prefixes).groupBy("subject_id").agg(
        F.countDistinct("hadm_id").alias("n_admissions"),
        F.min("icd_version").cast("int").alias("first_version"),
    )


def balanced_controls(patients: DataFrame, cases: DataFrame, seed=42, key: str = "subject_id") -> DataFrame:
    """Cases (label 1) and as many non-case patients (label 0), the first in
    hashed order of ``'<seed>:<subject_id>'`` then subject id."""
    case_ids = cases.select(key).distinct()
    non_cases = patients.select(key).distinct().join(case_ids, key, "left_anti")
    k = case_ids.count()
    m = min(k, non_cases.count())
    controls = non_cases.where(in_first(key, seed, hash_cutoff(non_cases, key, seed, m)))
    return case_ids.select(key, F.lit(1).alias("heart_flag")).unionByName(
        controls.select(key, F.lit(0).alias("heart_flag"))
    )


def matched_controls(patients: DataFrame, cases: DataFrame, seed=42, key: str = "subject_id") -> DataFrame:
    """Cases (label 1) and, for each group of equal gender code and age band, as
    many non-case patients (label 0), the first in hashed order.

    Only the hash range that holds a group's last control is ranked row by row;
    of the ranges before it every patient is taken.  So a group that holds most
    patients still spreads over many tasks.
    """
    group = ["gender", "age_band"]
    people = patients.select(key, map_codes("gender", GENDER_CODES, -1).alias("gender"),
                             F.floor(F.col("anchor_age") / 10).cast("int").alias("age_band")).dropDuplicates([key])
    case_ids = cases.select(key).distinct()
    chosen = case_ids.join(people, key, "left").withColumn("gender", F.coalesce("gender", F.lit(-1)))
    # A null band is a band of its own; as text it joins like the others.
    name = F.concat_ws(":", "gender", F.coalesce(F.col("age_band").cast("string"), F.lit("none")))
    pool = people.join(case_ids, key, "left_anti").withColumn("group", name).withColumn("h", hash_order(key, seed)).withColumn(
        "range", F.substring("h", 1, 4))
    wanted = chosen.groupBy(name.alias("group")).agg(F.count(F.lit(1)).alias("k"))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = pool.groupBy("group", "range").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(wanted, "group").where("before < k").select(
        "group", "range", (F.col("k") - F.col("before")).alias("room"))
    in_range = F.row_number().over(Window.partitionBy("group", "range").orderBy("h", key))
    controls = pool.join(ranges, ["group", "range"]).withColumn("place", in_range).where("place <= room")
    return chosen.select(key, F.lit(1).alias("heart_flag"), *group).unionByName(
        controls.select(key, F.lit(0).alias("heart_flag"), *group))


def measurement_rows(table: DataFrame, source: str, items=MEASUREMENT_ITEMS) -> DataFrame | None:
    """(subject_id, feature, v): the present values of ``source``'s curated items."""
    pairs = [(feature, item) for feature, src, ids in items if src == source for item in ids]
    if not pairs:
        return None
    feature_of = F.create_map(*[x for f, i in pairs for x in (F.lit(i), F.lit(f))])
    return (
        table.where(F.col("itemid").isin([i for _, i in pairs]))
        .select("subject_id", feature_of[F.col("itemid")].alias("feature"), nan_to_null("valuenum").alias("v"))
        .where(F.col("v").isNotNull())
    )


def entity_max_features(labevents: DataFrame, chartevents: DataFrame, items=MEASUREMENT_ITEMS) -> DataFrame:
    """Per subject, the largest value of each curated measurement over all its
    rows (null and NaN ignored); one aggregate over both tables."""
    parts = [p for p in (measurement_rows(labevents, "labevents", items),
                         measurement_rows(chartevents, "chartevents", items)) if p is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return maxima_per_subject(rows, items)


def maxima_per_subject(rows: DataFrame, items=MEASUREMENT_ITEMS) -> DataFrame:
    """Per subject, the largest value of each curated measurement of its rows."""
    return rows.groupBy("subject_id").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("v"))).alias(f) for f, _, _ in items]
    )


def latest_admission(admissions: DataFrame, attributes=ADMISSION_ATTRIBUTES) -> DataFrame:
    """Per subject: the attributes of the admission with the latest admittime
    (ties to the larger hadm_id) and the number of admissions."""
    latest = F.max(F.struct(F.col("admittime"), F.col("hadm_id"), *[F.col(a) for a in attributes]))
    return admissions.groupBy("subject_id").agg(latest.alias("__l"), F.count(F.lit(1)).alias("n_admissions")).select(
        "subject_id", *[F.col(f"__l.{a}").alias(a) for a in attributes], "n_admissions"
    )


def patient_demographics(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per patient: demographics and the latest admission's details."""
    adm = latest_admission(admissions)
    return patients.select("subject_id", *PATIENT_ATTRIBUTES).join(adm, "subject_id", "left").select(
        "subject_id", *PATIENT_ATTRIBUTES, *ADMISSION_ATTRIBUTES,
        F.coalesce(F.col("n_admissions"), F.lit(0)).cast("long").alias("n_admissions"),
    )


def cohort_build(patients, admissions, diagnoses, labevents, chartevents, seed=42) -> DataFrame:
    """The curated, balanced training table: one row per selected subject."""
    labelled = balanced_controls(patients, cohort_by_code_prefix(diagnoses), seed)
    maxima = entity_max_features(labevents, chartevents)
    demo = patients.select("subject_id", *PATIENT_ATTRIBUTES)
    adm = latest_admission(admissions).drop("n_admissions")
    features = [f for f, _, _ in MEASUREMENT_ITEMS]
    return (
        labelled.join(maxima, "subject_id", "left").join(demo, "subject_id", "left").join(adm, "subject_id", "left")
        .select(F.col("subject_id").cast("string").alias("_id"), F.col("heart_flag").cast("int"),
                *features, *PATIENT_ATTRIBUTES, *ADMISSION_ATTRIBUTES)
    )


def chartevents_dedup(chart: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null and NaN equals NaN."""
    return chart.distinct()


def quarantine_reasons(chart: DataFrame, items: DataFrame, admissions: DataFrame) -> DataFrame:
    """Every chart row with ``reason``: the first failing check, or null when clean.

    Checks in order: unknown_item, unknown_admission (missing or of another
    subject), outside_stay (before admission, or after a discharge that is
    not before the admission), no_value (a Numeric item without a number).
    """
    d = items.select(F.col("itemid").alias("__item"), F.col("param_type").alias("__param"))
    a = admissions.select(F.col("hadm_id").alias("__hadm"), F.col("subject_id").alias("__subject"),
                          F.col("admittime").alias("__in"), F.col("dischtime").alias("__out"))
    joined = chart.join(d, chart["itemid"] == d["__item"], "left")
    joined = joined.join(a, joined["hadm_id"] == a["__hadm"], "left")
    v = F.col("valuenum")
    reason = (
        F.when(F.col("__item").isNull(), "unknown_item")
        .when(F.col("__hadm").isNull() | (F.col("__subject") != F.col("subject_id")), "unknown_admission")
        .when((F.col("charttime") < F.col("__in"))
              | (F.col("__out").isNotNull() & (F.col("__out") >= F.col("__in")) & (F.col("charttime") > F.col("__out"))),
              "outside_stay")
        .when((F.col("__param") == "Numeric") & (v.isNull() | F.isnan(v)), "no_value")
    )
    return joined.select(*[F.col(c) for c in chart.columns], reason.alias("reason"))
