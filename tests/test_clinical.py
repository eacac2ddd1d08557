"""Cohort curation rules on small made-up extracts."""

import datetime as dt

from pyspark.sql import functions as F

from clinrisk.operators import cohort, merging
from clinrisk.sources.clinical import DECLARED_SCHEMAS

T = dt.datetime(2131, 1, 1)


def test_infarction_codes_per_version(spark):
    rows = [(1, 10, 1, "41001", 9), (2, 20, 1, " i21.4 ", 10), (3, 30, 1, "I21", 9), (4, 40, 1, "411", 9),
            (5, 50, 1, "I25", 10), (1, 11, 2, "410.1", 9), (1, 11, 2, "410.1", 9), (6, 60, 1, "410", 10)]
    df = spark.createDataFrame(rows, DECLARED_SCHEMAS["diagnoses_icd"])
    out = {r.subject_id: (r.n_admissions, r.first_version) for r in cohort.cohort_by_code_prefix(df).collect()}
    assert out == {1: (2, 9), 2: (1, 10)}


def test_controls_are_balanced_and_disjoint(spark):
    patients = spark.createDataFrame([(i,) for i in range(1, 21)], "subject_id bigint")
    cases = spark.createDataFrame([(3,), (5,), (99,)], "subject_id bigint")
    out = cohort.balanced_controls(patients, cases)
    labels = {r.subject_id: r.heart_flag for r in out.collect()}
    assert sum(labels.values()) == 3 and len(labels) == 6
    assert not {k for k, v in labels.items() if v == 0} & {3, 5, 99}
    few = cohort.balanced_controls(spark.createDataFrame([(1,), (3,)], "subject_id bigint"), cases)
    assert few.where("heart_flag = 0").count() == 1


def test_maxima_ignore_nan_and_count_artefacts(spark):
    lab = spark.createDataFrame([(1, 7101, 1.0), (1, 7104, float("nan")), (1, 7107, 999999.0), (2, 9999, 5.0)],
                                "subject_id bigint, itemid bigint, valuenum double")
    chart = spark.createDataFrame([(1, 8301, 80.0), (1, 8301, None), (3, 8313, 70.0)],
                                  "subject_id bigint, itemid bigint, valuenum double")
    out = {r.subject_id: r for r in cohort.entity_max_features(lab, chart).collect()}
    assert set(out) == {1, 3}
    assert out[1].creatinine_max == 1.0 and out[1].glucose_max == 999999.0 and out[1].HR_max == 80.0
    assert out[3].NBPm_max == 70.0 and out[3].creatinine_max is None


def test_latest_admission_ties_to_larger_id(spark):
    adm = spark.createDataFrame([(1, 10, T, "A"), (1, 11, T, "B"), (1, 9, T - dt.timedelta(days=1), "C")],
                                "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, race string")
    r = cohort.latest_admission(adm, ["race"]).first()
    assert (r.race, r.n_admissions) == ("B", 3)


def test_latest_result_null_store_time_ranks_lowest(spark):
    labs = spark.createDataFrame([(1, 5, 7, None, "a"), (2, 5, 7, T, "b"), (3, 5, 7, T, "c"), (4, 6, 7, None, "d")],
                                 "labevent_id bigint, specimen_id bigint, itemid bigint, storetime timestamp_ntz, "
                                 "value string")
    out = {r.specimen_id: r.value for r in merging.latest_per_key(labs, ["specimen_id", "itemid"],
                                                                  ["storetime", "labevent_id"]).collect()}
    assert out == {5: "c", 6: "d"}
    again = merging.latest_per_key(labs.unionByName(labs), ["specimen_id", "itemid"], ["storetime", "labevent_id"])
    assert {r.specimen_id: r.value for r in again.collect()} == out


def test_quarantine_reason_order(spark):
    chart_schema = DECLARED_SCHEMAS["chartevents"]
    row = dict(subject_id=1, hadm_id=10, stay_id=None, caregiver_id=None, charttime=T, storetime=T, itemid=8301,
               value="80", valuenum=80.0, valueuom="bpm", warning=0)
    cases = [
        dict(row),                                                   # clean
        dict(row, itemid=1),                                         # unknown item
        dict(row, hadm_id=99),                                       # unknown admission
        dict(row, subject_id=2),                                     # admission of another subject
        dict(row, charttime=T - dt.timedelta(days=1)),               # before admission
        dict(row, charttime=T + dt.timedelta(days=9)),               # after discharge
        dict(row, valuenum=float("nan")),                            # numeric item without a number
        dict(row, itemid=1, hadm_id=99),                             # first failing reason wins
    ]
    chart = spark.createDataFrame([tuple(c[f] for f in chart_schema.names) for c in cases], chart_schema)
    items = spark.createDataFrame([(8301, "Numeric")], "itemid bigint, param_type string")
    adm = spark.createDataFrame([(10, 1, T, T + dt.timedelta(days=2))],
                                "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz")
    reasons = [r.reason for r in cohort.quarantine_reasons(chart, items, adm).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(reasons, key=str) == sorted([None, "unknown_item", "unknown_admission", "unknown_admission",
                                               "outside_stay", "outside_stay", "no_value", "unknown_item"], key=str)


def test_request_status_rules(spark):
    from clinrisk.plans.scoring import request_status

    nan = float("nan")
    cols = "request_id string, received_at timestamp_ntz, a double, b double, gender string, race string"
    # Made-up requests: r1 repeated 50 times (with NaN), r2 without measurements,
    # r3 with an unseen level, r4 with a CSV null token as its level, r5 fine.
    rows = [("r1", T, 1.0, nan, "F", "WHITE")] * 50 + [
        ("r2", T, None, nan, "M", "WHITE"),
        ("r3", T, 2.0, 3.0, "F", "MARTIAN"),
        ("r4", T, 2.0, 3.0, "NA", "WHITE"),
        ("r5", T, 2.0, 3.0, "M", "WHITE"),
    ]
    requests = spark.createDataFrame(rows, cols)
    reference = spark.createDataFrame([("F", "WHITE"), ("M", "na")], "gender string, race string")
    out = request_status(requests, reference, measurements=("a", "b"), categorical=("gender", "race"))
    counts = {(r.request_id, r.status): r["count"] for r in out.groupBy("request_id", "status").count().collect()}
    assert counts == {("r1", "duplicate"): 49, ("r1", "ok"): 1, ("r2", "no_measurements"): 1,
                      ("r3", "unseen_level"): 1, ("r4", "ok"): 1, ("r5", "ok"): 1}
