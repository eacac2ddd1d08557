"""Reference SQL (DuckDB dialect) for the raw clinical extract queries, over
views named after the tables.  Tests compare each query with its SQL."""

from __future__ import annotations

from clinrisk.functions import CSV_NULL_TOKENS
from clinrisk.spec import MEASUREMENT_ITEMS, MEASUREMENTS

_CHART = ("subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, itemid, value, valuenum, "
          "valueuom, warning")
_LAB = ("labevent_id, subject_id, hadm_id, specimen_id, itemid, charttime, storetime, value, valuenum, "
        "valueuom, ref_range_lower, ref_range_upper, flag, priority")
_MATCH = ("((icd_version = 9 AND starts_with(upper(trim(icd_code)), '410')) "
          "OR (icd_version = 10 AND starts_with(upper(trim(icd_code)), 'I21')))")


def _ids(ids) -> str:
    return ", ".join(str(i) for i in ids)


def _maxima(sources=("labevents", "chartevents")) -> str:
    items = [(f, s, ids) for f, s, ids in MEASUREMENT_ITEMS if s in sources]
    parts = []
    for s in sources:
        ids = [i for _, src, xs in items if src == s for i in xs]
        parts.append(f"SELECT subject_id, itemid, valuenum FROM {s} WHERE itemid IN ({_ids(ids)}) "
                     f"AND valuenum IS NOT NULL AND NOT isnan(valuenum)")
    cols = ", ".join(f"max(valuenum) FILTER (WHERE itemid IN ({_ids(ids)})) AS {f}" for f, _, ids in items)
    return f"SELECT subject_id, {cols} FROM ({' UNION ALL '.join(parts)}) GROUP BY subject_id"


INFARCTION_CASES_SQL = (f"SELECT subject_id, count(DISTINCT hadm_id) AS n_admissions, "
                        f"CAST(min(icd_version) AS INTEGER) AS first_version FROM diagnoses_icd WHERE {_MATCH} "
                        f"GROUP BY subject_id")

_LABELLED_SUBJECTS = (
    f"WITH cases AS (SELECT DISTINCT subject_id FROM diagnoses_icd WHERE {_MATCH}), "
    f"non AS (SELECT DISTINCT subject_id FROM patients WHERE subject_id NOT IN (SELECT subject_id FROM cases)), "
    f"ranked AS (SELECT subject_id, row_number() OVER (ORDER BY md5('42:' || CAST(subject_id AS VARCHAR)), "
    f"subject_id) AS r FROM non) "
    f"SELECT subject_id, 1 AS heart_flag FROM cases UNION ALL "
    f"SELECT subject_id, 0 AS heart_flag FROM ranked WHERE r <= (SELECT count(*) FROM cases)"
)

BALANCED_LABELS_SQL = _LABELLED_SUBJECTS

MATCHED_CONTROLS_SQL = f"""
WITH cases AS (SELECT DISTINCT subject_id FROM diagnoses_icd WHERE {_MATCH}),
people AS (SELECT DISTINCT subject_id, CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE -1 END AS gender,
           CAST(floor(anchor_age / 10) AS INTEGER) AS age_band FROM patients),
chosen AS (SELECT subject_id, coalesce(gender, -1) AS gender, age_band FROM cases LEFT JOIN people USING (subject_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gender, age_band
           ORDER BY md5('42:' || CAST(subject_id AS VARCHAR)), subject_id) AS place
           FROM people WHERE subject_id NOT IN (SELECT subject_id FROM cases))
SELECT subject_id, 1 AS heart_flag, gender, age_band FROM chosen
UNION ALL
SELECT subject_id, 0, gender, age_band FROM ranked r WHERE place <= (
    SELECT count(*) FROM chosen c WHERE c.gender = r.gender AND c.age_band IS NOT DISTINCT FROM r.age_band)
"""

PATIENT_MAXIMA_SQL = _maxima()

VITAL_MAXIMA_SQL = (
    "SELECT subject_id, " + ", ".join(
        f"max(CASE WHEN NOT isnan(valuenum) THEN valuenum END) FILTER (WHERE itemid IN ({_ids(ids)})) AS {f}"
        for f, s, ids in MEASUREMENT_ITEMS if s == "chartevents"
    ) + " FROM chartevents WHERE itemid IN (8301, 8305, 8309, 8313) GROUP BY subject_id"
)

_LATEST_ADMISSION = (
    "SELECT subject_id, race, marital_status, admission_type, insurance, n_admissions FROM ("
    "SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime DESC, hadm_id DESC) AS r, "
    "count(*) OVER (PARTITION BY subject_id) AS n_admissions FROM admissions) WHERE r = 1"
)

DEMOGRAPHICS_SQL = (
    f"SELECT p.subject_id, p.gender, p.anchor_age, p.anchor_year_group, a.race, a.marital_status, "
    f"a.admission_type, a.insurance, coalesce(a.n_admissions, 0) AS n_admissions "
    f"FROM patients p LEFT JOIN ({_LATEST_ADMISSION}) a USING (subject_id)"
)

COHORT_SQL = (
    f"SELECT CAST(l.subject_id AS VARCHAR) AS _id, CAST(l.heart_flag AS INTEGER) AS heart_flag, "
    + ", ".join(f"m.{f}" for f in MEASUREMENTS)
    + ", p.gender, p.anchor_age, p.anchor_year_group, a.race, a.marital_status, a.admission_type, a.insurance "
    f"FROM ({_LABELLED_SUBJECTS}) l LEFT JOIN ({_maxima()}) m USING (subject_id) "
    f"LEFT JOIN patients p USING (subject_id) LEFT JOIN ({_LATEST_ADMISSION}) a USING (subject_id)"
)

_COHORT_FEATURES = MEASUREMENTS + ("gender", "anchor_age", "anchor_year_group", "race", "marital_status",
                                   "admission_type", "insurance")

COHORT_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, heart_flag, count(*) AS rows, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS missing_pct FROM ({COHORT_SQL}) GROUP BY heart_flag"
    for c in _COHORT_FEATURES
)

DISTINCT_CHART_ROWS_SQL = (f"SELECT DISTINCT subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, "
                           f"itemid, value, valuenum + 0.0 AS valuenum, valueuom, warning FROM chartevents")

QUARANTINED_CHART_ROWS_SQL = (
    f"SELECT * FROM (SELECT {', '.join('c.' + x.strip() for x in _CHART.split(','))}, CASE "
    f"WHEN d.itemid IS NULL THEN 'unknown_item' "
    f"WHEN a.hadm_id IS NULL OR a.subject_id <> c.subject_id THEN 'unknown_admission' "
    f"WHEN c.charttime < a.admittime OR (a.dischtime IS NOT NULL AND a.dischtime >= a.admittime "
    f"AND c.charttime > a.dischtime) THEN 'outside_stay' "
    f"WHEN d.param_type = 'Numeric' AND (c.valuenum IS NULL OR isnan(c.valuenum)) THEN 'no_value' END AS reason "
    f"FROM chartevents c LEFT JOIN d_items d ON c.itemid = d.itemid LEFT JOIN admissions a ON c.hadm_id = a.hadm_id) "
    f"WHERE reason IS NOT NULL"
)

LATEST_LAB_RESULTS_SQL = (
    f"SELECT {_LAB} FROM (SELECT *, row_number() OVER (PARTITION BY specimen_id, itemid "
    f"ORDER BY storetime DESC NULLS LAST, labevent_id DESC) AS r FROM labevents) WHERE r = 1"
)

EXTRACT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
    for t in ("patients", "admissions", "diagnoses_icd", "labevents", "chartevents", "d_items")
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS)
_CATEGORICAL = ("gender", "anchor_year_group", "race", "marital_status", "admission_type", "insurance")
_REQUEST_COLUMNS = ("request_id, sent_at, received_at, source_unit, " + ", ".join(MEASUREMENTS)
                    + ", gender, anchor_age, anchor_year_group, race, marital_status, admission_type, insurance")


def _request_status() -> str:
    known = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level FROM heart_records WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS})"
        for c in _CATEGORICAL
    )
    unseen = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) AND NOT EXISTS (SELECT 1 FROM k WHERE k.column_name = '{c}' "
        f"AND k.level = r.{c}))" for c in _CATEGORICAL
    )
    empty = " AND ".join(f"({m} IS NULL OR isnan({m}))" for m in MEASUREMENTS)
    return (
        f"WITH k AS ({known}), r AS (SELECT *, row_number() OVER (PARTITION BY {_REQUEST_COLUMNS}) AS rn "
        f"FROM scoring_requests) SELECT request_id, received_at, CASE WHEN rn > 1 THEN 'duplicate' "
        f"WHEN {empty} THEN 'no_measurements' WHEN {unseen} THEN 'unseen_level' ELSE 'ok' END AS status FROM r"
    )


REQUEST_STATUS_SQL = _request_status()

ANSWER_LATENCY_SQL = """
SELECT batch_id, count(*) AS answers, max(written_at) AS last_written_at, quantile_cont(x, 0.5) AS median_seconds,
       quantile_cont(x, 0.95) AS p95_seconds, max(x) AS max_seconds
FROM (SELECT *, (epoch_us(written_at) - epoch_us(received_at)) / 1e6 AS x,
             row_number() OVER (PARTITION BY request_id, received_at ORDER BY written_at, write_id) AS place
      FROM scoring_log WHERE written_at IS NOT NULL)
WHERE place = 1 GROUP BY batch_id
"""


def _drift() -> str:
    numbers = [*MEASUREMENTS, "anchor_age"]

    def long(table: str, month: str) -> str:
        parts = [f"SELECT {month} AS month, '{c}' AS feature, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS x, "
                 f"NULL::VARCHAR AS level FROM {table}" for c in numbers]
        parts += [f"SELECT {month}, '{c}', NULL, CASE WHEN {c} NOT IN ({_TOKENS}) THEN {c} END FROM {table}" for c in _CATEGORICAL]
        return " UNION ALL ".join(parts)

    # Every value of either side is tried as the point to compare at.
    return f"""
WITH new AS MATERIALIZED ({long("scoring_requests", "CAST(date_trunc('month', received_at) AS DATE)")}),
old AS MATERIALIZED ({long("heart_records", "NULL")}),
total AS (SELECT month, feature, count(*) AS requests, count(coalesce(x::VARCHAR, level)) AS n FROM new GROUP BY ALL),
seen AS (SELECT feature, count(*) AS rows, count(coalesce(x::VARCHAR, level)) AS m FROM old GROUP BY ALL),
points AS (SELECT DISTINCT t.month, t.feature, v.x FROM total t JOIN (SELECT feature, x FROM new UNION SELECT feature, x FROM old) v
           USING (feature) WHERE v.x IS NOT NULL),
a AS (SELECT month, feature, x, count(*) AS c FROM new GROUP BY ALL), b AS (SELECT feature, x, count(*) AS c FROM old GROUP BY ALL),
sums AS (SELECT p.month, p.feature, sum(coalesce(a.c, 0)) OVER w AS i, sum(coalesce(b.c, 0)) OVER w AS j FROM points p
         LEFT JOIN a ON a.month = p.month AND a.feature = p.feature AND a.x = p.x LEFT JOIN b ON b.feature = p.feature AND b.x = p.x
         WINDOW w AS (PARTITION BY p.month, p.feature ORDER BY p.x)),
levels AS (SELECT t.month, t.feature, v.level, (SELECT count(*) FROM new n WHERE n.month = t.month AND n.feature = t.feature AND n.level = v.level) AS i,
           (SELECT count(*) FROM old o WHERE o.feature = t.feature AND o.level = v.level) AS j
           FROM total t JOIN (SELECT feature, level FROM new UNION SELECT feature, level FROM old) v USING (feature) WHERE v.level IS NOT NULL),
gaps AS (SELECT month, feature, max(abs(i / n - j / m)) AS drift FROM sums JOIN total USING (month, feature) JOIN seen USING (feature)
         WHERE n > 0 AND m > 0 GROUP BY ALL
         UNION ALL SELECT month, feature, sum(abs(i / n - j / m)) / 2 FROM levels JOIN total USING (month, feature) JOIN seen USING (feature)
         WHERE n > 0 AND m > 0 GROUP BY ALL)
SELECT month, feature, requests, 1 - n / requests AS missing_share, 1 - m / rows AS training_missing_share, drift
FROM total JOIN seen USING (feature) LEFT JOIN gaps USING (month, feature)
"""


FEATURE_DRIFT_SQL = _drift()
