"""Each query with reference SQL returns the same multiset of rows as the SQL
run in DuckDB over the same tables (floating values rounded)."""

import pytest

from clinrisk import testing
from clinrisk.plans import clinical, clinical_sql, curated, curated_sql, models, scoring
from clinrisk.streaming import queries as streaming

CASES = {
    "scan_documents": (curated.scan_documents, curated_sql.SCANNED_DOCUMENTS_SQL),
    "drop_columns": (curated.drop_columns, curated_sql.DROPPED_ID_COLUMNS_SQL),
    "null_sentinels": (curated.null_sentinels, curated_sql.NULLED_MARKERS_SQL),
    "sink_csv": (curated.sink_csv, curated_sql.CSV_ROUND_TRIP_SQL),
    "impute_median": (curated.impute_median, curated_sql.MEDIAN_FILLED_SQL),
    "impute_mode": (curated.impute_mode, curated_sql.MODE_FILLED_SQL),
    "clean_label": (curated.clean_label, curated_sql.CLEAN_LABEL_SQL),
    "iqr_filter": (curated.iqr_filter, curated_sql.FENCED_IDS_SQL),
    "iqr_filter_keep_nulls": (curated.iqr_filter_keep_nulls, curated_sql.FENCED_IDS_KEEPING_NULLS_SQL),
    "iqr_removal_report": (curated.iqr_removal_report, curated_sql.FENCE_REPORT_SQL),
    "train_test_split": (curated.train_test_split, curated_sql.HASHED_SPLIT_SQL),
    "ingest_split": (models.ingest_split, curated_sql.INGEST_SPLIT_SQL),
    "sample_cap": (curated.sample_cap, curated_sql.SAMPLE_CAP_SQL),
    "kfold_assign": (curated.kfold_assign, curated_sql.FOLD_SQL),
    "map_values": (curated.map_values, curated_sql.GENDER_CODE_SQL),
    "label_mapping": (curated.label_mapping, curated_sql.LABEL_CODE_SQL),
    "extract_year": (curated.extract_year, curated_sql.FIRST_YEAR_SQL),
    "one_hot": (curated.one_hot, curated_sql.ONE_HOT_LONG_SQL),
    "minmax_scale": (curated.minmax_scale, curated_sql.MINMAX_LONG_SQL),
    "standardize": (curated.standardize, curated_sql.STANDARDIZED_LONG_SQL),
    "skew_correction": (curated.skew_correction, curated_sql.SKEW_CORRECTED_LONG_SQL),
    "table_info": (curated.table_info, curated_sql.TABLE_INFO_SQL),
    "missing_percent": (curated.missing_percent, curated_sql.MISSING_PERCENT_SQL),
    "class_distribution": (curated.class_distribution, curated_sql.CLASS_SHARE_SQL),
    "describe_numeric": (curated.describe_numeric, curated_sql.NUMERIC_SUMMARY_SQL),
    "box_stats": (curated.box_stats, curated_sql.BOX_PLOT_SQL),
    "box_stats_by_label": (curated.box_stats_by_label, curated_sql.BOX_PLOT_BY_LABEL_SQL),
    "histogram": (curated.histogram, curated_sql.HISTOGRAM_SQL),
    "density_curve": (curated.density_curve, curated_sql.DENSITY_CURVE_SQL),
    "correlation_matrix": (curated.correlation_matrix, curated_sql.PAIRWISE_CORRELATION_SQL),
    "label_correlation": (curated.label_correlation, curated_sql.LABEL_CORRELATION_SQL),
    "category_counts_by_label": (curated.category_counts_by_label, curated_sql.LEVEL_LABEL_COUNTS_SQL),
    "preview": (curated.preview, curated_sql.FIRST_FIVE_SQL),
    "validate_column_count": (curated.validate_column_count, curated_sql.COLUMN_COUNT_SQL),
    "validate_required_columns": (curated.validate_required_columns, curated_sql.REQUIRED_COLUMNS_SQL),
    "clinical_extract_load": (clinical.clinical_extract_load, clinical_sql.EXTRACT_COUNTS_SQL),
    "chartevents_dedup": (clinical.chartevents_dedup, clinical_sql.DISTINCT_CHART_ROWS_SQL),
    "chartevents_quarantine": (clinical.chartevents_quarantine, clinical_sql.QUARANTINED_CHART_ROWS_SQL),
    "labevents_latest_upsert": (clinical.labevents_latest_upsert, clinical_sql.LATEST_LAB_RESULTS_SQL),
    "cohort_by_code_prefix": (clinical.cohort_by_code_prefix, clinical_sql.INFARCTION_CASES_SQL),
    "balanced_controls": (clinical.balanced_controls, clinical_sql.BALANCED_LABELS_SQL),
    "entity_max_features": (clinical.entity_max_features, clinical_sql.PATIENT_MAXIMA_SQL),
    "patient_demographics": (clinical.patient_demographics, clinical_sql.DEMOGRAPHICS_SQL),
    "cohort_build": (clinical.cohort_build, clinical_sql.COHORT_SQL),
    "cohort_missing_by_label": (clinical.cohort_missing_by_label, clinical_sql.COHORT_MISSING_SQL),
    "scoring_input_validation": (scoring.scoring_input_validation, clinical_sql.REQUEST_STATUS_SQL),
    "stream_chartevents_ingest": (streaming.stream_chartevents_ingest, clinical_sql.DISTINCT_CHART_ROWS_SQL),
    "stream_lab_upsert": (streaming.stream_lab_upsert, clinical_sql.LATEST_LAB_RESULTS_SQL),
    "collection_dedup": (curated.collection_dedup, curated_sql.DISTINCT_DOCUMENTS_SQL),
    "cohort_matched_controls": (clinical.cohort_matched_controls, clinical_sql.MATCHED_CONTROLS_SQL),
    "feature_drift": (scoring.feature_drift, clinical_sql.FEATURE_DRIFT_SQL),
    "stream_scoring_latency": (streaming.stream_scoring_latency, clinical_sql.ANSWER_LATENCY_SQL),
    "stream_patient_max": (streaming.stream_patient_max, clinical_sql.VITAL_MAXIMA_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, duck, sf001, name):
    query, sql = CASES[name]
    df = query(spark, sf001)
    got = testing.normalise(testing.spark_rows(df))
    want = testing.normalise(testing.duckdb_rows(duck, sql, df.columns))
    assert got == want, testing.diff(got, want)
