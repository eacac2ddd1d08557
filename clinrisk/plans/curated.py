"""Queries over the curated labelled collection (``heart_records``).

Each function takes ``(spark, tables_dir)``, reads the collection from the
tables folder, and returns a DataFrame.  Functions that write files do so
under a fresh run folder of the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions import first_year, map_codes
from clinrisk.operators import cleaning, encoding, profiling, sampling, validation
from clinrisk.operators.power_transform import fit_powers, power_expr
from clinrisk.session import new_run_dir, read_table
from clinrisk.sources.csv import read_csv_text, cast_by_name, schema_types, write_csv
from clinrisk.sources.documents import scan_documents as scan
from clinrisk.spec import (
    CATEGORICAL, HEART, HEART_TABLE, MEASUREMENTS, NUMERIC, ONE_HOT, SCORING_TABLE, SPLIT_SEED, TEST_RATIO,
)

# Histogram bins: forty per measurement, thirty for age.
HISTOGRAM_BINS = {**{c: 40 for c in MEASUREMENTS}, "anchor_age": 30}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEART_TABLE)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(_raw(spark, tables_dir), HEART.stray)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a cleaned integer label (unparseable labels dropped)."""
    return cleaning.clean_label(_docs(spark, tables_dir), HEART.label)


def _split_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.train_test_split(_docs(spark, tables_dir), HEART.key, SPLIT_SEED, TEST_RATIO)


def collection_dedup(spark, tables_dir):
    """Write the collection without documents that repeat another one in all but
    the id; per kept document, how many there were and whether they fell into both splits."""
    raw = _raw(spark, tables_dir)
    docs = scan(raw.withColumn("document", F.struct(*raw.columns)), HEART.stray)
    split = sampling.train_test_split(docs, HEART.key, SPLIT_SEED, TEST_RATIO)
    content = [c for c in docs.columns if c not in (HEART.key, "document")]
    kept = split.groupBy(*content).agg(
        F.min_by("document", HEART.key).alias("document"), F.count(F.lit(1)).alias("copies"),
        (F.min("split") != F.max("split")).alias("in_both_splits"))
    root = new_run_dir(spark, "collection_dedup")
    kept.select("document", "copies", "in_both_splits").write.parquet(f"{root}/kept")
    kept = spark.read.parquet(f"{root}/kept")
    kept.select("document.*").write.parquet(f"{root}/collection")
    return kept.select(f"document.{HEART.key}", "copies", "in_both_splits")


# ------------------------------------------------------------------ sources

def scan_documents(spark, tables_dir):
    """The whole collection, stray id dropped, the store's na marker and NaN as null."""
    return _docs(spark, tables_dir)


def sink_csv(spark, tables_dir):
    """Write the collection as header CSV (overwriting) and read it back typed,
    where only empty fields are null."""
    raw = _raw(spark, tables_dir)
    path = f"{new_run_dir(spark, 'sink_csv')}/export"
    write_csv(raw, path)
    return cast_by_name(read_csv_text(spark, path), schema_types(raw))


def drop_columns(spark, tables_dir):
    """The collection without the stray id and the document id."""
    return cleaning.drop_columns(_raw(spark, tables_dir), list(HEART.stray) + list(HEART.drop))


def null_sentinels(spark, tables_dir):
    """Every column kept; the store's na marker and NaN doubles become null."""
    return cleaning.null_sentinels(_raw(spark, tables_dir))


def select_by_type(spark, tables_dir):
    """Columns of the stored table with position, stored type and kind."""
    rows = cleaning.column_kinds(_raw(spark, tables_dir))
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, kind string")


# ------------------------------------------------------------------ cleaning

def impute_median(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    return cleaning.impute_median(docs.select(HEART.key, *NUMERIC), NUMERIC)


def approx_median_impute(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    return cleaning.impute_median(docs.select(HEART.key, *NUMERIC), NUMERIC, approx=True)


def impute_mode(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    return cleaning.impute_mode(docs.select(HEART.key, *CATEGORICAL), CATEGORICAL, HEART.unknown_level)


def clean_label(spark, tables_dir):
    return _labelled(spark, tables_dir).select(HEART.key, HEART.label)


def _fenced_ids(spark, tables_dir, columns, keep_nulls, approx):
    docs = _docs(spark, tables_dir).select(HEART.key, *columns)
    kept, _ = cleaning.sequential_fences(docs, columns, keep_nulls=keep_nulls, approx=approx)
    return kept.select(HEART.key)


def iqr_filter(spark, tables_dir):
    """Ids surviving the sequential fences on the eight measurements (nulls leave)."""
    return _fenced_ids(spark, tables_dir, MEASUREMENTS, False, False)


def approx_iqr_filter(spark, tables_dir):
    """As iqr_filter with approximate quartiles."""
    return _fenced_ids(spark, tables_dir, MEASUREMENTS, False, True)


def iqr_filter_keep_nulls(spark, tables_dir):
    """Ids surviving the profiling fences on every numeric column (nulls stay)."""
    return _fenced_ids(spark, tables_dir, NUMERIC, True, False)


def fence_report(spark, steps, initial: int) -> DataFrame:
    """One row per fence step with both removal percentages, rounded half to
    even to 2 places by Spark; a zero denominator gives 0."""
    rows = [(s.step, s.column, s.lower, s.upper, s.rows_before, s.rows_after) for s in steps]
    base = spark.createDataFrame(
        rows, "step int, column_name string, lower double, upper double, rows_before bigint, rows_after bigint"
    )
    removed = (F.col("rows_before") - F.col("rows_after")) * 100.0
    return base.select(
        "*",
        F.coalesce(F.bround(F.try_divide(removed, F.lit(initial)), 2), F.lit(0.0)).alias("pct_of_initial"),
        F.coalesce(F.bround(F.try_divide(removed, F.col("rows_before")), 2), F.lit(0.0)).alias("pct_of_previous"),
    )


def iqr_removal_report(spark, tables_dir):
    """Bounds and removals at each step of the training fences."""
    docs = _docs(spark, tables_dir).select(HEART.key, *MEASUREMENTS)
    _, steps = cleaning.sequential_fences(docs, MEASUREMENTS)
    initial = steps[0].rows_before if steps else 0
    return fence_report(spark, steps, initial)


# ------------------------------------------------------------------ splitting

def train_test_split(spark, tables_dir):
    return _split_docs(spark, tables_dir).select(HEART.key, "split")


def sample_cap(spark, tables_dir):
    """At most 1,000 records, the first in hashed order."""
    return sampling.sample_cap(_raw(spark, tables_dir), HEART.key, 1000, SPLIT_SEED)


def kfold_assign(spark, tables_dir):
    return sampling.kfold_assign(_raw(spark, tables_dir).select(HEART.key), HEART.key, 5, SPLIT_SEED)


# ------------------------------------------------------------------ encoding

def map_values(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    return docs.select(HEART.key, map_codes("gender", HEART.code_map, HEART.code_default).alias("gender"))


def label_mapping(spark, tables_dir):
    """yes → 0, no → 1 (exact match), and the reverse mapping back to text."""
    codes = {"yes": 0, "no": 1}
    code = F.when(F.col(HEART.label) == "yes", 0).when(F.col(HEART.label) == "no", 1).cast("int")
    back = F.create_map(*[x for k, v in codes.items() for x in (F.lit(v), F.lit(k))])
    return _raw(spark, tables_dir).select(HEART.key, code.alias("code")).select(
        HEART.key, "code", back[F.col("code")].alias("back")
    )


def extract_year(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    return docs.select(HEART.key, first_year(HEART.year_group_column).alias(HEART.year_column))


def one_hot(spark, tables_dir):
    docs = _docs(spark, tables_dir)
    levels = encoding.observed_levels(docs, ONE_HOT)
    return encoding.one_hot_long(docs, HEART.key, encoding.indicator_levels(levels))


def align_columns(spark, tables_dir):
    """Test indicators, encoded on their own, reshaped to the train indicator set."""
    split = _split_docs(spark, tables_dir)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    target = encoding.indicator_levels(encoding.observed_levels(train, ONE_HOT))
    own = encoding.indicator_levels(encoding.observed_levels(test, ONE_HOT))
    return encoding.align_indicators_long(test, HEART.key, target, own)


def _imputed_split(spark, tables_dir):
    split = _split_docs(spark, tables_dir).select(HEART.key, "split", *NUMERIC)
    return cleaning.impute_median(split, NUMERIC)


def minmax_scale(spark, tables_dir):
    rows = _imputed_split(spark, tables_dir)
    bounds = encoding.range_bounds(rows.where(F.col("split") == "train"), NUMERIC)
    values = {c: encoding.minmax_expr(c, *bounds[c]) for c in NUMERIC}
    return encoding.long_values(rows, [HEART.key, "split"], values)


def standardize(spark, tables_dir):
    rows = _imputed_split(spark, tables_dir)
    moments = encoding.moment_bounds(rows.where(F.col("split") == "train"), NUMERIC)
    values = {c: encoding.standard_expr(c, moments[c][0], moments[c][1]) for c in NUMERIC}
    return encoding.long_values(rows, [HEART.key, "split"], values)


def skew_correction(spark, tables_dir):
    rows = _imputed_split(spark, tables_dir)
    moments = encoding.moment_bounds(rows.where(F.col("split") == "train"), NUMERIC)
    values, chosen = {}, {}
    for c in NUMERIC:
        values[c], chosen[c] = encoding.skew_expr(c, moments[c][2], 1.0)
    return encoding.long_values(rows, [HEART.key, "split"], values, {"transformed": chosen})


def power_transform(spark, tables_dir):
    """Raise each measurement to the power that makes its train values most nearly normal."""
    rows = _imputed_split(spark, tables_dir)
    powers = fit_powers(rows.where(F.col("split") == "train"), NUMERIC)
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(powers[c]).alias("power"), power_expr(c, powers[c]).alias("value")) for c in NUMERIC))
    return rows.select(HEART.key, "split", F.inline(entries))


# ------------------------------------------------------------------ validation

def validate_column_count(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    rows = []
    for name, df in (("stored", raw), ("scanned", scan(raw, HEART.stray))):
        n, expected, ok = validation.column_count(df, HEART.column_count)
        rows.append((name, n, expected, ok))
    return spark.createDataFrame(rows, "table_name string, column_count int, expected int, passed boolean")


def validate_required_columns(spark, tables_dir):
    rows = validation.required_columns(_raw(spark, tables_dir), HEART)
    return spark.createDataFrame(rows, "column_name string, role string, present boolean")


def validate_types_and_nulls(spark, tables_dir):
    return validation.types_and_nulls(_raw(spark, tables_dir), HEART)


# ------------------------------------------------------------------ profiles

def table_info(spark, tables_dir):
    return profiling.table_info(_docs(spark, tables_dir))


def missing_percent(spark, tables_dir):
    return profiling.missing_percent(_docs(spark, tables_dir))


def class_distribution(spark, tables_dir):
    return profiling.class_distribution(_labelled(spark, tables_dir), HEART.label)


def describe_numeric(spark, tables_dir):
    return profiling.describe_numeric(_docs(spark, tables_dir), NUMERIC)


def approx_describe_numeric(spark, tables_dir):
    return profiling.describe_numeric(_docs(spark, tables_dir), NUMERIC, approx=True)


def box_stats(spark, tables_dir):
    return profiling.box_stats(_docs(spark, tables_dir), NUMERIC)


def box_stats_by_label(spark, tables_dir):
    return profiling.box_stats(_labelled(spark, tables_dir), NUMERIC, group=HEART.label)


def histogram(spark, tables_dir):
    return profiling.histogram(_docs(spark, tables_dir), HISTOGRAM_BINS)


def density_curve(spark, tables_dir):
    return profiling.density_curve(_docs(spark, tables_dir), HISTOGRAM_BINS)


def correlation_matrix(spark, tables_dir):
    return profiling.correlation_matrix(_docs(spark, tables_dir), NUMERIC)


def label_correlation(spark, tables_dir):
    return profiling.label_correlation(_labelled(spark, tables_dir), NUMERIC, HEART.label)


def category_counts_by_label(spark, tables_dir):
    return profiling.category_counts_by_label(_labelled(spark, tables_dir), CATEGORICAL, HEART.label)


def preview(spark, tables_dir):
    return profiling.preview(_docs(spark, tables_dir), HEART.key, 5)


def approx_level_counts(spark, tables_dir):
    """Approximate distinct levels per categorical column of the collection and
    of the scoring requests."""
    docs = profiling.approx_level_counts(_docs(spark, tables_dir), CATEGORICAL)
    requests = profiling.approx_level_counts(read_table(spark, tables_dir, SCORING_TABLE), CATEGORICAL)
    return docs.select(F.lit(HEART_TABLE).alias("table_name"), "*").unionByName(
        requests.select(F.lit(SCORING_TABLE).alias("table_name"), "*")
    )


def prepared_class_balance(spark, tables_dir):
    """Rows per class left for training after the recipe's cleaning: the train
    split, imputed with its own medians and modes, labels cleaned, and
    measurements fenced in turn."""
    train = _split_docs(spark, tables_dir).where(F.col("split") == "train").drop("split")
    imputed = cleaning.impute_mode(cleaning.impute_median(train, NUMERIC), CATEGORICAL, HEART.unknown_level)
    labelled = cleaning.clean_label(imputed, HEART.label).select(HEART.label, *MEASUREMENTS).checkpoint()
    kept, _ = cleaning.sequential_fences(labelled, MEASUREMENTS)
    return profiling.class_distribution(kept, HEART.label)
