"""Encoding, validation, profiling and metrics on small hand-checked tables."""

import pytest
from pyspark.sql import functions as F

from clinrisk.functions import first_year, map_codes
from clinrisk.operators import cleaning, encoding, metrics, profiling, validation
from clinrisk.spec import HEART


def test_gender_codes(spark):
    df = spark.createDataFrame([("F",), ("M",), ("f",), (None,), (" M",)], "g string")
    assert [r[0] for r in df.select(map_codes("g", {"F": 0, "M": 1}, -1)).collect()] == [0, 1, -1, -1, -1]


def test_first_year(spark):
    df = spark.createDataFrame([("2008 - 2010",), ("Unknown",), ("",), (None,), (" 2017 - 2019",)], "s string")
    assert [r[0] for r in df.select(first_year("s")).collect()] == [2008.0, None, None, None, 2017.0]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "c"), ("4", None)], "k string, r string")
    levels = encoding.indicator_levels(encoding.observed_levels(df, ["r"]))
    assert levels == {"r": ["b", "c"]}
    rows = {(x.k, x.level): x.value for x in encoding.one_hot_long(df, "k", levels).collect()}
    assert [rows[(k, "b")] for k in "1234"] == [1, 0, 0, 0]
    assert [rows[(k, "c")] for k in "1234"] == [0, 0, 1, 0]


def test_thousands_of_levels_are_encoded(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.format_string("%04d", "id").alias("r"))
    levels = encoding.indicator_levels(encoding.observed_levels(df, ["r"]))
    assert len(levels["r"]) == 1999
    rows = encoding.one_hot_long(df.where("k in ('0', '1', '2')"), "k", levels)
    assert rows.count() == 3 * 1999
    assert sorted((x.k, x.level) for x in rows.where("value = 1").collect()) == [("1", "0001"), ("2", "0002")]


def test_alignment_to_no_level_gives_no_row(spark):
    df = spark.createDataFrame([("1", "b")], "k string, r string")
    assert encoding.align_indicators_long(df, "k", {"r": []}, {"r": ["b"]}).count() == 0


def test_box_plots_of_thousands_of_labels(spark):
    df = spark.range(8000).select((F.col("id") % 2000).cast("int").alias("g"), F.floor(F.col("id") / 2000).cast("double").alias("v"))
    rows = profiling.box_stats(df, ["v"], "g").collect()
    assert len(rows) == 2000 and {(r.q1, r.median, r.q3, r.n_outliers) for r in rows} == {(0.75, 1.5, 2.25, 0)}


def test_accuracy_counts_equal_values_only(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (-1, 0), (0, 0)], "label int, prediction int")
    assert metrics.confusion_metrics(df).first().accuracy == 0.5


def test_labels_and_codes_lose_all_white_space(spark):
    df = spark.createDataFrame([("\t1\n",), (" 0",), ("yes",)], "l string")
    assert [r.l for r in cleaning.clean_label(df, "l").collect()] == [1, 0]


def test_stored_infinity_is_unparseable(spark):
    df = spark.createDataFrame([(float("inf"),), (1.0,), (None,), (float("nan"),)], "glucose_max double")
    row = validation.types_and_nulls(df, HEART).where("column_name = 'glucose_max'").first()
    assert (row.missing, row.unparseable) == (2, 1)


def test_alignment_to_train_levels(spark):
    test = spark.createDataFrame([("1", "b"), ("2", "c"), ("3", "d")], "k string, r string")
    target = {"r": ["b", "c"]}  # train levels a, b, c with a dropped
    own = encoding.indicator_levels(encoding.observed_levels(test, ["r"]))  # c, d
    rows = {(x.k, x.level): x.value for x in encoding.align_indicators_long(test, "k", target, own).collect()}
    assert rows == {("1", "b"): 0, ("1", "c"): 0, ("2", "b"): 0, ("2", "c"): 1, ("3", "b"): 0, ("3", "c"): 0}


def test_minmax_uses_train_bounds(spark):
    train = spark.createDataFrame([(10.0,), (20.0,), (30.0,)], "x double")
    lo, hi = encoding.range_bounds(train, ["x"])["x"]
    test = spark.createDataFrame([(5.0,), (40.0,)], "x double")
    assert [r[0] for r in train.select(encoding.minmax_expr("x", lo, hi)).collect()] == [0.0, 0.5, 1.0]
    assert [r[0] for r in test.select(encoding.minmax_expr("x", lo, hi)).collect()] == [-0.25, 1.5]
    const = spark.createDataFrame([(7.0,)], "x double")
    assert const.select(encoding.minmax_expr("x", 5.0, 5.0)).first()[0] == 2.0


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = profiling.describe_numeric(df, ["x"]).first()
    assert (r["count"], r["mean"], r["q25"], r["q50"], r["q75"]) == (4, 4.0, 1.75, 2.5, 4.75)
    assert abs(r["std"] - 4.082483) < 1e-6


def test_box_stats(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    r = profiling.box_stats(df, ["x"]).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers) == (2, 3, 4, 1, 4, 1)


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 3, 4, 10)], "x double")
    rows = sorted((r.bin, r["count"]) for r in profiling.histogram(df, {"x": 5}).collect())
    assert [c for _, c in rows] == [2, 2, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    r = sorted(profiling.histogram(const, {"x": 2}).collect(), key=lambda r: r.bin)
    assert (r[0].lower, r[-1].upper, sum(x["count"] for x in r)) == (2.5, 3.5, 2)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 5.0, 5.0)],
                               "x double, y double, c double")
    rows = {(r.column_a, r.column_b): r.r for r in profiling.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert abs(rows[("x", "y")] - 0.737043) < 1e-6 and rows[("x", "y")] == rows[("y", "x")]
    assert rows[("x", "c")] is None and rows[("x", "x")] == 1.0


def test_confusion_metrics(spark):
    pairs = [(1, 1), (0, 1), (1, 0), (1, 0)] + [(0, 0)] * 4
    df = spark.createDataFrame(pairs, "label int, prediction int")
    r = metrics.confusion_metrics(df).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 1, 2, 4)
    assert (r.accuracy, r.precision_score, r.f1_score) == (0.625, 0.5, 0.4)
    assert abs(r.recall_score - 1 / 3) < 1e-12


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.1), (1, 0.5), (0, 0.5), (0, None)], "y int, s double")
    r = metrics.roc_auc(df, "y", "s").first()
    assert (r.auc, r.positives, r.negatives) == (0.875, 2, 2)
    flipped = metrics.roc_auc(df.withColumn("s", -F.col("s")), "y", "s").first()
    assert flipped.auc == 0.125


def test_auc_over_many_buckets_matches_pairs(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 300))) for _ in range(3000)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")  # as many ranges of scores
    try:
        got = metrics.roc_auc(spark.createDataFrame(rows, "y int, s double"), "y", "s").first().auc
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert abs(got - brute) < 1e-12


def test_gate_is_inclusive():
    assert metrics.check_gate(0.6, 0.6) and not metrics.check_gate(0.59, 0.6)


def test_column_checks(spark):
    cols = ", ".join(f"`{c}` string" for c in HEART.column_names)
    good = spark.createDataFrame([], cols)
    assert validation.split_report({"train": good}, HEART) == (True, "")
    extra = good.withColumn("extra", F.lit(1))
    ok, msg = validation.split_report({"train": extra}, HEART)
    assert not ok and "train" in msg and "18" in msg
    renamed = good.withColumnRenamed("race", "Race")
    ok, msg = validation.split_report({"test": renamed}, HEART)
    assert not ok and "race (categorical)" in msg and "columns" in msg
    label_renamed = good.withColumnRenamed("heart_flag", "label")
    assert validation.split_report({"train": label_renamed}, HEART) == (True, "")
