"""Cleaning steps on small hand-checked tables."""

import math

import pytest
from pyspark.sql import functions as F

from clinrisk.operators import cleaning


def test_store_marker_is_exact(spark):
    df = spark.createDataFrame([("na", 1.0), ("NA", float("nan")), ("banana", 2.0), (" na", None)], "s string, d double")
    out = [tuple(r) for r in cleaning.null_sentinels(df).collect()]
    assert out == [(None, 1.0), ("NA", None), ("banana", 2.0), (" na", None)]


def test_median_interpolates_and_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    assert cleaning.median_values(df, ["x"]) == {"x": 2.5}
    filled = [r.x for r in cleaning.impute_median(df, ["x"]).collect()]
    assert filled == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5]


def test_median_of_integer_column_is_fractional(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    assert [r.a for r in cleaning.impute_median(df, ["a"]).collect()] == [1.0, 2.0, 1.5]


def test_mode_ties_to_smallest_and_unknown_when_empty(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("c", None), ("b", None), ("a", None), ("c", None),
                                (None, None)], "v string, e string")
    assert cleaning.mode_values(df, ["v", "e"]) == {"v": "a", "e": "Unknown"}


def test_clean_label_parses_trims_and_truncates(spark):
    labels = ["1", "0", "1.0", "0.9", "x", "nan", None, " 1", "2", "-1", "1d", ""]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(labels)], "k string, y string")
    out = {r.k: r.y for r in cleaning.clean_label(df, "y").collect()}
    assert out == {"0": 1, "1": 0, "2": 1, "3": 0, "7": 1, "8": 2, "9": -1}


def test_fences_are_sequential(spark):
    a = [1, 2, 3, 4, 5, 6, 7, 100]
    b = [10, 11, 12, 13, 14, 15, 21, 40]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    kept, steps = cleaning.sequential_fences(df, ["a", "b"])
    assert (steps[0].lower, steps[0].upper) == (-2.5, 11.5)
    assert (steps[1].lower, steps[1].upper) == (7.0, 19.0)
    assert kept.count() == 6
    assert [s.rows_after for s in steps] == [7, 6]


def test_fence_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 7)], "a double")
    kept, steps = cleaning.sequential_fences(df, ["a"])
    assert (steps[0].lower, steps[0].upper) == (-1.0, 7.0)
    assert kept.count() == 5


def test_nulls_leave_or_stay(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "a double")
    assert cleaning.sequential_fences(df, ["a"])[0].count() == 4
    assert cleaning.sequential_fences(df, ["a"], keep_nulls=True)[0].count() == 5


def test_fencing_a_minority_label_erases_it(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(1.0,)], "y double")
    kept, steps = cleaning.sequential_fences(df, ["y"], keep_nulls=True)
    assert (steps[0].lower, steps[0].upper) == (0.0, 0.0)
    assert kept.where(F.col("y") == 1).count() == 0


def test_empty_column_fails_by_name(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    with pytest.raises(cleaning.EmptyColumnError, match="'a'"):
        cleaning.sequential_fences(df, ["a", "b"])
    kept, _ = cleaning.sequential_fences(df, ["a"], keep_nulls=True)
    assert kept.count() == 1


def test_drop_columns_skips_absent(spark):
    df = spark.createDataFrame([(1, 2)], "id int, x int")
    assert cleaning.drop_columns(df, ["id", "_id"]).columns == ["x"]


def test_approx_median_is_a_value(spark):
    df = spark.range(1001).select(F.col("id").cast("double").alias("x"))
    m = cleaning.median_values(df, ["x"], approx=True)["x"]
    assert abs(m - 500) <= 10 and math.isclose(m, round(m))
