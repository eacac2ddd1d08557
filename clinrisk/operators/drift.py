"""How far the values of each feature have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.functions import CSV_NULL_TOKENS, nan_to_null, null_if_in
from clinrisk.operators.ordering import running_totals_before


def _value_counts(df: DataFrame, by: dict[str, Column], numeric, categorical) -> DataFrame:
    """(by, feature, x, level, n): rows per value; x and level are null where it is missing."""
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = [F.struct(F.lit(c).alias("feature"), (nan_to_null(F.col(c).cast("double")) + 0.0).alias("x"), no_text.alias("level"))
              for c in numeric]
    values += [F.struct(F.lit(c).alias("feature"), no_number.alias("x"), null_if_in(c, CSV_NULL_TOKENS).alias("level"))
               for c in categorical]
    keys = [column.alias(name) for name, column in by.items()]
    return df.select(*keys, F.inline(F.array(*values))).groupBy(*by, "feature", "x", "level").agg(F.count(F.lit(1)).alias("n"))


def _totals(counts: DataFrame, by, rows: str, present: str) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("n").alias(rows), F.coalesce(
        F.sum(F.when(F.coalesce(F.col("x").cast("string"), "level").isNotNull(), F.col("n"))), F.lit(0)).alias(present))


def feature_drift(requests: DataFrame, training: DataFrame, received: str, numeric, categorical) -> DataFrame:
    """Drift per calendar month of ``received`` and feature.

    ``drift`` compares the present values of a month with those of ``training``:
    for numbers it is the largest difference between the two cumulative shares,
    for texts half the summed difference between the shares of the levels.  It is
    null when a side has no value.  Missing are nulls, NaN and the texts that
    stand for null in CSV files.
    """
    month = {"month": F.trunc(F.col(received), "MM").cast("date")}
    new = _value_counts(requests, month, numeric, categorical)
    old = _value_counts(training, {}, numeric, categorical)
    new_totals, old_totals = _totals(new, ["month", "feature"], "requests", "n_new"), _totals(old, ["feature"], "rows", "n_old")

    # Between two values of a month only the training share moves, and only up.  So
    # the largest gap is found at or right below a value that the month has.
    numbers = new.where("x is not null").select("month", "feature", "x", "n")
    at_values = old.where("x is not null").select("feature", "x", F.col("n").alias("o")).unionByName(
        numbers.select("feature", "x", F.lit(0).cast("long").alias("o"))).groupBy("feature", "x").agg(F.sum("o").alias("o"))
    training_share = running_totals_before(at_values, "x", ["o"], ["feature"])
    sides = running_totals_before(numbers, "x", ["n"], ["month", "feature"]).join(training_share, ["feature", "x"]).join(
        new_totals, ["month", "feature"]).join(old_totals, "feature")

    def gap(new_count: Column, old_count: Column) -> Column:
        return F.abs(F.try_divide(new_count, F.col("n_new")) - F.try_divide(old_count, F.col("n_old")))

    below = gap(F.col("n_before"), F.col("o_before"))
    upto = gap(F.col("n_before") + F.col("n"), F.col("o_before") + F.col("o"))
    number_drift = sides.groupBy("month", "feature").agg(F.max(F.greatest(below, upto)).alias("drift"))

    # Levels that only the training rows have add what the shared ones leave of their share.
    levels = new.where("level is not null").select("month", "feature", "level", "n").join(
        old.where("level is not null").select("feature", "level", F.col("n").alias("o")), ["feature", "level"], "left").join(
        new_totals, ["month", "feature"]).join(old_totals, "feature")
    shared = F.coalesce(F.col("o"), F.lit(0))
    level_drift = levels.groupBy("month", "feature").agg(
        ((F.sum(gap(F.col("n"), shared)) + 1 - F.try_divide(F.sum(shared), F.max("n_old"))) / 2).alias("drift"))

    return new_totals.join(old_totals, "feature", "left").join(number_drift.unionByName(level_drift), ["month", "feature"], "left").select(
        "month", "feature", "requests", (1 - F.col("n_new") / F.col("requests")).alias("missing_share"),
        (1 - F.col("n_old") / F.col("rows")).alias("training_missing_share"),
        F.when((F.col("n_new") > 0) & (F.col("n_old") > 0), F.least(F.col("drift"), F.lit(1.0))).alias("drift"))
