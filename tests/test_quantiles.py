"""Distributed quantiles equal the exact percentile aggregate."""

import pytest
from pyspark.sql import functions as F

from clinrisk.operators.quantiles import grouped_quantiles, quantile_values

P = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 1999, 2001, 30_000])
def test_quantiles_equal_the_exact_aggregate(spark, rows):
    df = spark.range(rows).select(
        F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("many"), (F.col("id") % 3).cast("double").alias("ties"),
        F.when(F.col("id") % 2 == 0, F.exp(F.col("id") % 97)).alias("gaps"), F.lit(None).cast("double").alias("none"))
    got, n = quantile_values(df, {c: F.col(c) for c in df.columns}, P)
    assert n == rows and got.pop("none") is None
    assert got == {c: pytest.approx(df.agg(F.percentile(c, P)).first()[0], rel=1e-12) for c in got}


def test_quantiles_per_key(spark):
    df = spark.range(9000).select(F.when(F.col("id") < 6000, 0).otherwise(F.col("id") % 50).alias("k"), F.sin("id").alias("x"))
    got = {r.k: r.q for r in grouped_quantiles(df, ["k"], P).collect()}
    assert got == {r.k: pytest.approx(r.q, rel=1e-12) for r in df.groupBy("k").agg(F.percentile("x", P).alias("q")).collect()}
