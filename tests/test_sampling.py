"""The hashed split is exact, repeatable and independent of partitioning."""

from pyspark.sql import functions as F

from clinrisk.operators import sampling


def _ids(spark, n, parts):
    return spark.range(n).select(F.format_string("id%05d", "id").alias("k")).repartition(parts)


def test_exact_sizes(spark):
    df = _ids(spark, 10, 3)
    out = sampling.train_test_split(df, "k", 42, 0.25)
    assert out.where("split = 'test'").count() == 3
    big = sampling.train_test_split(_ids(spark, 33018, 7), "k", 42, 0.25)
    assert big.where("split = 'test'").count() == 8255


def test_same_split_whatever_the_partitioning(spark):
    a = {r.k for r in sampling.train_test_split(_ids(spark, 5000, 1), "k").where("split='test'").collect()}
    b = {r.k for r in sampling.train_test_split(_ids(spark, 5000, 13), "k").where("split='test'").collect()}
    assert a == b and len(a) == 1250


def test_matches_a_sort(spark):
    df = _ids(spark, 2000, 4)
    rows = sorted(((r.h, r.k) for r in df.select("k", F.md5(F.concat(F.lit("7:"), "k")).alias("h")).collect()))
    expected = {k for _, k in rows[:137]}
    got = {r.k for r in df.where(sampling.in_first("k", 7, sampling.hash_cutoff(df, "k", 7, 137))).collect()}
    assert got == expected


def test_sample_cap(spark):
    assert sampling.sample_cap(_ids(spark, 50, 2), "k", 1000).count() == 50
    assert sampling.sample_cap(_ids(spark, 3000, 5), "k", 1000).count() == 1000


def test_folds_cover_everything(spark):
    out = sampling.kfold_assign(_ids(spark, 1000, 3), "k", 5)
    sizes = {r.fold: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(sizes) == {0, 1, 2, 3, 4} and sum(sizes.values()) == 1000
