"""CSV round trips, JSON exports, document appends, the checked extract load and
the keyed table."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from clinrisk.operators.merging import max_per_key
from clinrisk.sources import clinical, csv, documents
from clinrisk.sources.documents import read_json_export
from clinrisk.sources.keyed_table import merge_by_key, merge_partitions, read_rows

# Made-up rows for the test, with text that is hard for CSV.
ODD_ROWS = [
    ("a", 'say "hi", then leave', 1.5, 3),
    ("b", "", float("nan"), None),
    ("c", " ", None, 7),
    ("d", "line one\nline two", -0.25, 0),
    ("e", None, 1e-300, -5),
    ("f", "NA", 2.0, 1),
]
SCHEMA = "k string, t string, x double, n int"


def test_csv_round_trip_keeps_text_and_types(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    csv.write_csv(df, f"{scratch}/out")
    csv.write_csv(df, f"{scratch}/out")
    back = {r.k: r for r in csv.cast_by_name(csv.read_csv_text(spark, f"{scratch}/out"), csv.schema_types(df)).collect()}
    assert len(back) == len(ODD_ROWS)
    for k, t, x, n in ODD_ROWS:
        r = back[k]
        assert r.t == t
        assert r.n == n
        assert (r.x is None) if (x is None or math.isnan(x)) else r.x == x


def test_csv_tokens_become_null(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    csv.write_csv(df, f"{scratch}/out")
    back = {r.k: r.t for r in csv.read_csv_typed(spark, f"{scratch}/out", {"x": "double", "n": "int"}).collect()}
    assert back["b"] is None and back["f"] is None and back["c"] == " "


def test_append_twice_gives_new_ids(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    path = f"{scratch}/collection"
    first = documents.append_documents(spark, rows, path)
    second = documents.append_documents(spark, rows, path)
    all_docs = documents.read_collection(spark, path)
    ids = [r._id for r in all_docs.collect()]
    assert all_docs.count() == 6 and len(set(ids)) == 6
    assert all(len(i) == 24 and all(ch in "0123456789abcdef" for ch in i) for i in ids)
    assert sorted(tuple(r) for r in first.drop("_id").collect()) == sorted(tuple(r) for r in rows.collect())
    assert second.count() == 3


def test_json_collection_ids_are_flattened(spark, scratch):
    path = f"{scratch}/docs.json"
    spark.createDataFrame([('{"_id": {"$oid": "abc"}, "v": 1}',)], "value string").coalesce(1).write.text(path)
    assert documents.read_collection(spark, path, "json").first()._id == "abc"


def test_declared_schema_check(spark):
    ok = spark.createDataFrame([(1, "F", 50, 2130, "2008 - 2010", None, "extra")],
                               "subject_id bigint, gender string, anchor_age int, anchor_year int, "
                               "anchor_year_group string, dod timestamp_ntz, more string")
    assert clinical.check_declared(ok, clinical.DECLARED_SCHEMAS["patients"], "patients").columns[-1] == "dod"
    with pytest.raises(clinical.SchemaMismatchError, match="patients: column 'dod' is missing"):
        clinical.check_declared(ok.drop("dod"), clinical.DECLARED_SCHEMAS["patients"], "patients")
    with pytest.raises(clinical.SchemaMismatchError, match="anchor_age"):
        clinical.check_declared(ok.withColumn("anchor_age", F.col("anchor_age").cast("string")),
                                clinical.DECLARED_SCHEMAS["patients"], "patients")


def test_extract_load_overwrites(spark, sf0001, scratch):
    first = {r.table_name: r for r in clinical.load_extract(spark, sf0001, scratch).collect()}
    second = {r.table_name: r for r in clinical.load_extract(spark, sf0001, scratch).collect()}
    assert first == second and all(r.rows_read == r.rows_written for r in first.values())


def _largest(rows):
    return max_per_key(rows, ["k"], ["v"])


def test_merge_rewrites_only_the_buckets_of_new_keys(spark, scratch):
    table = f"{scratch}/t"
    merge_by_key(spark.range(100).selectExpr("id AS k", "id AS v"), table, ["k"], _largest, buckets=8)
    before = set(read_rows(spark, table, "k long, v long").inputFiles())
    merge_by_key(spark.createDataFrame([(3, 500), (3, 400)], "k long, v long"), table, ["k"], _largest, buckets=8)
    after = read_rows(spark, table, "k long, v long")
    assert len(set(after.inputFiles()) - before) == 1 and len(before - set(after.inputFiles())) == 1
    assert {r.k: r.v for r in after.collect()} == {k: k for k in range(100)} | {3: 500}


def test_merge_of_no_rows_and_of_the_same_rows(spark, scratch):
    table, rows = f"{scratch}/t", spark.createDataFrame([(1, 5), (None, 7)], "k long, v long")
    merge_by_key(rows.limit(0), table, ["k"], _largest)
    assert read_rows(spark, table, rows.schema).count() == 0
    for updates in (rows, rows, rows.limit(0)):
        merge_by_key(updates, table, ["k"], _largest)
        assert sorted(read_rows(spark, table, rows.schema).select("v").collect()) == [(5,), (7,)]


def test_merge_keeps_rows_without_partition_value_once(spark, scratch):
    table, rows = f"{scratch}/t", spark.createDataFrame([("2020-01-01", 1), (None, 2)], "day string, v long")
    for _ in range(2):
        merge_partitions(rows, table, "date", F.to_date("day"), lambda every: every.distinct())
    assert sorted(read_rows(spark, table, rows.schema, "date", "date").select("v").collect()) == [(1,), (2,)]


def test_json_export_binds_by_name_and_unwraps_numbers(spark, scratch):
    # Made-up documents: fields in any order, wrapped numbers, a missing field.
    lines = ['{"x": {"$numberDouble": "-Infinity"}, "_id": {"$oid": "a1"}, "t": "two\\nlines \\"q\\""}',
             '{"_id": {"$oid": "b2"}, "x": 1.5, "n": {"$numberInt": "7"}}', '{"_id": "c3", "x": {"$numberDouble": "NaN"}, "n": 8}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/export")
    types = {"_id": "string", "t": "string", "x": "double", "n": "int", "never": "string"}
    rows = {r["_id"]: tuple(r)[1:] for r in read_json_export(spark, f"{scratch}/export", types).collect()}
    assert rows["a1"] == ('two\nlines "q"', float("-inf"), None, None)
    assert rows["b2"] == (None, 1.5, 7, None)
    assert math.isnan(rows["c3"][1]) and rows["c3"][2] == 8
