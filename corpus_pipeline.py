"""From raw documents to packed training sequences.

Low-quality documents go, one document of each group of near copies stays,
documents that hold benchmark passages go, secrets are blanked out, and what is
left is packed.  Each stage takes (spark, docs, tables folder); its result is
written and read again as the next one's input.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.llm import decontamination, ngram_join, packing, quality, queries, secret_scan
from clinrisk.llm.storage import without_ids
from clinrisk.session import new_run_dir, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents sent to a Python worker at a time.  A worker and its executor hold
#: several batches of whole texts, of which Spark's own 10,000 rows take some 30 MB each.
BATCH_ROWS = 1000


def in_small_batches(stage: Stage) -> Stage:
    """Let the session send at most ``BATCH_ROWS`` documents at a time from this stage on."""
    @functools.wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_CONF)) <= BATCH_ROWS:
            spark.conf.set(BATCH_CONF, BATCH_ROWS)
        return stage(spark, docs, tables_dir)
    return started


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = read_table(spark, tables_dir, "labels").where(quality.fold("doc_id", 5) != 0)
    model = quality.train(docs, labels)
    return quality.score(docs, model, out_col="_score").where(F.col("_score") >= queries.GOOD_SCORE).drop("_score")


@in_small_batches
def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies keep the document with the least id."""
    groups = ngram_join.similar_documents(docs)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"), "doc_id").select(docs.columns)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    judged = decontamination.judge_documents(docs, read_table(spark, tables_dir, "benchmark"))
    return without_ids(docs, judged.where("contaminated").select("doc_id"), "doc_id").select(docs.columns)


@in_small_batches
def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker; all documents stay."""
    found = secret_scan.find_secrets(docs, out_col="_secrets")
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("_secrets")))
    return clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), special=queries.SPECIAL_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    before = spark.conf.get(BATCH_CONF)
    try:
        for name, stage in STAGES:
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_CONF, before)
    return docs
