"""Whole-table jobs over a folder of corpus tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.llm import (
    decontamination,
    fingerprints,
    importance,
    language_id,
    license_scan,
    ngram_join,
    packing,
    quality,
    secret_scan,
    token_counts,
    url_filter,
    warc,
)
from clinrisk.session import read_table

#: Crawl rules: which hosts and paths to allow or block.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url by the crawl rules."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES))))
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


#: What the vocabulary of packed documents has beside its ranks.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), special=SPECIAL_TOKENS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [kind for kind, _, _ in secret_scan.KNOWN_FORMS]

    def of(*wanted: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    known = of(*kinds)
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(secret_scan.listed_spans(known), 256).alias("base_sha256"), secret_scan.listed_spans(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, look every url up and read its records."""
    pages = read_table(spark, tables_dir, "pages")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = warc.write_archive(pages, warc.new_archive_folder(spark), now)
    return warc.read_captures(archive, pages, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark's passages in every document."""
    found = decontamination.judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licence notices in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced form of it."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


#: Documents scored from here on are worth keeping.
GOOD_SCORE = 0.3


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Fit the quality model on the labels outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(quality.fold("doc_id", 5) != 0)
    return quality.train(read_table(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", (quality.fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(quality.fold("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (quality.fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.ambiguous")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents that is most like the benchmark's texts."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                               percent=10, sizes=(1, 1), seed=2024)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and flag those over 1024."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), limit=1024)
