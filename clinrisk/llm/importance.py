"""Pick documents that resemble a target: importance resampling on hashed n-grams.

A document's weight is the log likelihood ratio of its word n-grams under the
target and under the corpus, both as counts over hashed buckets.  Random noise of
the Gumbel kind added to the weights makes the highest scores a draw without
replacement in proportion to the ratios.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.arrow_words import coded_words, text_slices
from clinrisk.llm.storage import kept

#: What stands between words: every ASCII character that is no letter or digit.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_ngrams(column: pa.Array, sizes: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of ``sizes`` words, and the words per text.

    Runs are pairs of codes: that of the run without its last word, and that word.
    Only distinct runs are spelled out and hashed.
    """
    found = coded_words(column, BETWEEN_WORDS)
    words = [w.encode() for w in found.words.to_pylist()]
    names, codes, starts = words, found.codes, np.arange(len(found.codes))
    owners, hashed = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in range(1, sizes[1] + 1):
        if size > 1:
            inside = starts + size - 1 < len(found.codes)
            inside[inside] = found.owner[starts[inside] + size - 1] == found.owner[starts[inside]]
            starts = starts[inside]
            pairs, codes = np.unique(codes[inside] * len(words) + found.codes[starts + size - 1], return_inverse=True)
            names = [names[p // len(words)] + b" " + words[p % len(words)] for p in pairs.tolist()]
        if size >= sizes[0]:
            crc = np.fromiter((zlib.crc32(name) % buckets for name in names), np.int64, len(names))
            owners.append(found.owner[starts])
            hashed.append(crc[codes])
    return np.concatenate(owners), np.concatenate(hashed), np.bincount(found.owner, minlength=len(column))


def bucket_counts(texts: DataFrame, text_col: str, sizes: tuple[int, int], buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                total += np.bincount(hashed_ngrams(part.column(0), sizes, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's log likelihood ratio in thousandths, each count raised by one."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(corpus)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(gains: np.ndarray, sizes: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                owner, bucket, words = hashed_ngrams(part.column(1), sizes, len(gains))
                weight = np.zeros(part.num_rows, np.int64)
                if len(owner):
                    order = np.argsort(owner, kind="stable")
                    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
                    weight[owner[order][first]] = np.add.reduceat(gains.take(bucket[order]), first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words.astype(np.int64)), pa.array(np.bincount(owner, minlength=part.num_rows).astype(np.int64)),
                     pa.array(weight)], ["id", "n_words", "n_features", "weight"])
    return run


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, from 1 in the given order, without bringing the rows together.

    The sort deals rows into ranges; a row's rank is its place in its range plus
    the sizes of the ranges before it.
    """
    placed = kept(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = dict(zip((p for p, _ in sizes), np.cumsum([0] + [n for _, n in sizes]).tolist()))
    starts = placed.sparkSession.createDataFrame(list(before.items()), "_part long, _before long")
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        "rank", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_place", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
             sizes: tuple[int, int] = (1, 2), buckets: int = 10_000, least_words: int = 20, seed: int = 0) -> DataFrame:
    """One row per document: ``id_col``, n_features, weight, score, rank.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with
    A-Z in lower case; features are all runs of ``sizes`` words.  ``percent`` of the
    documents with ``least_words`` or more are drawn, those of the highest scores,
    ties to the smaller id; ``rank`` is their place, null for all others.  The draw
    depends on nothing but texts, ids and ``seed``.

    A null or empty text has no feature, weight 0 and is never drawn.  Repeated
    rows are documents of their own; an empty target or corpus is no error; other
    columns are ignored.
    """
    gains = log_gains(bucket_counts(docs, text_col, sizes, buckets), bucket_counts(target, text_col, sizes, buckets))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    weighed = texts.mapInArrow(_weighed(gains, sizes), "id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    scored = kept(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    long_enough = F.col("n_words") >= least_words
    eligible = ranked(scored.where(long_enough), F.desc("score"), F.asc("id"))
    drawn = percent * scored.where(long_enough).count() // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return eligible.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
