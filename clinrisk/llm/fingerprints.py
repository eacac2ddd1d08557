"""Similarity digests of documents from their most improbable byte windows.

Every window of a text has an entropy, and how rare that entropy is in the whole
corpus ranks the window.  Within each stretch of neighbouring windows the rarest
gets a vote; windows with enough votes are the text's features.  They go into a
chain of small Bloom filters, and two digests are as alike as the bits of their
filters overlap beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.wordstream import mix, utf8

WINDOW = 32
#: Entropy is told apart in so many steps; below this one (about 1 bit) a window
#: is mere repetition and is chosen last.
LEVELS = 512
REPETITIVE = LEVELS // 5
#: Windows that compete for one vote, and the votes that make a feature.
STRETCH = 64
VOTES = 12
#: A text with few windows to choose from also has all its windows of this many bytes
#: as features, so that a change leaves most of them.  Texts up to twice as long as
#: those that get few votes have them too, as an edit can change a text's length.
SMALL_WINDOW = 8
SMALL_TEXT = WINDOW + 4 * STRETCH
FILTER_BITS = 2048
FILTER_FEATURES = 128
PROBES = 5
SLICE_BYTES = 1 << 18
#: Text that is put in order together.
BUCKET_BYTES = 4 << 20

_WEIGHT = np.array([round(1024 * k * math.log2(k)) if k else 0 for k in range(WINDOW + 1)], np.int64)
_STEP = np.diff(_WEIGHT).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level, 0 to LEVELS - 1, of every full window of a byte stream.

    A window's entropy follows from the sum of ``count * log2(count)`` over its
    byte values.  One step to the right adds a byte and drops one, which changes
    the sum by amounts that depend on how often these two occur close by.
    """
    out = []
    for low in range(0, len(data) - WINDOW + 1, SLICE_BYTES):
        part = data[low : low + SLICE_BYTES + WINDOW - 1]
        before, after = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
        for lag in range(1, WINDOW):
            same = (part[lag:] == part[:-lag]).view(np.uint8)
            before[lag:] += same
            after[:-lag] += same
        added, dropped = np.cumsum(_STEP[before]), np.cumsum(_STEP[after])
        total = added[WINDOW - 1 :].copy()
        total[1:] -= dropped[: len(total) - 1]
        out.append(((int(_WEIGHT[WINDOW]) - total) * (LEVELS - 1) // int(_WEIGHT[WINDOW])).astype(np.int16))
    return np.concatenate(out) if out else np.empty(0, np.int16)


def _owned(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each text the number of places where ``width`` bytes fit."""
    return np.maximum(0, np.diff(bounds) - width + 1)


def _level_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, size = np.zeros(LEVELS, np.int64), 0
    for batch in batches:
        data, bounds = utf8(batch.column(0))
        levels = entropy_levels(data)
        inside = np.zeros(len(levels) + 1, np.int8)
        places = _owned(bounds, WINDOW)
        np.add.at(inside, bounds[:-1][places > 0], 1)
        np.add.at(inside, (bounds[:-1] + places)[places > 0], -1)
        total += np.bincount(levels[np.cumsum(inside[:-1]) > 0], minlength=LEVELS)
        size += len(data)
    yield pa.RecordBatch.from_arrays([pa.array(range(-1, LEVELS)), pa.array([size, *total.tolist()])], ["level", "n"])


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank entropy levels, the rarest in the corpus first and repetition last."""
    order = np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) < REPETITIVE))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def _hashed(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes, a multiple of 8, from each start."""
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts] if len(starts) else np.empty((0, width), np.uint8)
    hashes = np.zeros(len(starts), np.uint64)
    for word in np.ascontiguousarray(rows).view(np.uint64).T:
        hashes = mix(hashes * np.uint64(31) + word)
    return hashes


def _features(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """Hashes of each text's features.  A text shorter than a small window is its own."""
    key = (ranks[entropy_levels(data)] << 40) + np.arange(max(0, len(data) - WINDOW + 1))
    least, width = key, 1
    while width < STRETCH and len(least) > width:  # the least of each stretch, by doubling
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    places = _owned(bounds, WINDOW)
    votes = np.zeros(len(key), np.int32)
    starts = np.repeat(bounds[:-1], np.maximum(0, places - STRETCH + 1))
    if len(starts):
        runs = np.maximum(0, places - STRETCH + 1)
        starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(runs) - runs, runs)
        votes = np.bincount(least[starts] & ((1 << 40) - 1), minlength=len(key))
    for i in np.flatnonzero((places > 0) & (places < 2 * STRETCH)):  # too short for many votes: the rarest window counts
        own = key[bounds[i] : bounds[i] + places[i]]
        votes[int(own.min()) & ((1 << 40) - 1)] = VOTES
    chosen = np.flatnonzero(votes >= VOTES)
    hashes = _hashed(data, chosen, WINDOW)
    cut = np.searchsorted(chosen, bounds)
    out = []
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        own = hashes[cut[i] : cut[i + 1]]
        if SMALL_WINDOW <= end - start < SMALL_TEXT:
            own = np.append(own, _hashed(data, np.arange(start, end - SMALL_WINDOW + 1), SMALL_WINDOW))
        elif start < end < start + SMALL_WINDOW:
            own = np.frombuffer(hashlib.blake2b(data[start:end].tobytes(), digest_size=8).digest(), np.uint64)
        out.append(own)
    return out


def _filters(features: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters, one row each, as bytes."""
    rows = math.ceil(len(features) / FILTER_FEATURES)
    bits = np.zeros((rows, FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for probe in range(PROBES):
        bits[row, (features >> np.uint64(11 * probe)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(bits, axis=1)


def digests(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """The filters of each text; an empty text has none."""
    return [_filters(f) for f in _features(*utf8(pa.array(texts, pa.large_string())), ranks)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, from 0 to 1: each filter of the shorter one is
    held against its best match.  Two empty digests are alike, one is not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    a, b = a.view(np.uint64), b.view(np.uint64)
    size_a, size_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for row, size in zip(a, size_a, strict=True):
        chance = size * size_b / FILTER_BITS
        both = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        total += size * max(0.0, float(((both - chance) / (np.minimum(size, size_b) - chance)).max()))
    return min(1.0, total / float(size_a.sum()))


def printed(digest: np.ndarray) -> str:
    return f"{len(digest)}:{base64.b64encode(digest.tobytes()).decode()}"


def edited(text: str, other: str) -> str:
    """The text with its latter half replaced by the other's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compared(ranks: np.ndarray):
    """Rows come sorted by bucket and place; each is held against the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for low in range(0, len(batch), 1000):
                rows = held + batch.slice(low, 1000).to_pylist()
                held = rows[-1:]
                yield _rows(rows, ranks)
    return run


def _rows(rows: list[dict], ranks: np.ndarray) -> pa.RecordBatch:
    pairs = [i for i in range(len(rows) - 1) if not rows[i]["guest"]]
    texts = [r["text"] or "" for r in rows]
    changed = [edited(texts[i], texts[i + 1]) for i in pairs]
    own, new = digests(texts, ranks), digests(changed, ranks)
    out = [(rows[i]["id"], len(texts[i]), hashlib.sha256(text.encode()).hexdigest(), printed(own[i]), printed(digest),
            likeness(own[i], digest), likeness(own[i], own[i + 1])) for i, text, digest in zip(pairs, changed, new, strict=True)]
    columns = list(zip(*out, strict=True)) or [()] * 7
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _bucket_of(cuts: list[int]):
    @F.pandas_udf("int")
    def bucket(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, "right"))
    return bucket


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it: ``id_col``, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.

    The edit replaces the latter half of a text by the beginning of the next
    document's, going down by id; after the last comes the first.  near_edited and
    near_next are the likeness of a text to its edited form and to that document.
    A null text is empty.  Rows without id are left out, rows that share an id
    follow each other by text, and other columns are ignored.

    Documents are dealt into ranges of ids, so a text is shuffled once.  The first
    document of each range also visits the range before it.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = {r["level"]: r["n"] for r in texts.select("text").mapInArrow(_level_counts, "level long, n long")
              .groupBy("level").agg(F.sum("n").alias("n")).collect()}  # LEVELS + 1 rows
    ranks = rarity_ranks(np.array([counts.get(i, 0) for i in range(LEVELS)]))
    buckets = math.ceil(counts.get(-1, 0) / BUCKET_BYTES) or 1
    cuts = []
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(texts.agg(F.percentile_approx("id", shares, 100 * buckets)).first()[0]))
    placed = texts.withColumn("bucket", _bucket_of(cuts)("id"))
    firsts = sorted(tuple(r) for r in placed.select("id", "bucket").groupBy("bucket").agg(F.max("id")).collect())  # one per range
    visits = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    guests = placed.where(F.col("id").isin(list(visits))).withColumn("bucket", F.element_at(F.create_map(
        *(F.lit(x).cast(kind) for pair in visits.items() for x, kind in zip(pair, ("long", "int"), strict=True))), F.col("id"))) if visits else placed
    every = placed.withColumn("guest", F.lit(False)).union(guests.withColumn("guest", F.lit(True)))
    order = ["bucket", "guest", F.desc("id"), "text"]
    return every.repartition("bucket").sortWithinPartitions(*order).select("id", "text", "guest").mapInArrow(
        _compared(ranks), "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ).withColumnRenamed("id", id_col)
