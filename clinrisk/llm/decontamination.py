"""Find benchmark passages in training documents through a positional index.

The index is dealt by document: a segment holds, for some megabytes of documents,
each word's positions.  To find a window of words, a segment starts from the word
with the fewest positions, shifts them by the word's place in the window, and
keeps those where the next rarest word stands at its own place, and so on.  Most
windows end at once, since one of their words is not in the segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.storage import kept
from clinrisk.llm.wordstream import ALPHANUMERIC, utf8, words

#: Text in one index segment, and benchmark text sent to the executors at a time.
SEGMENT_BYTES = 8 << 20
ITEM_BYTES = 32 << 20

_INDEX = "ids array<long>, first array<long>, terms binary, ends binary, positions binary"
_MATCHES = "segment long, slot int, id long, n_words long, matches array<struct<start:int,stop:int,item:long,exact:boolean>>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stream, bounds = utf8(batch.column(1))
        low = 0
        while low < len(bounds) - 1:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SEGMENT_BYTES, "right")) - 1)
            found = words(stream[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], ALPHANUMERIC)
            order = np.argsort(found.hashes, kind="stable")
            terms, starts = np.unique(found.hashes[order], return_index=True)
            ends = np.append(starts[1:], len(order)).astype(np.uint32) if len(terms) else np.empty(0, np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0).slice(low, high - low).to_pylist()], pa.list_(pa.int64())),
                pa.array([found.first.tolist()], pa.list_(pa.int64())),
                *(pa.array([x.tobytes()], pa.binary()) for x in (terms, ends, order.astype(np.uint32)))],
                ["ids", "first", "terms", "ends", "positions"])
            low = high


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A positional inverted index of all words of all texts, in segments."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return kept(texts.mapInArrow(_segments, _INDEX).withColumn("segment", F.monotonically_increasing_id()))


@dataclass
class Windows:
    """Windows of some benchmark items: places in ``terms`` per window (-1: none)."""

    terms: np.ndarray
    places: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], size: int) -> Windows:
        stream, bounds = utf8(pa.array([text for _, text in items], pa.large_string()))
        found = words(stream, bounds, ALPHANUMERIC)
        terms, place = np.unique(found.hashes, return_inverse=True)
        rows, owners = [], []
        for i, (item, _) in enumerate(items):
            own = place[found.first[i] : found.first[i + 1]]
            for start in range(max(1, len(own) - size + 1) if len(own) else 0):
                row = own[start : start + size]
                rows.append(np.pad(row, (0, size - len(row)), constant_values=-1))
                owners.append(item)
        return cls(terms, np.array(rows, np.int64).reshape(-1, size), np.array(owners, np.int64))


def _postings(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.uint32).astype(np.int64),
            np.frombuffer(row["positions"], np.uint32).astype(np.int64))


def _has(positions: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether any of the sorted positions lies in each range [low, high]."""
    return np.searchsorted(positions, high, "right") > np.searchsorted(positions, low, "left")


def _occurrences(row: dict, windows: Windows, slop: int) -> Iterator[tuple[int, int, int, bool]]:
    """(start, stop, item, exact) of the windows found in one segment."""
    terms, ends, positions = _postings(row)
    if not len(terms) or not len(windows.terms):
        return
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    starts = np.append(0, ends[:-1])
    count = np.append(np.where(terms[at] == windows.terms, (ends - starts)[at], 0), np.iinfo(np.int64).max)  # last: no word
    frequency = count[windows.places]
    first = np.array(row["first"])
    for w in np.flatnonzero(frequency.min(axis=1) > 0):
        size = int((windows.places[w] >= 0).sum())
        order = np.argsort(frequency[w][:size], kind="stable")
        lists = [positions[starts[t] : ends[t]] for t in at[windows.places[w][order]]]
        begin = lists[0] - order[0]
        doc = np.searchsorted(first, lists[0], "right")
        low, high = first[doc - 1], first[np.minimum(doc, len(first) - 1)]
        exact = (begin >= low) & (begin + size <= high)
        near = np.full(len(begin), slop > 0)
        for place, found in zip(order[1:], lists[1:], strict=True):
            exact[exact] = _has(found, begin[exact] + place, begin[exact] + place)
            near[near] = _has(found, np.maximum(low, begin - slop)[near], np.minimum(high, begin + size + slop)[near] - 1)
            if not exact.any() and not near.any():
                break
        item = int(windows.items[w])
        yield from ((int(b), int(b) + size, item, True) for b in begin[exact])
        near &= ~exact
        yield from ((max(int(a), int(b) - slop), min(int(z), int(b) + size + slop), item, False)
                    for a, b, z in zip(low[near], begin[near], high[near], strict=True))


def _merged(found: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int, bool]]:
    """Join overlapping occurrences of windows of one item."""
    out: list[tuple[int, int, int, bool]] = []
    for start, stop, item, exact in sorted(found, key=lambda x: (x[3], x[2], x[0])):
        if out and out[-1][2:] == (item, exact) and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]), item, exact)
        else:
            out.append((start, stop, item, exact))
    return out


def _matched(windows: Windows, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = np.array(row["first"])
                per_doc: dict[int, list] = {}
                for start, stop, item, exact in _occurrences(row, windows, slop):
                    doc = int(np.searchsorted(first, start, "right")) - 1
                    per_doc.setdefault(doc, []).append((start - int(first[doc]), stop - int(first[doc]), item, exact))
                n = len(row["ids"])
                matches = [[dict(zip(("start", "stop", "item", "exact"), m, strict=True)) for m in _merged(per_doc.get(i, []))] for i in range(n)]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("item", pa.int64()), ("exact", pa.bool_())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["segment"]] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(row["ids"], pa.int64()),
                     pa.array(np.diff(first)), pa.array(matches, kind)], ["segment", "slot", "id", "n_words", "matches"])
    return run


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = 13, slop: int = 3) -> DataFrame:
    """One row per indexed document: segment, slot, id, n_words, matches.

    A match is a stretch of the document's words [start, stop) that windows of an
    item cover: exact ones word for word, the others with every word of a window
    within ``slop`` words of its place, in any order.  An item of fewer words than
    ``window`` is one window, one without words none.  Items are sent to the
    executors in blocks of a bounded size, each of which goes over the index once.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item is not null and text is not null")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES) or 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        part = index.mapInArrow(_matched(Windows.of([tuple(r) for r in own], window), slop), _MATCHES)
        found = part if found is None else found.union(part)
    if blocks == 1:
        return found
    return found.groupBy("segment", "slot").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                                F.flatten(F.collect_list("matches")).alias("matches"))


def covered_words(matches: Column) -> Column:
    """How many words the matches cover together."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(matches), start, lambda s, m: F.struct(
        F.greatest(s["to"], m["stop"]).alias("to"),
        (s["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(s["to"], m["start"]))).alias("n")), lambda s: s["n"])


def judge_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    share: int = 20) -> DataFrame:
    """One row per document: ``id_col``, n_words, n_hit, items, near_items, contaminated.

    n_hit counts the words inside exact passages, items lists the benchmark items
    they come from, near_items those found by proximity only.  A document is
    contaminated when at least one word in ``share`` is hit.  Words are runs of
    ASCII letters and digits and all characters beyond ASCII, with A-Z in lower
    case; a null or empty text has none and is clean.  Rows that repeat come back
    as often, and other columns are ignored.
    """
    found = find_passages(build_index(docs, id_col, text_col), items)
    exact = F.filter("matches", lambda m: m["exact"])
    names = F.array_distinct(F.transform(exact, lambda m: m["item"]))
    near = F.array_except(F.transform("matches", lambda m: m["item"]), names)
    counted = found.select(F.col("id").alias(id_col), "n_words", covered_words(exact).alias("n_hit"),
                           names.alias("items"), near.alias("near_items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
