"""Pack tokenized documents into sequences of one length, leaving little room.

Bins are filled by minimum slack: each takes the longest piece left and, by a
subset-sum bitset over the lengths available, the fullest combination that fits
beside it.  That combination is then removed, as many times over as the supply
lasts.  Which pieces fit together depends on their lengths alone, so the search
runs over the counts per length, at most one for each length however many
documents there are, and Spark deals the pieces into the places found.
"""

from __future__ import annotations

import base64
import math
import zlib
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.llm.storage import kept

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task numbers at a time.
RANKED_TOGETHER = 200_000


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """A byte-level tokenizer from its rank file, with the ids of special strings."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))


def cut_points(total: int, length: int) -> list[int]:
    """Where a document of ``total`` tokens is cut: only the first piece may be short."""
    if total <= length:
        return [0, total]
    return [0, *range(total % length or length, total + 1, length)]


def _pieces(ranks_path: str, length: int, end_id: int, special: tuple[tuple[str, int], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(ranks_path, special)

        def encode(text: str) -> list[int]:
            if any(mark in text for mark, _ in special):
                return encoding.encode(text, allowed_special="all")
            return encoding.encode_ordinary(text)

        for batch in batches:
            ids, pieces, starts, lengths, sums = [], [], [], [], []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = array("I", encode(text.as_py() or ""))
                tokens.append(end_id)
                cuts = cut_points(len(tokens), length)
                data = memoryview(tokens)
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    ids.append(id_)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(data[a:b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest(supply: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best.

    ``reach`` has bit s set when some combination sums to s.  A length that is
    there c times is added in groups of 1, 2, 4, ... so that few steps cover
    every number of uses.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in supply if x <= room), reverse=True):
        left, group = min(supply[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << (group * length)) & mask
            left, group = left - group, 2 * group
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= group * length
            used[length] = used.get(length, 0) + group
    return used


def fill_bins(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces per length, as (length, first piece, pieces per
    bin, first bin, offset): the pieces of a length are numbered from 0, and from
    ``first piece`` on they fill bins of one pattern."""
    supply, taken, places, bins = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while supply:
        longest = max(supply)
        rest = supply | {longest: supply[longest] - 1}
        used = fullest({k: n for k, n in rest.items() if n}, size - longest)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(supply[k] // n for k, n in used.items()), 0
        for length, n in used.items():
            places.append((length, taken[length], n, bins, offset))
            offset += n * length
            taken[length] += n * times
            supply[length] -= n * times
            if not supply[length]:
                del supply[length]
        bins += times
    return sorted(places)


def _placed(places: list[tuple[int, int, int, int, int]]):
    """Look up each piece's bin and offset from its length and number."""
    length, first, per_bin, first_bin, offset = (np.array(x, np.int64) for x in zip(*places, strict=True)) if places else [np.zeros(1, np.int64)] * 5
    keys = (length << 44) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (size << 44) + rank, "right") - 1
            step, slot = np.divmod(rank - first[at], per_bin[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_bin[at] + step), pa.array(offset[at] + slot * size)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, end_id: int = 0, special: Mapping[str, int] | None = None) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its text's token ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Only documents longer than ``length`` are cut.  Pieces lie
    in their sequence without gaps from offset 0.  Rows that repeat are packed as
    often as they occur, columns other than the two named are ignored, and an
    empty table gives no piece.  ``special`` strings inside texts become their one
    id; without it they are plain text.  ``ranks_path`` must be readable on every executor.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = kept(texts.mapInArrow(_pieces(ranks_path, length, end_id, tuple((special or {}).items())),
                                   "id long, piece int, start long, length long, ids_crc32 long"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one per length
    spread = math.ceil(sum(counts.values()) / RANKED_TOGETHER) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("number", number).join(first, ["length", "part"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number") - 1).alias("rank"))
    return ranked.mapInArrow(_placed(fill_bins(counts, length)),
                             "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
                             ).withColumnRenamed("id", id_col)
