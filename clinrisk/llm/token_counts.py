"""Token counts by byte-pair merging, without making any token.

A text's count is the number of its bytes less the number of merges.  Merges are
found piece by piece: a heap yields the adjacent pair of lowest rank, a linked
list joins its two halves, and new neighbours go back to the heap.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces up to this length are remembered, so many of them per task.
REMEMBERED_CHARS, REMEMBERED_PIECES = 40, 500_000
#: Texts from this length on are cut lazily, to hold few pieces at a time.
LONG_TEXT = 4_000_000


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger(dict):
    """Token counts of pieces; missing ones are worked out on first use."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        model, cutting, added = held["model"], held["pre_tokenizer"] or {}, held["added_tokens"]
        plain = (model["type"] == "BPE" and not model.get("ignore_merges") and not held["normalizer"]
                 and not model.get("end_of_word_suffix") and not model.get("continuing_subword_prefix")
                 and cutting.get("type") == "ByteLevel" and not cutting["add_prefix_space"] and cutting.get("use_regex", True))
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} holds no plain byte-level pair vocabulary")
        ids = model["vocab"]
        self.first = [ids[s] for s in _byte_symbols()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        marks = sorted((t["content"] for t in added), key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, marks))) if marks else None

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece.encode())
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def merged(self, data: bytes) -> int:
        """How many symbols are left of ``data`` when no pair can be merged.

        A heap entry is a pair's rank times the size plus its place.
        """
        ranks, joined = self.ranks, self.joined
        symbols = [self.first[b] for b in data]
        size = len(symbols)
        heap = [ranks[pair] * size + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        if not heap:
            return size
        heapq.heapify(heap)
        symbols.append(-1)  # ends the list and is in no pair
        left, right = list(range(-1, size)), list(range(1, size + 2))
        merges = 0
        while heap:
            rank, at = divmod(heapq.heappop(heap), size)
            after = right[at]
            if ranks.get((symbols[at], symbols[after])) != rank:
                continue  # one of the two has been merged with another since
            merges += 1
            symbols[at], symbols[after] = joined[rank], -1
            right[at] = after = right[after]
            left[after] = at
            for one, two in ((left[at], at), (at, after)):
                if one >= 0 and (pair := (symbols[one], symbols[two])) in ranks:
                    heapq.heappush(heap, ranks[pair] * size + one)
        return size - merges

    def _plain(self, text: str) -> int:
        if len(text) < LONG_TEXT:
            return sum(map(self.__getitem__, PIECES.findall(text)))
        return sum(self[m.group()] for m in PIECES.finditer(text))

    def count(self, text: str) -> int:
        """Tokens of a text; each special string of the vocabulary is one."""
        if self.marks is None:
            return self._plain(text)
        total = at = 0
        for mark in self.marks.finditer(text):
            total += self._plain(text[at : mark.start()]) + 1
            at = mark.end()
        return total + self._plain(text[at:] if at else text)


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    return PairMerger(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_bytes, n_tokens, over_limit.

    ``tokenizer_path`` is a byte-level pair vocabulary in the JSON form of the
    tokenizers library, readable on every machine.  No tokens for begin or end are
    added; special strings inside a text count as one token.  A null or empty text
    has 0 tokens, repeated rows come back as often as they came in, and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = merger(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = pa.array((counts.count(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens],
                                             ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
