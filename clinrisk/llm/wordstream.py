"""Hashes of all words of many texts at once, as numpy arrays.

Texts arrive as one Arrow column.  Its UTF-8 bytes are handled as a single
stream, so no Python string is made and the cost per text is small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Odd multiplier of the positional byte hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space: space and 0x09 to 0x0D.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[0x41:0x5B] += np.uint64(0x20)
    return mix(codes + np.uint64(0x51ED270B))


_FOLDED, _PLAIN = _byte_values(True), _byte_values(False)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) and the n + 1 bounds of its texts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    stream = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return stream, bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch: a hash and first byte for each, and for text ``i`` the
    words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def words(stream: np.ndarray, bounds: np.ndarray, inside: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash the maximal runs of ``inside`` bytes within each text.

    ``fold_case`` hashes A-Z as a-z.  The stream is worked through in slices
    that end between words, so memory stays near a few slices plus the result.
    """
    values = _FOLDED if fold_case else _PLAIN
    hashes, starts = [], []
    at, end = 0, len(stream)
    while at < end:
        to = min(end, at + SLICE_BYTES)
        while to < end and inside[stream[to - 1]] and inside[stream[to]]:
            gap = np.flatnonzero(~inside[stream[to : to + SLICE_BYTES]])
            to = to + int(gap[0]) if len(gap) else min(end, to + SLICE_BYTES)
        piece = stream[at:to]
        word = np.zeros(len(piece) + 1, dtype=bool)
        word[:-1] = inside[piece]
        change = np.empty(len(piece) + 1, dtype=bool)
        change[0] = word[0]
        np.not_equal(word[1:], word[:-1], out=change[1:])
        cuts = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to, "left")] - at
        cuts = cuts[word[cuts] & word[cuts - 1]] if len(cuts) else cuts  # a text ends and the next begins inside a run
        edges = np.flatnonzero(change)
        if len(cuts):
            cuts = np.unique(cuts)
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        begin, stop = edges[0::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * _powers(_INVERSE, len(piece) + 1)[begin]))
        starts.append(begin + at)
        at = to
    all_starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    all_hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    return Words(all_hashes, all_starts, np.searchsorted(all_starts, bounds))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive word hashes."""
    total = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        salt = np.uint64((0xD6E8FEB86659FD93 * (2 * k + 1)) % (1 << 64))
        total += mix(hashes[k : len(hashes) - n + 1 + k] + salt) if len(total) else total
    return mix(total)
