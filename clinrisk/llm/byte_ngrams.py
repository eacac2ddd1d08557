"""Hashed n-grams of bytes, the features of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clinrisk.llm.wordstream import utf8

BITS = 18
#: Places for all codes, those for repetition included.
SIZE = (1 << BITS) + 1024


def codes(data: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    """A hash of BITS bits for each n-gram of the given orders."""
    out = []
    for order in orders:
        n = len(data) - order + 1
        if n <= 0:
            continue
        code = np.full(n, order, np.uint32)
        for k in range(order):
            code = code * np.uint32(0x01000193) + data[k : n + k]
        out.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out).astype(np.int32) if out else np.empty(0, np.int32)


def distinct(found: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """The distinct codes; ``stamp`` is scratch space of 2**BITS places."""
    order = np.arange(len(found), dtype=stamp.dtype)
    stamp[found] = order
    return found[stamp[found] == order]


def repetition(total: int, different: int) -> int:
    """A code for how often the n-grams of a text of that length repeat."""
    return 16 * min(63, int(np.log2(total))) + min(15, int(2 * np.log2(total / different)))


def of_texts(column: pa.Array, orders: tuple[int, ...], repeats: bool = False) -> Iterator[np.ndarray]:
    """The distinct codes of each text of an Arrow column; null counts as empty.

    With ``repeats`` a further code, out of the range of the others, says how much
    the text repeats itself.
    """
    data, bounds = utf8(column)
    stamp = np.zeros(1 << BITS, np.int64)
    for low, high in zip(bounds, bounds[1:], strict=False):
        found = codes(data[low:high], orders)
        own = distinct(found, stamp)
        if repeats and len(own):
            own = np.append(own, (1 << BITS) + repetition(len(found), len(own))).astype(np.int32)
        yield own
