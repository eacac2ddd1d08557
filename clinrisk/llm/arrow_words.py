"""Words of whole Arrow text columns as codes into a list of distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20


@dataclass
class CodedWords:
    """``words`` are the distinct words; word k of the column is ``words[codes[k]]``
    and stands in text ``owner[k]``."""

    words: pa.Array
    codes: np.ndarray
    owner: np.ndarray


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges that hold about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def coded_words(column: pa.Array, between: str) -> CodedWords:
    """Lower-case A-Z and cut each text where the regular expression ``between``
    matches.  A null text has no words."""
    texts = pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])  # the next kernel misreads slices
    texts = pc.ascii_lower(texts)
    parts = pc.split_pattern_regex(texts, pattern=between)
    coded = pc.list_flatten(parts).dictionary_encode()
    codes = coded.indices.to_numpy()
    owner = pc.list_parent_indices(parts).to_numpy()
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # before a leading and after a trailing gap
        real = codes != blank
        codes, owner = codes[real], owner[real]
    return CodedWords(coded.dictionary, codes.astype(np.int64), owner.astype(np.int64))
