"""Whole-column word splitting for Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are split and dictionary-encoded in one go,
so that costly per-word work (hashing, tokenizing, scoring) runs once per
distinct word of a batch instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; keeps a Python worker's memory flat for any batch size.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` are the words of text i."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word, the same in every process."""
        return hash_strings(self.vocabulary)

    def rows(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_strings(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of every text; null counts as empty.  ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    # White space at either end of a text leaves an empty string there.
    empty = pc.index(encoded.dictionary, "").as_py() if len(encoded.dictionary) else -1
    if empty >= 0:
        at = np.flatnonzero(codes == empty)
        counts -= np.bincount(np.searchsorted(np.cumsum(counts), at, side="right"), minlength=len(counts))
        codes = np.delete(codes, at)
    return Words(codes, np.concatenate(([0], np.cumsum(counts))).astype(np.int64), encoded.dictionary)


def slices(batches: Iterator[pa.RecordBatch], text_column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with up to ``size`` bytes of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that all bits depend on all bits."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))
