"""Texts as chunks that tokenizers treat independently.

A text is cut before every space that follows a character other than white space.  No
token of a byte-level or sentence-piece vocabulary reaches across such a cut, so a chunk
(about a word) has the same tokens wherever it stands.  Costly work is therefore done once
per distinct chunk and laid out for the texts by array indexing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sieve.llm.words import Words

# Cut nowhere after ASCII white space and control characters, nor after a character whose
# last two bytes could be those of a wider Unicode space; a cut left out changes no token.
_ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_LAST_BYTE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_BYTE_BEFORE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])

# New chunks computed at once, which bounds what tokenizers keep for them.
AT_ONCE = 20_000


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start .. start + count - 1 of every range, one range after another."""
    closed = np.cumsum(counts)
    return np.arange(closed[-1] if len(closed) else 0) + np.repeat(starts - (closed - counts), counts)


def split_chunks(texts: pa.Array) -> Words:
    """The chunks of every text; joined, they are the text again.  A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return Words(np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64), pa.array([], pa.large_string()))
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces > 0]
    before = data[spaces - 1]
    wide = _LAST_BYTE[before] & _BYTE_BEFORE[data[spaces - 2]]
    starts = np.zeros(len(data) + 1, bool)
    starts[spaces[~(_ASCII_SPACE[before] | wide)]] = True
    starts[ends] = True
    cuts = np.flatnonzero(starts)
    buffers = [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers).dictionary_encode()
    return Words(encoded.indices.to_numpy(), np.searchsorted(cuts, ends), encoded.dictionary)


def flattened(lists: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists in one array, and the length of each list."""
    lists = list(lists)
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, lengths.sum()), lengths


class ChunkLists:
    """Integer lists that belong to chunks, each computed once and then remembered up to a bound.

    ``compute`` returns the lists of some chunks as flattened() does.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self.compute, self.most = compute, most
        self.rows: dict[str, int] = {}
        self.flat, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def keep(self, names: list[str]) -> None:
        """Forget all lists but those of ``names``."""
        self.flat, self.ends = self.laid_out(np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names)))
        self.rows = dict(zip(names, range(len(names))))

    def rows_of(self, chunks: Words) -> np.ndarray:
        """Where the list of each chunk is kept, valid until the next call."""
        names = chunks.vocabulary.to_pylist()
        if len(self.rows) > self.most:
            # Most chunks are met only once; those met again are worth their room.
            self.keep([name for name in names if name in self.rows])
        fresh = [name for name in names if name not in self.rows]
        for start in range(0, len(fresh), AT_ONCE):
            part = fresh[start : start + AT_ONCE]
            values, lengths = self.compute(part)
            self.rows.update(zip(part, range(len(self.rows), len(self.rows) + len(part))))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
            self.flat = np.concatenate((self.flat, values))
        return np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names))[chunks.codes]

    def laid_out(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at ``rows`` as one array, and where each of them starts and ends in it."""
        counts = self.ends[rows + 1] - self.ends[rows]
        return self.flat[ranges(self.ends[rows], counts)], np.concatenate(([0], np.cumsum(counts)))
