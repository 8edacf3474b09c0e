"""Read-only tables from 64-bit hashes to counts, as sorted arrays in shared storage.

The hashes are scrambled and sorted.  Their leading bits say where in the array a hash
belongs (about eight share a place), so only the 32 bits after those are stored: half the
size of whole hashes.  A hash that isn't in the table is taken for one that is with a
chance of about 8 in 2^32, at every table size.

Counts take a byte each.  Rows with a count of 255 or more stand in a second array with
64 bits for each.
"""

from __future__ import annotations

import numpy as np

from sieve.llm.arrays import map_array, store_array
from sieve.llm.words import mix

HASHES_PER_PLACE = 8
WIDE = 255
# Shards are chosen by other bits of a hash; this offset makes places independent of them.
OFFSET = np.uint64(0x9E3779B97F4A7C15)


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, stored rest) of scrambled hashes."""
    place = (hashes >> np.uint64(64 - bits)) if bits else np.zeros(len(hashes), np.uint64)
    return place.astype(np.int64), ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def store_table(folder: str, name: str, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
    """Write distinct ``keys`` and a row of ``counts`` for each; without counts, each counts 1."""
    hashes = mix(keys + OFFSET)
    order = np.argsort(hashes)
    bits = min(32, max(0, len(keys) // HASHES_PER_PLACE).bit_length())
    place, rest = _places(hashes[order], bits)
    store_array(folder, f"{name}-rest", rest)
    starts = np.searchsorted(place, np.arange((1 << bits) + 1))
    store_array(folder, f"{name}-starts", starts.astype(np.uint32 if len(keys) < 1 << 32 else np.int64))
    if counts is not None:
        counts = (counts if counts.ndim == 2 else counts[:, None])[order]
        store_array(folder, f"{name}-counts", np.minimum(counts, WIDE).astype(np.uint8))
        wide = np.flatnonzero((counts >= WIDE).any(axis=1))
        store_array(folder, f"{name}-wide", np.column_stack((wide, counts[wide])).astype(np.int64))


class HashTables:
    """The tables of a folder, mapped into memory when first used."""

    def __init__(self, folder: str):
        self.folder = folder
        self.mapped: dict[str, np.ndarray | None] = {}

    def _array(self, name: str) -> np.ndarray | None:
        if name not in self.mapped:
            try:
                # A plain view of the mapping: indexing a memmap costs more.
                self.mapped[name] = map_array(self.folder, name).view(np.ndarray)
            except FileNotFoundError:
                self.mapped[name] = None
        return self.mapped[name]

    def look_up(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """``width`` counts of each key, zeros where it is missing, also if there is no such table."""
        out = np.zeros((len(keys), width), np.int64)
        rest, starts = self._array(f"{name}-rest"), self._array(f"{name}-starts")
        if rest is None or not len(rest):
            return out
        place, wanted = _places(mix(keys + OFFSET), (len(starts) - 1).bit_length() - 1)
        low, end = starts.take(place).astype(np.int64), starts.take(place + 1).astype(np.int64)
        # Binary search for all keys at once: the first stored rest that isn't below the wanted one.
        for bit in reversed(range(int((end - low).max(initial=0)).bit_length())):
            probe = low + ((1 << bit) - 1)
            below = rest.take(probe, mode="clip") < wanted
            below &= probe < end
            low += below.astype(np.int64) << bit
        hit = np.flatnonzero((low < end) & (rest.take(low, mode="clip") == wanted))
        at = low[hit]
        stored = self._array(f"{name}-counts")
        if stored is None:
            out[hit] = 1
            return out
        found = stored[at].astype(np.int64)
        large = np.flatnonzero((found == WIDE).any(axis=1))
        if len(large):
            wide = self._array(f"{name}-wide")
            found[large] = wide[np.searchsorted(wide[:, 0], at[large]), 1:]
        out[hit] = found
        return out
