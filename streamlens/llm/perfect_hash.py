"""Minimal perfect hashing: maps n distinct keys to 0 .. n - 1 using a few bits per key, without storing the keys.

Implements the bit array cascade of Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets".
A key that hashes to a position without collision sets that bit, and colliding keys move to the next, smaller array.
A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from streamlens.llm.arrays import HASH_BASE, lengths_to_offsets, mix64

# With two cells per key, a lookup probes 1.65 arrays on average.
CELLS_PER_KEY = 2
MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash for each row of a matrix of unsigned integers."""
    hashes = np.full(len(keys), (seed + 1) * HASH_BASE % 2**64, np.uint64)
    for column in keys.T:
        hashes = mix64(hashes ^ column)
    return hashes


class PerfectHash:
    """A minimal perfect hash with its bit arrays packed into 64-bit ``words``, delimited by the offsets in ``levels``."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self._levels = levels.astype(np.uint64)
        self._words = words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_cells = 64 * (CELLS_PER_KEY * len(keys) // 64 + 1)
            cells = (hash_keys(keys, len(levels)) % num_cells).astype(np.int64)
            has_one_key = np.bincount(cells, minlength=num_cells) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").tobytes())
            keys = keys[~has_one_key[cells]]
        return cls(
            lengths_to_offsets([len(level) // 8 for level in levels]),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        parts = [[len(self._levels)], self._levels, self._words]
        return b"".join(np.asarray(part, "<u8").tobytes() for part in parts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self._levels)):
            if not len(pending):
                break
            cells = hash_keys(keys[pending], level) % (64 * (end - start))
            word_idx = start + cells // 64
            bit_masks = np.uint64(1) << (cells % 64)
            words = self._words[word_idx]
            found = words & bit_masks != 0
            slots[pending[found]] = (
                self._bits_before[word_idx] + np.bitwise_count(words & (bit_masks - 1))
            )[found]
            pending = pending[~found]
        return slots
