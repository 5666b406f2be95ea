"""Vectorized character classification, word tokenization and shingling."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from streamlens.llm.arrays import (
    lengths_to_offsets,
    ranges,
    span_hashes,
    find_true_runs,
)

# Character categories. Uncased letters count as LOWER.
SPACE, SYMBOL, PUNCTUATION, DIGIT, UPPER, LOWER = range(6)
# Punctuation marks used in ordinary prose.
PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»¿、。，"
CATEGORY_BITS = 3


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated newline-terminated texts, stored as lowercased code points, categories and per-text offsets."""

    points: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> CharacterBatch:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        entries = _character_table().take(code_points)
        categories = entries.astype(np.uint8) & (2**CATEGORY_BITS - 1)
        return cls(
            entries >> CATEGORY_BITS,
            categories,
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end indices of whitespace-delimited words, and each text's offsets into those arrays."""
        starts, ends = find_true_runs(self.kinds != SPACE)
        return starts, ends, np.searchsorted(starts, self.bounds)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode non-null Arrow values to Python strings. Invalid UTF-8 bytes become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``size`` lowercased words, in order, and the per-text offsets.

    A text with fewer than ``size`` words, including an empty one, produces a single shingle of all its words.
    """
    characters = CharacterBatch.of(decode_texts(texts))
    word_starts, word_ends, offsets = characters.words()
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, 1)
    starts = ranges(offsets[:-1], counts)
    words = span_hashes(characters.points + 1, word_starts, word_ends)
    return span_hashes(
        words, starts, starts + np.repeat(np.minimum(lengths, size), counts)
    ), lengths_to_offsets(counts)


@cache
def _character_table() -> np.ndarray:
    """Build a code point lookup table with the lowercase form in the high bits and the category in the low bits."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    categories = np.full(len(code_points), SYMBOL, np.uint32)
    categories[[ord(char) for char in PROSE_PUNCTUATION]] = PUNCTUATION
    categories[np.char.isspace(characters)] = SPACE
    categories[np.char.isdecimal(characters)] = DIGIT
    categories[np.char.isalpha(characters)] = LOWER
    uppercase = np.flatnonzero((categories == LOWER) & np.char.isupper(characters))
    categories[uppercase] = UPPER
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return code_points << CATEGORY_BITS | categories
