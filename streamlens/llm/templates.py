"""Template tokenization: split text into words, with typed placeholders for numbers, units and names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlens.llm import arrays
from streamlens.llm.characters import DIGIT, UPPER, CharacterBatch

# Token types. Every type except WORD is a template slot.
WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, weight, volume, time, money and other measures. Each also matches with a trailing "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr h day week month year
    cent dollar euro yen rupee peso
    percent degree mph kph watt volt calorie
"""
# Words that often start a sentence and must not be classified as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he
    her his how i if in is it its let of on she so suppose that the their then there these they this to we what when
    where which while who why with you
"""
# Sentinel hashes that replace slot values, indexed by token type.
PLACEHOLDERS = arrays.mix64(np.arange(1, 5, dtype=np.uint64) << 32)


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts.

    ``values`` holds the hashes of the lower-cased tokens, ``types`` their types and ``bounds`` the per-text offsets.
    """

    values: np.ndarray
    types: np.ndarray
    bounds: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the placeholder for its type."""
        return np.where(self.types == WORD, self.values, PLACEHOLDERS.take(self.types))


def tokenize_literal_and_template(texts: list[str]) -> tuple[TokenBatch, TokenBatch]:
    """Return the literal tokens (without slots) and the template tokens of ``texts``.

    A token is a run of letters, or a run of digits with any embedded periods and commas; other characters are
    ignored. Names are capitalised words, and units must follow a number. Adjacent names, or adjacent numbers,
    are merged into one slot.
    """
    characters = CharacterBatch.of(texts)
    code_points = characters.points
    is_numeric = characters.kinds == DIGIT
    between_digits = np.flatnonzero(is_numeric[:-2] & is_numeric[2:]) + 1
    is_numeric[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = True
    char_classes = (characters.kinds >= UPPER).view(np.int8) - is_numeric.view(np.int8)
    run_starts = np.flatnonzero(arrays.run_start_mask(char_classes))
    token_runs = np.flatnonzero(char_classes[run_starts] != 0)
    starts = run_starts[token_runs]
    ends = run_starts[token_runs + 1]
    hashes = arrays.span_hashes(code_points, starts, ends)
    offsets = np.searchsorted(starts, characters.bounds)
    types = _classify_tokens(hashes, characters.kinds[starts], offsets)

    candidates = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != WORD))
    can_merge = (starts[candidates + 1] == ends[candidates] + 1) & np.isin(
        code_points[ends[candidates]], [ord(" "), ord("-")]
    )
    group_starts = np.delete(np.arange(len(types)), candidates[can_merge] + 1)
    merged_hashes = np.diff(
        np.append(np.uint64(0), np.cumsum(hashes))[np.append(group_starts, len(hashes))]
    )
    template = TokenBatch(
        merged_hashes, types[group_starts], np.searchsorted(group_starts, offsets)
    )
    return TokenBatch(hashes, np.full_like(types, WORD), offsets), template


def _classify_tokens(
    hashes: np.ndarray, first_char_kinds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    types = np.select(
        [first_char_kinds == UPPER, first_char_kinds == DIGIT],
        np.int8([NAME, NUMBER]),
        WORD,
    )
    vocab_hashes, vocab_types = _vocabulary()
    vocab_ids = pc.index_in(hashes, vocab_hashes).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(vocab_ids >= 0)
    is_unit = vocab_types[vocab_ids[matched_indices]] == UNIT
    unit_indices = matched_indices[is_unit]
    other_indices = matched_indices[~is_unit]
    types[other_indices] = vocab_types[vocab_ids[other_indices]]
    types[
        unit_indices[
            (types[unit_indices - 1] == NUMBER) & ~np.isin(unit_indices, offsets)
        ]
    ] = UNIT
    return types


@cache
def _vocabulary() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes and token types of the units, number words and sentence starters."""
    word_types = {
        unit + suffix: UNIT for unit in UNIT_WORDS.split() for suffix in ("", "s")
    }
    word_types |= dict.fromkeys(NUMBER_WORDS.split(), NUMBER) | dict.fromkeys(
        SENTENCE_STARTERS.split(), WORD
    )
    characters = CharacterBatch.of(list(word_types))
    hashes = arrays.span_hashes(
        characters.points, characters.bounds[:-1], characters.bounds[1:] - 1
    )
    return pa.array(hashes), np.array(list(word_types.values()), np.int8)
