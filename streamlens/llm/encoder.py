"""Encode texts as token ids within a Spark task."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamlens.llm.arrays import lengths_to_offsets, flatten_bytes, ranges

# Per-worker cache limits: number of words, and maximum word length in characters.
CACHED_WORDS, CACHED_WORD_LENGTH = 1_000_000, 32


class Encoder:
    """A tokenizer loaded from its JSON definition, with padding and truncation disabled."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[str, bytes] = {}

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets."""
        return _flatten_token_ids(self._encode(texts.to_pylist()))

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``encode``, encoding each distinct word only once.

        Only valid for tokenizers that split on whitespace and discard it.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        occurrences = word_lists.flatten().dictionary_encode()
        words = occurrences.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, words)), pa.large_binary())
        cache_misses = words[cached.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded = self._encode(cache_misses)
        if len(self._known) < CACHED_WORDS:
            self._known.update(
                entry
                for entry in zip(cache_misses, encoded)
                if len(entry[0]) <= CACHED_WORD_LENGTH
            )

        ids, offsets = _flatten_token_ids(
            pc.replace_with_mask(
                cached, cached.is_null(), pa.array(encoded, cached.type)
            )
        )
        word_indices = occurrences.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets).take(word_indices)
        return (
            ids.take(ranges(offsets.take(word_indices), lengths)),
            lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()],
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _flatten_token_ids(
    encoded: list[bytes] | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
    return data.view(np.uint32), byte_offsets // 4


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the worker's encoder, cached across tasks. It is single-threaded, as Spark expects one core per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)
