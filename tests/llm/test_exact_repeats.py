"""Tests for exact substring deduplication against a brute-force count of all windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from streamlens.llm.exact_repeats import (
    find_duplicate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_equals_brute_force(result, length):
    rows = result.to_pylist()
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        assert spans == [run.span() for run in re.finditer(b"\1+", removal_mask)]
        assert row["kept"] == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a" * 7, b"\0", b"\xffab", b"ab" * 5]), min_size=25
).map(b"".join)


@given(REPETITIVE_BYTES, st.integers(8, 25))
def test_radix_sort_returns_exactly_the_duplicate_windows(text, length):
    windows = [text[start : start + length] for start in range(len(text) - length + 1)]
    offsets = find_duplicate_windows(
        np.frombuffer(text, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows), int),
        length,
    )
    assert [windows[start] for start in offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert len(set(offsets)) == len(offsets)


@pytest.mark.parametrize("length, bucket_pieces", [(200, 512), (200, 2), (21, 3)])
def test_matches_brute_force_regardless_of_bucket_splitting(
    spark, length, bucket_pieces
):
    rng = random.Random(length)
    common_text = generate_text("common", length // 2)
    prefixes = [common_text[: rng.randint(length - 20, 2 * length)] for _ in range(60)]
    texts = [
        f"{generate_text(seed, 30)}{prefix}{generate_text(-seed, 9)}"
        for seed, prefix in enumerate(prefixes)
    ]
    texts += [
        f"{generate_text(seed, 9)}{common_text[rng.randrange(length) :]}"
        for seed in range(100, 130)
    ]
    for count in (length // 2, length // 2 + 1, length):
        texts.append(f"<{'ab' * count}>{'é' * count}{generate_text(count, 5) * 9}")
    for size in (length - 1, length):
        shared = generate_text(size, length, "pqrstuvw")[:size]
        texts += [
            f"1{shared}2",
            f"3{shared}4",
            shared[: size // 2],
            shared[size // 2 :],
            "xy"[size % 2] * (size + 1),
        ]
    docs = documents(spark, enumerate(texts))
    assert_equals_brute_force(
        remove_duplicate_substrings(docs, length, bucket_pieces).toArrow(), length
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    duplicate_text = generate_text(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(2, 60)),
    ]
    rows += [
        (5, long_text + long_text[245_000:255_000]),
        (None, long_text[-300:]),
        (None, "雾" * 68),
    ]
    rows += [
        (6, f"<{'a' * 600_000}>"),
        (7, f"[{'a' * 200}]"),
        (8, "la la land " * 20 + "end"),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "spans", "kept")
    ).toArrow()
    assert Counter(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist())
    ) == Counter(rows)
    assert_conflicting_columns_preserved(result)
    assert_equals_brute_force(result, 200)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
