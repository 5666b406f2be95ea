"""Tests for compact windows against their definition and passage deduplication against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from streamlens.llm.arrays import lengths_to_offsets, merge_spans, mix64
from streamlens.llm.characters import word_shingles
from streamlens.llm.passages import PassageRule, compact_windows, deduplicate_passages
from streamlens.llm.workspace import STEP_SETTINGS
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = np.array(sum(texts, []), np.uint64)
    offsets = lengths_to_offsets(list(map(len, texts)))
    actual = [
        (start, stop, hashes[centre])
        for left, centre, end in compact_windows(hashes, offsets, width)
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + width), end + 1)
    ]
    spans = [
        span
        for low, high in zip(offsets, offsets[1:])
        for span in combinations(range(low, high + 1), 2)
    ]
    expected = [
        (start, stop, hashes[start:stop].min())
        for start, stop in spans
        if stop - start >= width
    ]
    assert sorted(actual) == expected


def make_unique_words(prefix, count):
    return " ".join(f"{prefix}.{position}" for position in range(count))


def found(result):
    """Collect (doc_id, matched passage texts, retained text) tuples, sorted by doc_id with nulls last."""
    rows = [
        (row.doc_id, [row.text[start:end] for start, end in row.passages], row.kept)
        for row in result.collect()
    ]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def test_keeps_shared_passage_only_in_first_document(spark, monkeypatch):
    monkeypatch.setitem(
        STEP_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"
    )
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 44)
    contexts = [
        (
            make_unique_words(doc_id, doc_id % 70),
            make_unique_words(-doc_id, doc_id % 31),
        )
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, f"{prefix}\n{passage}\t{suffix}")
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    clean_rows = [
        (
            doc_id,
            f"{make_unique_words(doc_id, 60)} {short_passage} {make_unique_words(-doc_id, 60)}",
        )
        for doc_id in range(300, 320)
    ]
    assert found(
        deduplicate_passages(documents(spark, rows + clean_rows).repartition(5))
    ) == [
        (0, [passage], rows[0][1]),
        *(
            (doc_id, [passage], "\n\t".join(contexts[doc_id]))
            for doc_id in range(1, 300)
        ),
        *((doc_id, [], text) for doc_id, text in clean_rows),
    ]


def test_near_duplicate_detection_matches_brute_force(spark):
    pairs = []
    for i in range(60):
        passage, step = generate_text(i, 150), 10 + i
        near_duplicate = replace_words(passage, *range(step, 150, step)).upper()
        pairs.append((f"{make_unique_words(i, i)} {passage}", f"{near_duplicate} end"))

    def build_shingle_sets(text):
        words = text.lower().split()
        return [
            set(zip(*(words[start + offset : start + 50] for offset in range(5))))
            for start in range(len(words) - 49)
        ]

    def has_similar_passage(left_text, right_text):
        right_sets = build_shingle_sets(right_text)
        return any(
            len(left & right) >= 0.8 * len(left | right)
            for left in build_shingle_sets(left_text)
            for right in right_sets
        )

    expected = [
        is_match for pair in pairs for is_match in [has_similar_passage(*pair)] * 2
    ]
    result = deduplicate_passages(
        documents(spark, enumerate(text for pair in pairs for text in pair))
    )
    assert 0 < sum(expected) < len(expected)
    assert [bool(passages) for _, passages, _ in found(result)] == expected


def test_aligns_passages_of_one_repeated_phrase(spark):
    phrases = [
        " ".join([generate_text(i, 1 + i % 2)] * (52 // (1 + i % 2))) for i in range(40)
    ]
    texts = [
        f"{make_unique_words(i, 60)} {phrase} {make_unique_words(-i, 60)}"
        for i, phrase in enumerate(phrases * 2)
    ]
    result = found(deduplicate_passages(documents(spark, enumerate(texts))))
    assert [passages for _, passages, _ in result] == [
        [phrase] for phrase in phrases * 2
    ]


def test_partial_matches_do_not_mask_full_matches(spark):
    rows = []
    for i in range(30):
        words = generate_text(i, 51 + i).split()
        excerpts = [
            words,
            *(words[start : start + 40] for start in range(0, len(words) - 39, 2)),
            words,
        ]
        for doc_id, excerpt in enumerate(excerpts, 100 * i):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(f"a{doc_id}", 55),
                            *excerpt,
                            generate_text(f"b{doc_id}", 55),
                        ]
                    ),
                    len(excerpt) > 40,
                )
            )
    result = found(deduplicate_passages(documents(spark, [row[:2] for row in rows])))
    assert [bool(passages) for _, passages, _ in result] == [
        has_full_passage for _, _, has_full_passage in rows
    ]


def brute_force_passages(texts):
    """Return each text's matched and removed passages by comparing all pairs. Each text must have 50 words."""
    tokenized = [text.split() for text in texts]
    shingles = [
        list(zip(*(words[offset:] for offset in range(5)))) for words in tokenized
    ]
    shingle_sets = list(map(set, shingles))
    matched = [[] for _ in texts]
    removed = [[] for _ in texts]
    for i, j in combinations(range(len(texts)), 2):
        if (
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j])
            >= 0.8
        ):
            aligned = [
                position
                for position in range(46)
                if shingles[i][position] == shingles[j][position]
            ]
            for spans in (matched[i], matched[j], removed[j]):
                spans.append((aligned[0], aligned[-1] + 5))
    return [
        [
            [" ".join(words[start:end]) for start, end in merge_spans(spans)]
            for spans in span_lists
        ]
        for words, *span_lists in zip(tokenized, matched, removed)
    ]


def find_brute_force_mismatches(spark, texts):
    rows = (
        deduplicate_passages(documents(spark, enumerate(texts)).repartition(5))
        .orderBy("doc_id")
        .collect()
    )
    result = [
        [
            [row.text[start:end] for start, end in spans]
            for spans in (row.passages, row.removed)
        ]
        for row in rows
    ]
    return {
        text
        for text, actual, expected in zip(
            texts, result, brute_force_passages(texts), strict=True
        )
        if actual != expected
    }


def compute_band_signatures(passage, rule=PassageRule()):
    shingles, _ = word_shingles(pa.array([passage]), rule.shingle_words)
    multipliers = (
        mix64(np.arange(1, rule.bands * rule.band_hashes + 1, dtype=np.uint64)) | 1
    )
    return set(
        map(
            tuple, (multipliers[:, None] * shingles).min(axis=1).reshape(rule.bands, -1)
        )
    )


@pytest.mark.parametrize("original_at", [0, 500])
def test_variants_match_original_even_when_dissimilar_to_each_other(spark, original_at):
    words = generate_text("original", 50).split()
    positions = [4 + i % 42 for i in range(1_000)]
    texts = [
        " ".join([*words[:position], f"v{i}", *words[position + 1 :]])
        for i, position in enumerate(positions)
    ]
    texts.insert(original_at, " ".join(words))
    lsh_misses = {
        text
        for text in texts
        if compute_band_signatures(text).isdisjoint(
            compute_band_signatures(texts[original_at])
        )
    }
    assert find_brute_force_mismatches(spark, texts) <= lsh_misses


@pytest.mark.parametrize("few_groups", [1, 8, 1_000])
def test_intervening_candidates_do_not_mask_near_duplicate(
    spark, monkeypatch, few_groups
):
    monkeypatch.setattr("streamlens.llm.passages.FEW_GROUPS", few_groups)
    monkeypatch.setattr("streamlens.llm.passages.BLOCK_WORDINGS", 3)
    rng, texts = random.Random(0), []
    for i in range(30):
        passage = generate_text(f"between{i}", 50)
        intervening_texts = [
            replace_words(passage, rng.randrange(5, 20), rng.randrange(25, 45))
            for _ in range(i)
        ]
        texts += [
            passage,
            *dict.fromkeys(intervening_texts),
            replace_words(passage, 49),
        ]
    assert not find_brute_force_mismatches(spark, texts)


def test_compares_every_occurrence_in_first_document(spark):
    texts, expected = [], []
    for i in range(80):
        passage = generate_text(f"part{i}", 50)
        is_repeated = i >= 40
        prefix = passage if is_repeated else " ".join(passage.split()[:44])
        texts += [f"{prefix} {make_unique_words(i, 60)} {passage}", passage]
        expected += [([passage] * (1 + is_repeated), texts[-2]), ([passage], "")]
    assert [
        row[1:]
        for row in found(deduplicate_passages(documents(spark, enumerate(texts))))
    ] == expected


def test_isolated_pairs_at_similarity_threshold_meet_recall_target(spark):
    originals = [generate_text(f"lone{i}", 50) for i in range(1_000)]
    variants = [
        replace_words(passage, 4 + i % 42) for i, passage in enumerate(originals)
    ]
    result = deduplicate_passages(documents(spark, enumerate(originals + variants)))
    assert result.filter("size(removed) > 0").count() >= 0.99 * len(variants)


def test_handles_edge_case_rows(spark):
    duplicate = generate_text(1, 12)
    passage = generate_text(2, 12)
    long_text = generate_text(3, 100_000)
    self_repeating = f"{generate_text(4, 30)} " * 2
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, duplicate),
        (4, duplicate),
        (5, duplicate),
        (6, self_repeating),
    ]
    rows += [(7, f"{long_text} {passage}"), (None, f"雾 {passage}")]
    result = deduplicate_passages(
        with_conflicting_columns(documents(spark, rows), "kept"), PassageRule(words=12)
    )
    assert_conflicting_columns_preserved(result.toArrow())
    assert found(result) == [
        (1, [], ""),
        (2, [], ""),
        *[(3, [], "too short")] * 2,
        *[(4, [duplicate], duplicate)] * 2,
        (5, [duplicate], ""),
        (6, [], self_repeating),
        (7, [passage], rows[-2][1]),
        (None, [passage], "雾 "),
    ]


def test_handles_empty_input_and_text_without_passages(spark):
    assert deduplicate_passages(documents(spark, [])).isEmpty()
    assert found(deduplicate_passages(documents(spark, [(1, "alone")]))) == [
        (1, [], "alone")
    ]
