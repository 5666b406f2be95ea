"""Tests for language identification against a reference Kneser-Ney model and on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamlens.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

# The first two synthetic languages use the same letters in a different order.
SYLLABLES = {"one": "ka to mi ru se", "two": "ak ot im ur es", "three": "жа ло 雾 ß ни"}
ALPHABET_SIZE = 2**15 - 1


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_language_text(language, seed, 40), language)
        for language in SYLLABLES
        for seed in range(400)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [*rows, (None, None, "one"), (1, "qqq zzz", None), (2, "123", "four")],
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def reference_entropy(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(text):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {
        order: Counter(
            ngram for text in training_texts for ngram in extract_ngrams(text)
        )
    }
    for size in reversed(range(1, order)):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 3
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        if not successor_counts:
            return backoff_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * backoff_prob
        ) / sum(successor_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_reference_implementation(spark):
    training_texts = [
        generate_language_text("one", seed, 12) for seed in range(30)
    ] * 2 + ["Kato, 7 MIRU!"]
    model = train_language_model(
        documents(spark, [(0, text, "one") for text in training_texts])
    )
    texts = [
        generate_language_text("one", 99, 20),
        generate_language_text("two", 99, 20),
        "K",
        "--Émile 42 ka--",
    ]
    expected = [reference_entropy(training_texts, text, 4) for text in texts]
    assert model.cross_entropies(pa.array(texts))[0][:, 0] == pytest.approx(expected)


def test_pruned_model_probabilities_sum_to_one(labelled):
    model = train_language_model(labelled, max_grams=900)
    assert sum(len(language.grams.hashes) for language in model.languages) <= 900
    context = model.languages[0].grams.hashes[-1] >> 15 << 15
    assert model.probabilities(context + np.arange(1, ALPHABET_SIZE + 1)).sum(
        axis=1
    ) == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("max_grams", [0, 900])
def test_model_too_large_to_broadcast_matches_broadcast_model(
    spark, labelled, model, max_grams
):
    texts = [
        generate_language_text(language, 2_000 + num_words, num_words)
        for language in SYLLABLES
        for num_words in range(1, 20)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, enumerate([*texts, texts[0], generate_text(0, 30), None, "", "12"])
        ),
        "Score",
    )
    large_model = train_language_model(labelled, max_grams=max_grams)
    result, expected = (
        identify_languages(docs, lm).toArrow().sort_by("doc_id")
        for lm in (large_model, model)
    )
    assert result.column_names == expected.column_names
    float_columns = ["score", "cross_entropy"]
    assert (
        result.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for column in float_columns:
        np.testing.assert_allclose(
            result[column].to_numpy(), expected[column].to_numpy(), rtol=1e-9
        )
    thresholds = [
        [
            (language.name, language.typical, language.margin)
            for language in lm.languages
        ]
        for lm in (large_model, model)
    ]
    assert thresholds[0] == thresholds[1]


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark, model):
    rows = [
        (0, generate_language_text(language, 1_000 + num_words, num_words), language)
        for language in SYLLABLES
        for num_words in range(2, 100)
    ]
    rows += [(1, generate_text(seed, 30), None) for seed in range(20)]
    for row in identify_languages(documents(spark, rows), model).collect():
        assert row.rejected == (row.lang is None)
        assert row.lang_pred in ([row.lang] if row.lang else SYLLABLES)
        assert 1 / 3 <= row.score <= 1


def test_margin_approximates_target_false_rejection_rate(spark, labelled):
    strict_model = train_language_model(labelled, false_rejections=0.2, min_margin=0)
    held_out_docs = documents(
        spark,
        [
            (0, generate_language_text(language, seed, 40))
            for language in SYLLABLES
            for seed in range(500, 700)
        ],
    )
    assert (
        0.1
        < identify_languages(held_out_docs, strict_model).filter("rejected").count()
        / 600
        < 0.3
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_language_text('one', 0, 20_000)} {generate_language_text('two', 0, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ³ _ ?"),
        (None, "kato"),
        (4, "AKOT!"),
        (4, "AKOT!"),
        (5, long_text),
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "Score", "rejected"), model
    )
    assert_conflicting_columns_preserved(result.toArrow())
    assert collect_rows(
        result.selectExpr("doc_id", "lang_pred", "round(score) AS score", "rejected")
    ) == [
        (None, "one", 1, False),
        *((doc_id, "und", 0, True) for doc_id in (1, 2, 3)),
        *((doc_id, "two", 1, False) for doc_id in (4, 4, 5)),
    ]


def test_empty_training_set_predicts_undetermined_language(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    result = identify_languages(documents(spark, [(1, "word"), (2, None)]), model)
    assert collect_rows(result, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
