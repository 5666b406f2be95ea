"""Tests for the quadratic discriminant quality classifier against its formula and on held-out texts."""

import random

import numpy as np
import pytest

from streamlens.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    train_quality_model,
    with_statistics,
)
from streamlens.llm.tables import LABELS
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

# Synthetic corruptions used to generate low-quality examples.
CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: "\n".join([" ".join(words[:6])] * (len(words) // 6)),
]


def example(doc_id: int) -> tuple[str, int]:
    text = generate_text(doc_id, random.Random(doc_id).randint(30, 300))
    return (text, 1) if doc_id % 5 else (CORRUPTIONS[doc_id % 4](text.split()), 0)


@pytest.fixture(scope="module")
def docs(spark):
    return with_statistics(
        documents(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(600)])
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(400)]
    labels += [*labels[:50], (None, 1), (500, None), (9_999, 0)]
    return train_quality_model(
        with_conflicting_columns(docs, "quality"),
        make_df(spark, LABELS.schema, labels),
        0.25,
        0.3,
    )


def test_statistics_match_hand_computed_values(spark):
    (statistics,) = (
        with_statistics(documents(spark, [(1, "No no 42$.\nagain\nagain")]))
        .select("statistics")
        .first()
    )
    sizes = [5, 18 / 5, 5 / 3]
    ratios = [1 / 22, 2 / 26, 1 / 26, 1 / 26, 2 / 13, 2 / 13, 2 / 13, 5 / 31]
    assert len(statistics) == len(FEATURE_NAMES)
    assert statistics == pytest.approx([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def test_log_densities_match_reference_formula(docs, model):
    features = np.array(
        [statistics for _, statistics in collect_rows(docs, "doc_id", "statistics")]
    )
    train_features = features[:400]
    labels = np.array([example(doc_id)[1] for doc_id in range(400)])
    covariances = [
        np.cov(train_features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled = 0.2 * covariances[0] + 0.8 * covariances[1]
    variances = np.diag(np.maximum(train_features.var(axis=0), 1e-4))
    for label, density in enumerate([model.poor, model.good]):
        covariance = 0.7 * (0.75 * covariances[label] + 0.25 * pooled) + 0.3 * variances
        centred = features - train_features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        expected = (
            np.log((sum(labels == label) + 1) / 402)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert density.log_density(features) == pytest.approx(expected)


def test_classifies_held_out_texts_accurately(docs, model):
    predictions = collect_rows(
        score_quality(docs.filter("doc_id >= 400"), model), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == example(doc_id)[1] for doc_id, predicted in predictions])
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 80)),
        (3, generate_text(1, 80)),
        (3, generate_text(1, 80)),
    ]
    rows += [(4, generate_text(2, 2_000) + " spam" * 200_000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "statistics", "score", "predicted"
    )
    result = score_quality(with_statistics(docs), model).toArrow()
    assert_conflicting_columns_preserved(result)
    null_score, empty_score, *good_scores, spam_score = result["score"].to_pylist()
    assert 0 <= null_score == empty_score <= 1 and spam_score < 0.5 <= min(
        good_scores
    ) == max(good_scores)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, docs, labels, score):
    model = train_quality_model(docs, make_df(spark, LABELS.schema, labels))
    assert [
        value for (value,) in collect_rows(score_quality(docs, model), "score")
    ] == pytest.approx([score] * 600)


def test_handles_empty_input(spark):
    docs = with_statistics(documents(spark, []))
    assert score_quality(
        docs, train_quality_model(docs, make_df(spark, LABELS.schema, [(1, 1)]))
    ).isEmpty()
