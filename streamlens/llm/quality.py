"""Text quality scoring with regularised quadratic discriminant analysis over text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.characters import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    CharacterBatch,
    decode_texts,
)
from streamlens.llm.corpus import text_or_empty, with_computed_columns
from streamlens.llm.workspace import ship_library
from streamlens.operators.joins import skew_join

# To stabilise variance, sizes get a log transform and ratios get an arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "line_words")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "stutters",
    "repeated_lines",
)
FEATURE_NAMES = SIZE_FEATURES + RATIO_FEATURES
SHORT_WORD_LENGTH = 3
# Added to the denominator of every ratio so that very short texts do not produce extreme values.
SMOOTHING = 8


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian density.

    ``factor`` is the Cholesky factor of the covariance. ``offset`` holds the log-prior and log-determinant terms.
    """

    mean: np.ndarray
    factor: np.ndarray
    offset: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``offset`` minus half the squared Mahalanobis distance, computed by forward substitution."""
        whitened = features - self.mean
        for i, factor_row in enumerate(self.factor):
            whitened[:, i] -= (whitened[:, :i] * factor_row[:i]).sum(axis=1)
            whitened[:, i] /= factor_row[i]
        return self.offset - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.good.log_density(features) - self.poor.log_density(features)) / 2
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the transformed features of the full text in ``FEATURE_NAMES`` order.

    Null text is treated as empty.
    """
    return with_computed_columns(
        docs, _compute_statistics, "statistics array<double>", text_or_empty()
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.2
) -> QualityModel:
    """Fit a model on the ``statistics`` of all ``docs`` whose ``quality`` in ``labels`` is 0 or 1.

    As in Friedman's regularised discriminant analysis, each class covariance is shrunk towards the pooled
    covariance by ``pooling``, then towards the overall feature variances by ``shrinkage``. Only per-class
    sums are collected to the driver.

    Null ids and labels are ignored. Duplicate labels count once, and a document with both labels counts in
    both classes. If either class is missing, every text is scored with the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    n_features = len(FEATURE_NAMES)
    terms = [F.lit(1.0), *(F.col("statistics")[i] for i in range(n_features))]
    upper_indices = np.triu_indices(n_features + 1)
    product_sums = F.array(
        *(F.sum(terms[row] * terms[column]) for row, column in zip(*upper_indices))
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    labelled_docs = skew_join(
        docs.select("doc_id", "statistics"), valid_labels, ["doc_id"]
    )
    for label, values in labelled_docs.groupBy("quality").agg(product_sums).collect():
        moments[label][upper_indices] = moments[label].T[upper_indices] = values

    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(
                ClassDensity(np.zeros(n_features), np.eye(n_features), log_prior)
                for log_prior in log_priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    )
    densities = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended_covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_covariance + shrinkage * variances
        )
        densities.append(
            ClassDensity(mean, factor, log_prior - np.log(np.diag(factor)).sum())
        )
    return QualityModel(*densities)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 if the score is at least 0.5.

    Every row is scored from its ``statistics`` column alone, including rows with null or empty text or a null id.
    """
    ship_library(docs.sparkSession)

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES)))
        )

    scored_docs = docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")("statistics")
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> list[pa.Array]:
    characters = CharacterBatch.of(decode_texts(texts))
    n_lower, n_upper, n_digits, n_punctuation, n_symbols = (
        np.add.reduceat(
            characters.kinds == kind, characters.bounds[:-1], dtype=np.int32
        )
        for kind in (LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL)
    )
    n_visible = n_lower + n_upper + n_digits + n_punctuation + n_symbols

    def sum_per_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    word_starts, word_ends, word_offsets = characters.words()
    n_words = np.diff(word_offsets)
    word_text_ids = arrays.parent_indices(word_offsets)
    # Salt each hash with its text's index so that duplicates are only detected within the same text.
    word_hashes = arrays.span_hashes(
        characters.points, word_starts, word_ends
    ) + word_text_ids.astype(np.uint64)
    line_starts, line_ends = arrays.find_true_runs(characters.points != ord("\n"))
    line_offsets = np.searchsorted(line_starts, characters.bounds)
    line_text_ids = arrays.parent_indices(line_offsets)
    line_hashes = arrays.span_hashes(
        characters.points, line_starts, line_ends
    ) + line_text_ids.astype(np.uint64)

    sizes = [
        n_words,
        n_visible / np.maximum(n_words, 1),
        n_words / np.maximum(np.diff(line_offsets), 1),
    ]
    ratio_terms = [
        (n_upper, n_lower + n_upper),
        (n_digits, n_visible),
        (n_punctuation, n_visible),
        (n_symbols, n_visible),
        (
            sum_per_text(word_text_ids, word_ends - word_starts <= SHORT_WORD_LENGTH),
            n_words,
        ),
        (sum_per_text(word_text_ids, _duplicate_mask(word_hashes)), n_words),
        (sum_per_text(word_text_ids, ~arrays.run_start_mask(word_hashes)), n_words),
        (
            sum_per_text(
                line_text_ids, _duplicate_mask(line_hashes) * (line_ends - line_starts)
            ),
            np.diff(characters.bounds),
        ),
    ]
    ratio_features = [
        np.arcsin(np.sqrt(count / (total + SMOOTHING))) for count, total in ratio_terms
    ]
    return [
        arrays.matrix_to_list_array(
            np.column_stack([*np.log1p(sizes), *ratio_features])
        )
    ]


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask that is True for all but one occurrence of each hash."""
    order = np.argsort(hashes)
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = ~arrays.run_start_mask(hashes[order])
    return is_duplicate
