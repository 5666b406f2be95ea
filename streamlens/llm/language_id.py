"""Language identification using one interpolated Kneser-Ney character n-gram model per language.

Text is normalized to lowercase letters, with each run of non-letters collapsed to a single space. An n-gram
hash packs its character hashes into one integer, so its context and lower-order n-grams can be extracted
with a bit shift or mask in both Spark and NumPy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.characters import UPPER, CharacterBatch, decode_texts
from streamlens.llm.corpus import (
    text_digest,
    text_or_empty,
    unpack_docs,
    with_computed_columns,
    join_by_text_digest,
)
from streamlens.llm.workspace import Workspace, workspace
from streamlens.operators.joins import skew_join

UNDETERMINED = "und"
# One fold of the labelled texts is held out to calibrate rejection thresholds on a model trained without it.
CALIBRATION_FOLDS = 8
# Limits how many n-gram counts a task buffers before merging them or flushing them to Spark.
MAX_BUFFERED_COUNTS = 1 << 20
# Text length, in characters, at which the rejection margin is twice that of a very long text.
NOISE_LENGTH_SCALE = 64

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_scored bigint"


@dataclass(frozen=True)
class HashArray:
    """Lookup table of values keyed by a sorted array of hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class LanguageProfile:
    """Discounted n-gram probabilities and context backoff weights for one language.

    A long text is rejected if its cross-entropy exceeds ``typical`` by more than ``margin`` bits per character.
    """

    name: str
    grams: HashArray
    contexts: HashArray
    typical: float = np.inf
    margin: float = 0.0


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram models for a set of languages.

    A model too large to broadcast stores all its n-grams in ``table``, which ``identify_languages`` uses for
    scoring. In that case ``languages``, and hence the methods that run without Spark, cover only the short
    and frequent n-grams.
    """

    order: int
    languages: list[LanguageProfile]
    table: DataFrame | None = None

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, per language."""
        bits = _character_bits(self.order)
        result = np.full((len(self.languages), len(ngrams)), 1 / (2**bits - 1))
        for size in range(1, self.order + 1):
            suffixes, inverse = np.unique(
                ngrams & (2 ** (bits * size) - 1), return_inverse=True
            )
            for row, language in zip(result, self.languages):
                row *= language.contexts.get(suffixes >> bits, 1.0)[inverse]
                row += language.grams.get(suffixes, 0.0)[inverse]
        return result

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's scored character count."""
        ngrams, lengths = _hash_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        costs = -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
        indices = encoded.indices.to_numpy()
        entropies = np.zeros((len(texts), len(costs)))
        has_letters = lengths > 0
        starts = arrays.lengths_to_offsets(lengths)[:-1][has_letters]
        indices = indices.astype(np.intp)
        for column, cost in zip(entropies.T, costs):
            column[has_letters] = (
                np.add.reduceat(cost.take(indices), starts) / lengths[has_letters]
            )
        return entropies, lengths


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejections: float = 0.001,
    min_margin: float = 1.0,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` label and calibrate the rejection thresholds.

    N-grams are counted in Spark over all rows. ``max_grams`` limits only what is collected and broadcast:
    a larger model is stored in full in a table and scored with joins, with the same results. Each language's
    margin targets a rejection rate of ``false_rejections`` on its held-out texts and is at least
    ``min_margin`` bits.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. Empty input
    gives a model with no languages.
    """
    is_holdout = F.pmod(F.xxhash64(text_or_empty()), F.lit(CALIBRATION_FOLDS)) == 0
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text"), is_holdout.alias("aside")
    )
    with workspace(docs.sparkSession) as work:
        schema = "lang string, aside boolean, gram bigint, count bigint"
        ngrams = _fit_kneser_ney(
            labelled.mapInArrow(partial(_count_ngrams, order=order), schema),
            order,
            work,
        )
        calibration_model, model = _build_models(ngrams, order, max_grams, work)
        scored = work.store(
            identify_languages(labelled.where("aside"), calibration_model).drop("text")
        )
        thresholds = _calibrate(scored, false_rejections, min_margin)
    languages = [
        replace(language, **thresholds.get(language.name, {}))
        for language in model.languages
    ]
    return replace(model, languages=languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest ``cross_entropy`` over the full text's ``n_scored`` characters.

    ``score`` is that language's posterior probability, and ``rejected`` flags texts whose cross-entropy exceeds
    its rejection threshold. Ties are broken by language name. Null texts and texts with no letters are labelled
    ``und``, scored 0 and rejected. A model with no languages labels all other texts ``und`` without rejecting them.
    Predictions depend only on the text, so duplicate rows get the same result.
    """
    if model.table is not None:
        return _identify_by_joins(docs, model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value),
        PREDICTION_SCHEMA,
        text_or_empty(),
    )


def _identify_batch(texts: pa.Array, model: LanguageModel) -> tuple:
    return _predict_from_entropies(*model.cross_entropies(texts), model)


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    num_languages = len(model.languages)
    count = F.col("count")
    with workspace(docs.sparkSession) as work:
        texts = docs.select(
            text_digest().alias("digest"), text_or_empty().alias("text")
        ).dropDuplicates(["digest"])
        schema = "digest binary, gram bigint, count bigint"
        ngram_counts = work.store(
            texts.mapInArrow(partial(_count_ngrams_per_text, order=model.order), schema)
        )
        costs = work.store(
            _compute_ngram_costs(ngram_counts.select("gram").distinct(), model)
        )
        mean_costs = F.array(
            *(
                F.sum(count * F.col("costs")[i]) / F.sum(count)
                for i in range(num_languages)
            )
        )
        text_scores = (
            ngram_counts.join(costs, "gram")
            .groupBy("digest")
            .agg(mean_costs.alias("entropies"), F.sum(count).alias("length"))
        )
        text_scores = work.keep(text_scores)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, table=None)
    )

    def predict_batch(_: pa.Array, entropies: pa.Array, lengths: pa.Array) -> tuple:
        return _predict_from_entropies(
            entropies.flatten().to_numpy().reshape(-1, num_languages),
            lengths.to_numpy(),
            broadcast_model.value,
        )

    inputs = (
        F.col("digest"),
        F.coalesce("entropies", F.lit([0.0] * num_languages)),
        F.zeroifnull("length"),
    )
    predictions = with_computed_columns(
        join_by_text_digest(docs, text_scores),
        predict_batch,
        PREDICTION_SCHEMA,
        *inputs,
    )
    return unpack_docs(
        predictions, "lang_pred", "score", "rejected", "cross_entropy", "n_scored"
    )


def _count_ngrams_per_text(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        ngrams, lengths = _hash_ngrams(chunk["text"], order)
        occurrences = pa.table(
            {
                "row": arrays.parent_indices(arrays.lengths_to_offsets(lengths)),
                "gram": ngrams,
            }
        )
        for counts in (
            occurrences.group_by(["row", "gram"], use_threads=False)
            .aggregate([([], "count_all")])
            .to_batches()
        ):
            columns = [
                chunk["digest"].take(counts["row"]),
                counts["gram"],
                counts["count_all"],
            ]
            yield pa.record_batch(columns, ["digest", "gram", "count"])


def _compute_ngram_costs(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``gram`` with its per-language ``costs`` (negative log2 probabilities) from the model table."""
    bits = _character_bits(model.order)
    sizes = range(1, model.order + 1)

    def build_language_maps(df: DataFrame) -> DataFrame:
        return df.groupBy("gram").agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "probability")))
        )

    def compute_cost(lang: str) -> Column:
        probability = F.lit(1 / (2**bits - 1))
        for size in sizes:
            backoff_weight, discounted_prob = (
                F.try_element_at(f"{prefix}{size}", F.lit(lang))
                for prefix in ("left", "own")
            )
            probability = probability * F.coalesce(
                backoff_weight, F.lit(1.0)
            ) + F.zeroifnull(discounted_prob)
        return -F.log2(probability)

    contexts = model.table.groupBy("lang", F.shiftright("gram", bits).alias("gram"))
    backoff_weights = build_language_maps(
        contexts.agg((1 - F.sum("probability")).alias("probability"))
    )
    discounted_probs = build_language_maps(model.table)
    for size in sizes:
        suffix = F.col("gram").bitwiseAND(2 ** (bits * size) - 1)
        for prefix, join_key, lookup in (
            ("left", F.shiftright(suffix, bits), backoff_weights),
            ("own", suffix, discounted_probs),
        ):
            ngrams = skew_join(
                ngrams.withColumn("key", join_key),
                lookup.toDF("key", f"{prefix}{size}"),
                ["key"],
                "left",
            )
    return ngrams.select(
        "gram",
        F.array(*(compute_cost(language.name) for language in model.languages)).alias(
            "costs"
        ),
    )


def _predict_from_entropies(
    entropies: np.ndarray, lengths: np.ndarray, model: LanguageModel
) -> tuple:
    has_letters = lengths > 0
    if not model.languages:
        return (
            [UNDETERMINED] * len(lengths),
            np.zeros(len(lengths)),
            ~has_letters,
            [None] * len(lengths),
            lengths,
        )
    min_entropy = entropies.min(axis=1)
    predicted = [model.languages[best] for best in entropies.argmin(axis=1)]
    posterior = 1 / np.exp2((min_entropy[:, None] - entropies) * lengths[:, None]).sum(
        axis=1
    )
    typical, margin = np.array(
        [(language.typical, language.margin) for language in predicted]
    ).T
    rejected = ~has_letters | (min_entropy > typical + margin * _margin_scale(lengths))
    names = [
        language.name if has_letter else UNDETERMINED
        for language, has_letter in zip(predicted, has_letters)
    ]
    return (
        names,
        posterior * has_letters,
        rejected,
        pa.array(min_entropy, mask=~has_letters),
        lengths,
    )


def _margin_scale(lengths: np.ndarray) -> np.ndarray:
    return 1 + np.sqrt(NOISE_LENGTH_SCALE / np.maximum(lengths, 1))


def _character_bits(order: int) -> int:
    return min(63 // order, 21)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each scored character, and the n-gram count per text."""
    bits, padding = _character_bits(order), order - 1
    characters = CharacterBatch.of(
        [" " * padding + text for text in decode_texts(texts)]
    )
    is_letter = characters.kinds >= UPPER
    is_scored = is_letter | np.roll(is_letter, 1)
    keep_mask = is_scored.copy()
    keep_mask[arrays.ranges(characters.bounds[:-1], np.full(len(texts), padding))] = (
        True
    )
    # No character hashes to 0, so n-grams of different lengths cannot collide.
    symbols = ((characters.points * is_letter)[keep_mask] % (2**bits - 1) + 1).astype(
        np.int64
    )
    ngrams = symbols[padding:].copy()
    for lag in range(1, order):
        ngrams |= symbols[padding - lag : -lag] << bits * lag
    return ngrams[is_scored[keep_mask][padding:]], np.add.reduceat(
        is_scored, characters.bounds[:-1], dtype=np.int64
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffer = defaultdict(list)

    def buffer_size() -> int:
        return sum(
            len(ngrams)
            for partial_counts in buffer.values()
            for ngrams, _ in partial_counts
        )

    def merge_counts() -> None:
        for partial_counts in buffer.values():
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            partial_counts[:] = [
                (distinct_ngrams, np.bincount(inverse, counts).astype(np.int64))
            ]

    def flush_buffer() -> Iterator[pa.RecordBatch]:
        while buffer:
            key, [(ngrams, counts)] = buffer.popitem()
            key_columns = [pa.repeat(value, len(ngrams)) for value in key]
            yield pa.record_batch(
                [*key_columns, ngrams, counts], ["lang", "aside", "gram", "count"]
            )

    for batch in batches:
        for key, row_indices in (
            batch.select(["lang", "aside"])
            .to_pandas()
            .groupby(["lang", "aside"])
            .indices.items()
        ):
            texts = batch["text"].take(row_indices)
            for chunk_slice in arrays.chunk_slices(texts):
                buffer[key].append(
                    np.unique(
                        _hash_ngrams(texts[chunk_slice], order)[0], return_counts=True
                    )
                )
        if buffer_size() > 2 * MAX_BUFFERED_COUNTS:
            merge_counts()
            if buffer_size() > MAX_BUFFERED_COUNTS:
                yield from flush_buffer()
    merge_counts()
    yield from flush_buffer()


def _fit_kneser_ney(counts: DataFrame, order: int, work: Workspace) -> DataFrame:
    """Compute discounted probabilities for all orders, both with (``complete``) and without the held-out texts."""
    bits = _character_bits(order)
    model_keys = ["lang", "complete"]
    count = F.col("count")
    complete_flags = F.when(F.col("aside"), F.array(F.lit(True))).otherwise(
        F.array(F.lit(True), F.lit(False))
    )
    highest_order = (
        counts.withColumn("complete", F.explode(complete_flags))
        .groupBy(*model_keys, "gram")
        .agg(F.sum(count).alias("count"))
    )
    highest_order = work.store(highest_order.withColumn("size", F.lit(order)))

    # Lower-order n-grams use continuation counts (distinct preceding characters) instead of occurrence counts.
    suffixes = highest_order.withColumn(
        "size", F.explode(F.lit(list(range(1, order))).cast("array<int>"))
    )
    suffixes = suffixes.select(
        *model_keys,
        "size",
        F.expr(f"gram & ~shiftleft(-1L, {bits} * (size + 1))").alias("longer"),
    )
    lower_order_ngram = F.expr(f"longer & ~shiftleft(-1L, {bits} * size)").alias("gram")
    ngrams = highest_order.unionByName(
        suffixes.distinct().groupBy(*model_keys, "size", lower_order_ngram).count()
    )
    # Window partitions are bounded: a context has at most one row per character in the alphabet.
    context_window = Window.partitionBy(*model_keys, F.shiftright("gram", bits))
    ngrams = work.store(ngrams.withColumn("total", F.sum(count).over(context_window)))

    n1 = F.count_if(count == 1) + 1
    n2 = F.count_if(count == 2) + 1
    discounts = ngrams.groupBy(*model_keys, "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    probability = ((count - F.col("discount")) / F.col("total")).alias("probability")
    return ngrams.join(discounts, [*model_keys, "size"]).select(
        *model_keys, "size", "count", "gram", probability
    )


def _build_models(
    ngrams: DataFrame, order: int, max_grams: int, work: Workspace
) -> Iterator[LanguageModel]:
    """Yield the calibration model, then the complete model.

    At most ``max_grams`` n-grams are collected to the driver, prioritizing shorter and then more frequent ones.
    """
    rank = (1_000 * F.col("size") - F.floor(8 * F.log2("count"))).alias("grade")
    histogram = ngrams.groupBy("complete", "lang", rank).count().toArrow().to_pandas()
    cumulative_counts = histogram.groupby("grade")["count"].sum().cumsum()
    max_rank = int(
        cumulative_counts.index.to_numpy()[cumulative_counts <= max_grams].max(
            initial=0
        )
    )
    columns = ["lang", "gram", "probability"]
    collected = (
        ngrams.where(rank <= max_rank)
        .select("complete", *columns)
        .toArrow()
        .to_pandas()
    )
    for complete in (False, True):
        model_histogram = histogram[histogram["complete"] == complete]
        languages = _build_language_profiles(
            collected[collected["complete"] == complete],
            sorted(set(model_histogram["lang"])),
            order,
        )
        table = ngrams.where(F.col("complete") == complete).select(*columns)
        yield LanguageModel(
            order,
            languages,
            work.keep(table) if (model_histogram["grade"] > max_rank).any() else None,
        )


def _build_language_profiles(
    ngrams: pd.DataFrame, names: list[str], order: int
) -> list[LanguageProfile]:
    profiles = []
    indices_by_lang = ngrams.groupby("lang").indices
    for name in names:
        lang_ngrams = ngrams.iloc[indices_by_lang.get(name, [])].sort_values("gram")
        hashes = lang_ngrams["gram"].to_numpy()
        probabilities = lang_ngrams["probability"].to_numpy()
        contexts, starts = np.unique(
            hashes >> _character_bits(order), return_index=True
        )
        backoff_weights = 1 - np.add.reduceat(probabilities, starts)
        profiles.append(
            LanguageProfile(
                name,
                HashArray(hashes, probabilities),
                HashArray(contexts, backoff_weights),
            )
        )
    return profiles


def _calibrate(
    scored: DataFrame, false_rejections: float, min_margin: float
) -> dict[str, dict[str, float]]:
    """Estimate each language's median cross-entropy and rejection margin from a histogram of correct predictions."""
    bins = F.round("cross_entropy", 1).alias("entropy"), F.pow(
        F.lit(2), F.ceil(F.log2("n_scored"))
    ).alias("length")
    correct = scored.where(
        (F.col("lang_pred") == F.col("lang")) & (F.col("n_scored") > 0)
    )
    thresholds = {}
    for name, histogram in (
        correct.groupBy("lang", *bins).count().toArrow().to_pandas().groupby("lang")
    ):
        entropies, lengths, counts = (
            histogram[["entropy", "length", "count"]].to_numpy().T
        )
        quantile = partial(np.quantile, weights=counts, method="inverted_cdf")
        median_entropy = quantile(entropies, 0.5)
        margin = quantile(
            (entropies - median_entropy) / _margin_scale(lengths), 1 - false_rejections
        )
        thresholds[name] = {
            "typical": float(median_entropy),
            "margin": max(float(margin), min_margin),
        }
    return thresholds
