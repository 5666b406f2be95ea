"""Exact and near-duplicate passage detection across documents, using compact windows.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation". The tokens are word shingles.

1. For each hash function, a text's Cartesian tree gives its *compact windows*: all subsequences that
   lie in a node's interval and contain its centre have the same MinHash.
2. Intersecting the intervals of a band of hash functions groups the passages that share a band signature.
3. Groups are shuffled by signature. If a signature has few groups, all pairs from different texts become
   candidates. Both texts' shingles around each pair are fetched, and passages are verified by exact Jaccard.
4. The passages of a *hot key*, a signature with many groups, are reduced to *variants* by masking the shingles
   that no other text has. Variants are compared pairwise in tiles, and each result applies to every text
   containing the variant. The ``crowded`` column flags hot keys, and ``wording`` identifies a variant.

Similarity is not transitive, so one variant is never used to represent another. The cost is linear in the
texts containing a variant, and quadratic in the distinct variants of a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.characters import CharacterBatch, decode_texts, word_shingles
from streamlens.llm.corpus import (
    deduplicate_texts,
    map_sorted_partitions,
    text_or_empty,
    unpack_docs,
    with_computed_columns,
    join_by_text_digest,
    join_texts,
)
from streamlens.llm.workspace import Workspace, workspace
from streamlens.operators.joins import skew_join, with_group_aggregates

# Groups a task buffers and counts before the shuffle, and shingles verified as one candidate span.
HELD_GROUPS, STRETCH = 1 << 19, 2048
# A signature with more groups than this is a hot key.
FEW_GROUPS = 8
# Variants per side of a tile, and variant pairs compared per batch.
BLOCK_WORDINGS, HELD_PAIRS = 512, 1 << 15
MAX_DOC_ID = 2**63 - 1

# A group is ``count`` passages starting at ``first``. Texts are aligned on ``centre``, a shingle in all of them.
GROUP_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("doc_id", "i8"),
        ("text_id", "i8"),
        ("centre", "i4"),
        ("first", "i4"),
        ("count", "i4"),
    ]
    + [("crowded", "?")]
)
DOC_REF_SCHEMA = "struct<doc_id: bigint, text_id: bigint>"


@dataclass(frozen=True)
class PassageRule:
    """Two passages of ``words`` words match if the Jaccard similarity of their shingles is at least ``threshold``.

    Passages are candidates if they agree on all ``band_hashes`` MinHashes in any of the ``bands``, as identical
    passages always do. The band count is chosen so that a single passage exactly at the threshold becomes a
    candidate with probability ``recall``. Each additional dozen words gives it another chance.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return ceil(
            log1p(-self.recall)
            / log1p(-min(self.threshold**self.band_hashes, self.recall))
        )

    @property
    def width(self) -> int:
        return self.words - self.shingle_words + 1


def deduplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Add the ``passages`` duplicated in other documents, the ``removed`` subset, and the remaining ``kept`` text.

    Spans are (start, end) character offsets, merged and trimmed to words that both sides share. Of two matching
    passages, the one with the greater ``doc_id`` is removed, so the earliest document keeps its copy. Every
    occurrence is listed, including those in the earliest document.

    Null text is treated as empty. Texts shorter than a passage and repeats within one document are unchanged.
    Every row is returned. Null ids sort last, and rows with the same id and text count as duplicates and get the
    same result. If different texts share an id, either may be treated as earliest. Empty input gives empty output.
    """
    with workspace(docs.sparkSession) as work:
        texts = deduplicate_texts(docs, work)
        pairs = work.store(_find_candidate_pairs(texts, rule))
        candidate_spans = _build_candidate_spans(
            pairs.filter(F.col("partner").isNotNull()), rule, work
        )
        hot_passages = _find_hot_key_passages(
            pairs.filter(F.col("partner").isNull()), texts, rule, work
        )
        matches = work.store(
            _match_candidate_spans(candidate_spans, texts, rule)
        ).union(_match_hot_key_passages(hot_passages, rule, work))
        matched_spans = F.collect_set(F.struct("first", "end", "later")).alias("found")
        matched_spans = work.store(matches.groupBy("text_id").agg(matched_spans))
        duplicates = texts.drop("text").join(matched_spans, "text_id", "left")
        duplicates = work.keep(
            duplicates.filter(F.col("found").isNotNull() | (F.col("copies") > 1))
        )

    has_copies = F.coalesce(F.col("copies") > 1, F.lit(False))
    inputs = (
        text_or_empty("doc.text"),
        F.col("found"),
        has_copies,
        ~F.col("doc.doc_id").eqNullSafe(F.col("doc_id")),
    )
    spans_type = "array<struct<start: int, end: int>>"
    schema = f"passages {spans_type}, removed {spans_type}, kept string"
    deduplicated = with_computed_columns(
        join_by_text_digest(docs, duplicates),
        partial(_remove_duplicate_passages, rule=rule),
        schema,
        *inputs,
    )
    return unpack_docs(deduplicated, "passages", "removed", "kept")


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return (left, centre, end) rows, sorted by centre, for each text's Cartesian tree nodes at least ``width`` wide.

    All trees are built together, level by level: an interval's minimum hash is its centre, and the two sides
    are its children. Ties are broken by a scrambled position, which keeps the trees shallow.
    """
    multiplier = arrays.HASH_BASE >> 32
    keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint32) * np.uint32(
        multiplier
    )
    keys = np.append(keys, np.uint64(0))
    nodes = [np.empty((0, 3), np.int64)]
    intervals = np.column_stack([offsets[:-1], offsets[1:]])[::-1]
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= width]):
        # With intervals in descending order, reduceat does not scan the gaps between them.
        min_keys = np.minimum.reduceat(keys, intervals.ravel())[::2].astype(np.uint32)
        lefts = intervals[:, 0]
        centres = min_keys * np.uint32(pow(multiplier, -1, 2**32))
        ends = intervals[:, 1]
        nodes.append(np.column_stack([lefts, centres, ends]))
        intervals = np.column_stack([centres + 1, ends, lefts, centres]).reshape(-1, 2)
    windows = np.concatenate(nodes)
    return windows[np.argsort(windows[:, 1])]


def _signature_groups(chunk: pa.RecordBatch, rule: PassageRule) -> Iterator[np.ndarray]:
    """Yield a ``GROUP_DTYPE`` array per band, with a record per run of passages sharing a compact window for every hash."""
    shingles, offsets = word_shingles(chunk["text"], rule.shingle_words)
    doc_ids, text_ids = arrays.columns_to_numpy(chunk, "doc_id", "text_id")
    # A centre that repeats within a passage makes alignment ambiguous, so its signature is treated as a hot key.
    is_repeated = np.zeros(len(shingles), bool)
    is_repeated[np.concatenate(_find_repeat_positions(shingles, rule.width))] = True
    factors = (
        arrays.mix64(np.arange(1, rule.bands * rule.band_hashes + 1, dtype=np.uint64))
        | 1
    )
    for band in factors.reshape(rule.bands, -1):
        trees = [
            compact_windows(shingles * factor >> 32, offsets, rule.width)
            for factor in band
        ]
        # A window covers the passages from its start to the next window's, so merging starts intersects the intervals.
        window_starts = [
            np.maximum(tree[:, 0], tree[:, 1] - rule.width + 1) for tree in trees
        ]
        group_starts = np.sort(np.concatenate(window_starts))
        group_starts = group_starts[arrays.run_start_mask(group_starts)]
        signatures = np.full(len(group_starts), band[0])
        for tree, starts in zip(trees, window_starts):
            centres = tree[np.searchsorted(starts, group_starts, "right") - 1, 1]
            signatures = arrays.mix64(signatures + shingles[centres])
        text_idx = np.searchsorted(offsets, centres, "right") - 1
        group_ends = np.minimum(
            np.append(group_starts[1:], len(shingles)),
            offsets[text_idx + 1] - rule.width + 1,
        )
        span_columns = (
            centres - offsets[text_idx],
            group_starts - offsets[text_idx],
            group_ends - group_starts,
        )
        columns = [
            signatures.view(np.int64),
            doc_ids[text_idx],
            text_ids[text_idx],
            *span_columns,
            is_repeated[centres],
        ]
        yield np.rec.fromarrays(columns, GROUP_DTYPE)


def _fill_null_doc_ids(texts: DataFrame) -> DataFrame:
    return texts.drop("digest", "copies").withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )


def _find_candidate_pairs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Pair each group's ``centre`` with that of every earlier ``partner``. Hot-key groups get a null partner."""
    schema = "key bigint, doc_id bigint, text_id bigint, centre int, first int, count int, crowded boolean"
    count_groups = partial(_count_within_task, rule=rule, few=FEW_GROUPS)
    groups = _fill_null_doc_ids(texts).mapInArrow(
        count_groups, f"{schema}, passing boolean"
    )
    # One group per locally hot key is partitioned by key to propagate the flag. The rest use text_id to avoid skew.
    partition_key = F.when(F.col("passing"), F.col("text_id")).otherwise(F.col("key"))
    schema = "text_id bigint, centre int, partner bigint, partner_centre int, key bigint, first int, count int"
    ordered = groups.repartition(partition_key).sortWithinPartitions("key")
    return ordered.drop("passing").mapInArrow(
        partial(_pair_across_tasks, few=FEW_GROUPS), schema
    )


def _count_within_task(
    batches: Iterator[pa.RecordBatch], rule: PassageRule, few: int
) -> Iterator[pa.RecordBatch]:
    def flag_hot_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        groups = np.concatenate(buffer)
        columns = {name: groups[name].copy() for name in GROUP_DTYPE.names} | {
            "passing": np.zeros(len(groups), bool)
        }
        order = np.argsort(columns["key"])
        keys = columns["key"][order]
        is_hot = _hot_key_mask(keys, columns["crowded"][order], few)
        columns["crowded"][order], columns["passing"][order] = (
            is_hot,
            is_hot & ~arrays.run_start_mask(keys),
        )
        return pa.record_batch(columns)

    buffer = []
    for chunk in arrays.iter_chunks(batches):
        buffer += _signature_groups(chunk, rule)
        if sum(map(len, buffer)) > HELD_GROUPS:
            yield flag_hot_keys(buffer)
            buffer = []
    if buffer:
        yield flag_hot_keys(buffer)


def _hot_key_mask(keys: np.ndarray, known_hot: np.ndarray, few: int) -> np.ndarray:
    """Return a mask of the sorted keys that have more than ``few`` groups, or any group flagged in ``known_hot``."""
    runs = arrays.run_offsets(keys)
    sizes = np.diff(runs)
    return np.repeat(
        (sizes > few) | np.logical_or.reduceat(known_hot, runs[:-1]), sizes
    )


def _pair_across_tasks(
    batches: Iterator[pa.RecordBatch], few: int
) -> Iterator[pa.RecordBatch]:
    names = ["text_id", "centre", "partner", "partner_centre", "key", "first", "count"]

    def make_null_columns(template: pa.RecordBatch, num_rows: int) -> list[pa.Array]:
        return [pa.nulls(num_rows, field.type) for field in template.schema]

    for batch in arrays.rebatch_by_key(batches, "key"):
        keys, doc_ids, text_ids, known_hot = arrays.columns_to_numpy(
            batch, "key", "doc_id", "text_id", "crowded"
        )
        runs = arrays.run_offsets(keys)
        is_hot = _hot_key_mask(keys, known_hot, few)
        rows = np.arange(len(batch))
        run_starts = runs[arrays.parent_indices(runs)]
        pair_counts = np.where(is_hot, 0, rows - run_starts)
        left = np.repeat(rows, pair_counts)
        right = arrays.ranges(run_starts, pair_counts)
        same_doc = doc_ids[left] == doc_ids[right]
        left_is_later = np.where(
            same_doc, text_ids[left] > text_ids[right], doc_ids[left] > doc_ids[right]
        )
        later, earlier = np.where(left_is_later, [left, right], [right, left])
        different_text = text_ids[later] != text_ids[earlier]
        anchors = batch.select(names[:2])
        extents = batch.select(names[4:])
        selected = anchors.take(later[different_text])
        partners = anchors.take(earlier[different_text])
        yield pa.record_batch(
            [
                *selected.columns,
                *partners.columns,
                *make_null_columns(extents, len(selected)),
            ],
            names,
        )
        selected = anchors.filter(is_hot)
        yield pa.record_batch(
            [
                *selected.columns,
                *make_null_columns(anchors, len(selected)),
                *extents.filter(is_hot).columns,
            ],
            names,
        )


def _build_candidate_spans(
    pairs: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Merge pairs with the same shift between two texts into one span per text. ``first`` may be negative."""
    shift = (F.col("partner_centre") - F.col("centre")).alias("shift")
    first = F.min("centre") - rule.width + 1
    size = F.max("centre") - F.min("centre") + 2 * rule.width - 1
    spans = pairs.groupBy("text_id", "partner", shift, F.expr(f"centre div {STRETCH}"))
    spans = spans.agg(first.alias("first"), size.alias("size"))
    spans = spans.withColumn("pair", F.monotonically_increasing_id())
    stack_expr = "stack(2, true, text_id, first, false, partner, first + shift) AS (later, text_id, first)"
    # Materialize first, so that both sides of a pair keep the same id if a task is retried.
    requests = work.store(spans.selectExpr("pair", "size", stack_expr))
    return requests.groupBy("text_id").agg(
        F.collect_list(F.struct("pair", "later", "first", "size")).alias("wanted")
    )


def _flatten_candidate_spans(
    chunk: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the chunk's flattened ``wanted`` spans and the parent row index of each."""
    return pa.RecordBatch.from_struct_array(
        chunk["wanted"].flatten()
    ), arrays.parent_indices(chunk["wanted"].offsets.to_numpy())


def _match_candidate_spans(
    candidate_spans: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    schema = (
        "pair bigint, later boolean, text_id bigint, first int, shingles array<int>"
    )
    candidate_texts = join_texts(candidate_spans, texts).select(
        "text_id", "text", "wanted"
    )
    span_shingles = candidate_texts.mapInArrow(
        partial(_extract_span_shingles, rule=rule), schema
    )
    schema = "text_id bigint, first int, end int, later boolean"
    return map_sorted_partitions(
        span_shingles, partial(_verify_pairs, rule=rule), schema, "pair", "later"
    )


def _extract_span_shingles(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate span's shingles as odd integers, with 0 for positions outside the text."""
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = word_shingles(chunk["text"], rule.shingle_words)
        spans, text_idx = _flatten_candidate_spans(chunk)
        starts, sizes = arrays.columns_to_numpy(spans, "first", "size")
        positions = arrays.ranges(offsets[text_idx] + starts, sizes)
        in_bounds = (positions >= np.repeat(offsets[text_idx], sizes)) & (
            positions < np.repeat(offsets[text_idx + 1], sizes)
        )
        values = (shingles.astype(np.int32) | 1).take(
            positions, mode="clip"
        ) * in_bounds
        columns = [
            spans["pair"],
            spans["later"],
            chunk["text_id"].take(text_idx),
            starts,
        ]
        names = ["pair", "later", "text_id", "first", "shingles"]
        yield pa.record_batch(
            [*columns, arrays.to_list_array(values, arrays.lengths_to_offsets(sizes))],
            names,
        )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans, for both sides of each pair, of the passages that meet the Jaccard threshold."""
    for batch in arrays.rebatch_by_key(batches, "pair"):
        sides = [batch.take(np.arange(later, len(batch), 2)) for later in (0, 1)]
        left, right = (side["shingles"].flatten().to_numpy() for side in sides)
        offsets = sides[0]["shingles"].offsets.to_numpy()
        starts = np.flatnonzero(
            _sliding_jaccard(left, right, rule.width) >= rule.threshold
        )
        padding_cumsum = arrays.lengths_to_offsets((left == 0) | (right == 0))
        pair_idx = arrays.parent_indices(offsets)
        ends = starts + rule.width
        starts = starts[
            (padding_cumsum[starts] == padding_cumsum[ends])
            & (pair_idx[starts] == pair_idx[ends - 1])
        ]

        runs = arrays.run_offsets(starts - np.arange(len(starts)), pair_idx[starts])
        aligned = np.flatnonzero(left == right)
        low, high = np.searchsorted(
            aligned, [starts[runs[:-1]], starts[runs[1:] - 1] + rule.width]
        )
        first_idx = aligned[low[low < high]]
        last_idx = aligned[high[low < high] - 1]
        for side in sides:
            matched = side.select(["text_id", "first", "later"]).take(
                pair_idx[first_idx]
            )
            shift = matched["first"].to_numpy() - offsets[pair_idx[first_idx]]
            spans = [
                (first_idx + shift).astype(np.int32),
                (last_idx + shift + rule.shingle_words).astype(np.int32),
            ]
            yield pa.record_batch(
                [matched["text_id"], *spans, matched["later"]],
                ["text_id", "first", "end", "later"],
            )


def _sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    union = _sliding_distinct_count(np.column_stack([left, right]).ravel(), 2 * width)[
        ::2
    ]
    return (
        _sliding_distinct_count(left, width)
        + _sliding_distinct_count(right, width)
        - union
    ) / union


def _sliding_distinct_count(values: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values per sliding window: its width minus the values whose previous occurrence is also in it."""
    previous, repeat = _find_repeat_positions(values, width)
    deltas = np.bincount(np.maximum(repeat - width + 1, 0), minlength=len(values))
    deltas -= np.bincount(previous + 1, minlength=len(values))
    return width - np.cumsum(deltas)[: len(values) - width + 1]


def _find_repeat_positions(
    values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position pairs of successive occurrences of a value that are less than ``width`` apart."""
    ordered = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    within_window = np.flatnonzero(np.diff(ordered).view(np.uint64) < width)
    return ordered[within_window] % 2**32, ordered[within_window + 1] % 2**32


def _find_hot_key_passages(
    groups: DataFrame, texts: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return the hot-key passages that share enough shingles with other texts to match, with their variants."""
    spans = F.collect_list(F.struct("key", "centre", "first", "count")).alias("wanted")
    spans = work.store(groups.groupBy("text_id").agg(spans))
    candidate_texts = join_texts(spans, texts).select("text_id", "text", "wanted")
    text_shingles = work.store(
        candidate_texts.mapInArrow(
            partial(_extract_group_shingles, rule=rule),
            "text_id bigint, shingle bigint",
        )
    )
    shared_shingles = (
        text_shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    shared_by_text = (
        skew_join(text_shingles, shared_shingles, ["shingle"])
        .groupBy("text_id")
        .agg(F.collect_list("shingle").alias("shared"))
    )
    candidate_texts = _fill_null_doc_ids(
        join_texts(spans.join(shared_by_text, "text_id"), texts)
    )
    schema = f"holder {DOC_REF_SCHEMA}, start int, wording bigint, buckets array<bigint>, blanks int, shingles binary"
    return work.store(
        candidate_texts.mapInArrow(
            partial(_extract_passage_variants, rule=rule), schema
        )
    )


def _extract_group_shingles(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct shingles within its ``wanted`` groups."""
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = word_shingles(chunk["text"], rule.shingle_words)
        spans, text_idx = _flatten_candidate_spans(chunk)
        starts, counts = arrays.columns_to_numpy(spans, "first", "count")
        in_group = np.zeros(len(shingles), bool)
        in_group[arrays.ranges(offsets[text_idx] + starts, counts + rule.width - 1)] = (
            True
        )
        text_idx = arrays.parent_indices(offsets)[in_group]
        shingles = shingles[in_group].view(np.int64)
        order = np.argsort(shingles, kind="stable")
        order = order[arrays.run_start_mask(shingles[order], text_idx[order])]
        yield pa.record_batch(
            {
                "text_id": chunk["text_id"].take(text_idx[order]),
                "shingle": shingles[order],
            }
        )


def _extract_passage_variants(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's variant and buckets, serializing a variant's shingles only once per chunk.

    A bucket combines a signature with the position of its centre in the passage.
    """
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = word_shingles(chunk["text"], rule.shingle_words)
        is_shared = np.isin(
            shingles.view(np.int64), chunk["shared"].flatten().to_numpy()
        )
        shingles = shingles.astype(np.int32) | 1
        masked = shingles * is_shared
        unshared_cumsum = arrays.lengths_to_offsets(~is_shared)
        sizes = _sliding_distinct_count(shingles, rule.width)
        shared_counts = _sliding_distinct_count(masked, rule.width) - (
            unshared_cumsum[rule.width :] > unshared_cumsum[: -rule.width]
        )

        spans, text_idx = _flatten_candidate_spans(chunk)
        keys, centres, group_starts, counts = arrays.columns_to_numpy(
            spans, "key", "centre", "first", "count"
        )
        starts = arrays.ranges(offsets[text_idx] + group_starts, counts)
        group_idx = arrays.parent_indices(arrays.lengths_to_offsets(counts))
        order = np.argsort(starts)
        order = order[(shared_counts / sizes >= rule.threshold)[starts[order]]]
        starts = starts[order]
        group_idx = group_idx[order]
        centres = shingles[offsets[text_idx] + centres][group_idx]
        positions = np.zeros(len(starts), np.int64)
        for position in reversed(range(rule.width)):
            positions[shingles[starts + position] == centres] = position

        runs = arrays.run_offsets(starts)
        starts = starts[runs[:-1]]
        text_idx = text_idx[group_idx[runs[:-1]]]
        masked_counts = (sizes - shared_counts)[starts].astype(np.int32)
        variant_ids = (
            arrays.span_hashes(
                masked.astype(np.uint64), starts, starts + rule.width
            ).view(np.int64)
            + masked_counts
        )
        serialized = [None] * len(starts)
        for row in np.unique(variant_ids, return_index=True)[1]:
            serialized[row] = masked[starts[row] : starts[row] + rule.width].tobytes()
        yield pa.record_batch(
            {
                "holder": chunk.select(["doc_id", "text_id"])
                .take(text_idx)
                .to_struct_array(),
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "wording": variant_ids,
                "buckets": arrays.to_list_array(keys[group_idx] + positions, runs),
                "blanks": masked_counts,
                "shingles": pa.array(serialized, pa.binary()),
            }
        )


def _match_hot_key_passages(
    passages: DataFrame, rule: PassageRule, work: Workspace
) -> DataFrame:
    """Return each passage's word spans that match other texts, with ``later`` set for matches to earlier texts."""
    aggregates = [
        F.any_value(name, True).alias(name) for name in ("blanks", "shingles")
    ]
    aggregates += [F.min("holder").alias("earliest"), F.max("holder").alias("latest")]
    variants = work.store(passages.groupBy("wording").agg(*aggregates))
    members = work.store(
        passages.select("wording", F.explode("buckets").alias("bucket")).distinct()
    )
    members = with_group_aggregates(members, ["bucket"], F.count("*").alias("size"))
    # Collapse a variant's single-member buckets, since they all produce the same self-comparison.
    bucket = (
        F.when(F.col("size") > 1, F.col("bucket"))
        .otherwise(F.col("wording"))
        .alias("bucket")
    )
    num_blocks = F.ceil(F.col("size") / BLOCK_WORDINGS).alias("blocks")
    members = work.store(members.select("wording", bucket, num_blocks).distinct())
    members = members.join(variants, "wording").withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))
    )
    block = F.pmod("wording", "blocks")
    other_block = F.col("other")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    side = F.sign(block - other_block).cast("int")
    tiles = members.select(tile.alias("tile"), side.alias("side"), *variants.columns)

    schema = f"wording bigint, low int, high int, earliest {DOC_REF_SCHEMA}, latest {DOC_REF_SCHEMA}"
    spans = map_sorted_partitions(
        tiles, partial(_compare_tiles, rule=rule), schema, "tile"
    ).groupBy("wording", "low", "high")
    spans = spans.agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    spans = spans.groupBy("wording").agg(
        F.collect_list(F.struct("low", "high", "earliest", "latest")).alias("spans")
    )
    earlier_matches = "filter(spans, span -> span.earliest < holder)"
    later_matches = "filter(spans, span -> span.latest > holder)"
    stack_expr = (
        f"stack(2, true, {earlier_matches}, false, {later_matches}) AS (later, spans)"
    )
    matched = passages.join(work.store(spans), "wording").selectExpr(
        "holder.text_id", "start", stack_expr
    )
    first = F.col("start") + F.array_min("spans.low")
    last = F.col("start") + F.array_max("spans.high")
    matched = matched.filter(F.size("spans") > 0)
    return matched.select(
        "text_id",
        first.alias("first"),
        (last + rule.shingle_words).alias("end"),
        "later",
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the spans each variant shares with its matches, with the ``earliest`` and ``latest`` matching document."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        shingles = (
            arrays.flatten_bytes(batch["shingles"])[0]
            .view(np.int32)
            .reshape(-1, rule.width)
        )
        ranks = {
            name: sign
            * np.argsort(
                np.lexsort(
                    [field.to_numpy() for field in reversed(batch[name].flatten())]
                )
            )
            for name, sign in (("earliest", 1), ("latest", -1))
        }
        for left, right in _find_similar_variants(
            shingles, *arrays.columns_to_numpy(batch, "tile", "side", "blanks"), rule
        ):
            aligned = np.tile(
                (shingles[left] == shingles[right]) & (shingles[left] != 0), (2, 1)
            )
            left, right = np.append(left, right), np.append(right, left)
            low = aligned.argmax(axis=1)
            high = rule.width - 1 - aligned[:, ::-1].argmax(axis=1)
            span_keys = (left * rule.width + low) * rule.width + high
            doc_refs = {}
            for name, rank in ranks.items():
                order = np.argsort(span_keys * len(batch) + rank[right])
                order = order[aligned[order, low[order]]]
                best = order[arrays.run_start_mask(span_keys[order])]
                doc_refs[name] = batch[name].take(right[best])
            span_bounds = {
                "low": low[best].astype(np.int32),
                "high": high[best].astype(np.int32),
            }
            yield pa.record_batch(
                {"wording": batch["wording"].take(left[best])} | span_bounds | doc_refs
            )


def _find_similar_variants(
    shingles: np.ndarray,
    tiles: np.ndarray,
    sides: np.ndarray,
    masked_counts: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs in each tile that match, assuming they come from different texts. Includes self-pairs."""

    def count_distinct_nonzero(values: np.ndarray) -> np.ndarray:
        ordered = np.sort(values)
        return ((np.diff(ordered, prepend=np.int32(0)) != 0) & (ordered != 0)).sum(
            axis=1
        )

    rows = np.arange(len(tiles))
    runs = arrays.run_offsets(tiles)
    sizes = count_distinct_nonzero(shingles) + masked_counts
    sketches = np.zeros((len(rows), 256), bool)
    sketches[np.nonzero(shingles)[0], shingles[shingles != 0] >> 1 & 255] = True
    sketches = np.packbits(sketches, axis=1).view(np.uint64).T.copy()
    pair_counts = runs[arrays.parent_indices(runs) + 1] - rows
    for start, end in pairwise(
        arrays.run_offsets(np.cumsum(pair_counts) // HELD_PAIRS)
    ):
        batch_rows = rows[start:end]
        counts = pair_counts[start:end]
        left, right = np.repeat(batch_rows, counts), arrays.ranges(batch_rows, counts)
        # Each masked shingle and each differing sketch bit implies a shingle that only one side has.
        min_unshared = sum(
            (np.bitwise_count(part[left] ^ part[right]) for part in sketches),
            masked_counts[left] + masked_counts[right],
        )
        total = sizes[left] + sizes[right]
        is_candidate = (
            (total - min_unshared) / (total + min_unshared) >= rule.threshold
        ) & (sides[left] + sides[right] == 0)
        left, right, total = (
            left[is_candidate],
            right[is_candidate],
            total[is_candidate],
        )
        union = (
            count_distinct_nonzero(np.hstack([shingles[left], shingles[right]]))
            + masked_counts[left]
            + masked_counts[right]
        )
        is_similar = (total - union) / union >= rule.threshold
        if is_similar.any():
            yield left[is_similar], right[is_similar]


def _remove_duplicate_passages(
    texts: pa.Array,
    found: pa.Array,
    copied: pa.Array,
    later_copy: pa.Array,
    rule: PassageRule,
) -> tuple:
    output_texts = decode_texts(texts)
    passages = [[] for _ in output_texts]
    removed = [[] for _ in output_texts]
    match_info = zip(found.to_pylist(), copied.to_pylist(), later_copy.to_pylist())
    for row, (matches, has_copies, is_later_copy) in enumerate(match_info):
        if not (matches or has_copies):
            continue
        starts, ends, _ = CharacterBatch.of([output_texts[row]]).words()
        matches = [tuple(match.values()) for match in matches or ()]
        if has_copies and len(starts) >= rule.words:
            matches.append((0, len(starts), is_later_copy))
        passages[row] = arrays.merge_spans(
            (starts[first], ends[end - 1]) for first, end, _ in matches
        )
        removed[row] = arrays.merge_spans(
            (starts[first], ends[end - 1]) for first, end, later in matches if later
        )
        output_texts[row] = arrays.without_spans(output_texts[row], removed[row])
    return passages, removed, output_texts
