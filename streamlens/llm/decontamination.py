"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are tokenized both literally and as templates, then split into short sliding windows.
The windows are joined by hash, after a fixed-size Bloom filter discards nearly all that cannot match.
Consecutive matches form an occurrence of an item. An occurrence qualifies if it covers enough of the item
and fills its slots consistently: a value repeated in the item always has the same replacement, and distinct
names remain distinct.

Boilerplate that many items share, and that is too short to qualify on its own, is only looked up for
text-item pairs already matched by another window. This avoids a many-to-many join explosion on common phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.characters import decode_texts
from streamlens.llm.corpus import (
    text_digest,
    text_or_empty,
    unpack_docs,
    join_by_text_digest,
)
from streamlens.llm.templates import (
    NAME,
    WORD,
    TokenBatch,
    tokenize_literal_and_template,
)
from streamlens.llm.workspace import Workspace, workspace
from streamlens.operators.joins import with_group_aggregates
from streamlens.storage import broadcast_if_small

# Number of low hash bits that index the Bloom filter. It takes 4 MiB regardless of the benchmark size.
FILTER_BITS = 25

# A window's ``owner`` is either a document digest or an item, whose text hash disambiguates duplicate ids.
ITEM = "struct<item_id: bigint, key: bigint>"
WINDOWS = "hash bigint, place int, fillers array<bigint>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for an occurrence of a benchmark item to qualify as contamination.

    An occurrence must match at least ``enough`` tokens, or all of a shorter item, in windows of ``window``
    tokens. ``consistency`` is the minimum fraction of its slots that must be filled consistently. A window
    needs at least ``min_words`` non-slot tokens, so shorter items are ignored.
    """

    window: int = 8
    enough: int = 13
    min_words: int = 4
    consistency: float = 0.9


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the best occurrence of each ``benchmark`` item found.

    Each leak contains the ``item_id``, the fraction of the item covered, and the number of changed slots.
    Matching ignores case, whitespace and punctuation.

    Null and empty texts never match, on either side. Items are deduplicated by text, keeping the minimum id.
    Every row of ``docs`` is returned and is evaluated on its text alone, so ids may be null or duplicated.
    An empty benchmark flags no rows.
    """
    with workspace(docs.sparkSession) as work:
        items = benchmark.groupBy(text_or_empty().alias("text")).agg(
            F.min("item_id").cast("bigint").alias("item_id")
        )
        items = items.select(
            F.struct("item_id", F.xxhash64("text").alias("key")).alias("owner"), "text"
        )
        schema = (
            f"owner {ITEM}, {WINDOWS}, reading int, types array<tinyint>, tokens int"
        )
        item_windows = work.store(
            items.mapInArrow(partial(_extract_item_windows, rule=rule), schema)
        )

        texts = docs.select(text_digest().alias("owner"), text_or_empty().alias("text"))
        probe = partial(
            _extract_candidate_windows,
            window_filter=work.spark.sparkContext.broadcast(
                _build_window_filter(item_windows)
            ),
        )
        doc_windows = texts.mapInArrow(probe, f"owner binary, {WINDOWS}").toDF(
            "digest", "hash", "at", "found"
        )
        match = F.struct("at", "place", "types", "fillers", "found")
        matches = _matching_windows(doc_windows, item_windows, rule, work).groupBy(
            "digest", "owner", "reading", "tokens"
        )
        matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))

        schema = f"digest binary, owner {ITEM}, coverage double, changed_slots int"
        occurrences = matches.mapInArrow(
            partial(_verify_occurrences, rule=rule), schema
        ).groupBy("digest", "owner")
        leak = F.struct("owner.item_id", "coverage", "changed_slots")
        best_occurrences = occurrences.agg(
            F.max_by(leak, F.struct("coverage", -F.col("changed_slots"))).alias("leak")
        )
        leaks_by_digest = work.keep(
            best_occurrences.groupBy("digest").agg(
                F.sort_array(F.collect_list("leak")).alias("leaks")
            )
        )
    flagged = join_by_text_digest(docs, broadcast_if_small(leaks_by_digest))
    result_cols = {
        "contaminated": F.col("leaks").isNotNull(),
        "leaks": F.coalesce("leaks", F.array()),
    }
    return unpack_docs(flagged.withColumns(result_cols), *result_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all input columns."""
    flagged = detect_contamination(
        docs.select(F.struct("*").alias("doc"), "text"), benchmark, rule
    )
    return unpack_docs(flagged.filter(~F.col("contaminated")))


def _matching_windows(
    seen: DataFrame, wanted: DataFrame, rule: ContaminationRule, work: Workspace
) -> DataFrame:
    """Join document windows (``seen``) to item windows (``wanted``) for text-item pairs that share an anchor.

    Windows from identical texts are deduplicated first.
    """
    seen = work.store(seen.distinct())
    wanted = broadcast_if_small(_with_anchors(wanted, rule))
    anchor_matches = seen.join(wanted.filter("is_anchor"), "hash")
    candidate_pairs = anchor_matches.select("digest", "owner", "reading").distinct()
    non_anchor_matches = candidate_pairs.join(
        wanted.filter(~F.col("is_anchor")), ["owner", "reading"]
    ).join(seen, ["digest", "hash"])
    return anchor_matches.unionByName(non_anchor_matches)


def _with_anchors(wanted: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Add ``is_anchor``, false for an item's most frequent shared windows while they cover too few tokens to qualify.

    This guarantees that every qualifying occurrence has an anchor. Windows start at distinct positions, so an
    item's first ``rule.enough`` windows are sufficient to reach the required coverage.
    """
    by_frequency = Window.partitionBy("owner", "reading").orderBy(
        F.desc("holders"), "place"
    )
    ranked = with_group_aggregates(wanted, ["hash"], F.count("*").alias("holders"))
    ranked = ranked.withColumn("rank", F.row_number().over(by_frequency))
    positions = F.when(
        F.col("rank") <= rule.enough,
        F.sequence("place", F.col("place") + F.size("types") - 1),
    )
    num_covered = F.size(
        F.array_distinct(F.flatten(F.collect_list(positions).over(by_frequency)))
    )
    is_anchor = (F.col("holders") == 1) | (
        num_covered >= F.least("tokens", F.lit(rule.enough))
    )
    return ranked.select(*wanted.columns, is_anchor.alias("is_anchor"))


def _build_window_columns(
    chunk: pa.RecordBatch,
    tokens: TokenBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
    hashes: np.ndarray,
) -> dict[str, object]:
    """Build the output columns for the given windows. ``fillers`` holds each slot's value, or 0 for a word."""
    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    token_indices = arrays.ranges(starts, sizes)
    fillers = (
        tokens.values[token_indices] * (tokens.types[token_indices] != WORD)
    ).view(np.int64)
    return {
        "owner": chunk["owner"].take(text_indices),
        "hash": hashes.view(np.int64),
        "place": (starts - tokens.bounds[text_indices]).astype(np.int32),
        "fillers": arrays.to_list_array(fillers, arrays.lengths_to_offsets(sizes)),
    }


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    """Yield each item's distinct windows, with the total number of ``tokens`` they cover."""
    for chunk in arrays.iter_chunks(batches):
        for tokenization, tokens in enumerate(
            tokenize_literal_and_template(decode_texts(chunk["text"]))
        ):
            lengths = np.diff(tokens.bounds)
            window_counts = np.maximum(lengths - rule.window + 1, 1)
            starts = arrays.ranges(tokens.bounds[:-1], window_counts)
            item_indices = np.repeat(np.arange(len(chunk)), window_counts)
            sizes = np.minimum(lengths, rule.window)[item_indices]
            word_offsets = arrays.lengths_to_offsets(tokens.types == WORD)
            hashes = arrays.span_hashes(
                tokens.canonical() + tokenization, starts, starts + sizes
            )
            selected = np.sort(
                np.unique(hashes + item_indices.astype(np.uint64), return_index=True)[1]
            )
            selected = selected[
                (word_offsets[starts + sizes] - word_offsets[starts])[selected]
                >= rule.min_words
            ]

            token_indices = arrays.ranges(starts[selected], sizes[selected])
            num_covered = np.diff(
                np.searchsorted(np.unique(token_indices), tokens.bounds)
            )
            item_columns = {
                "reading": np.full(len(selected), tokenization, np.int32),
                "types": arrays.to_list_array(
                    tokens.types[token_indices],
                    arrays.lengths_to_offsets(sizes[selected]),
                ),
                "tokens": num_covered[item_indices[selected]].astype(np.int32),
            }
            yield pa.record_batch(
                _build_window_columns(
                    chunk, tokens, starts[selected], sizes[selected], hashes[selected]
                )
                | item_columns
            )


def _build_window_filter(wanted: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the item window sizes and the Bloom filter bitmap, which Spark aggregates into at most 2**19 words."""
    word_index = F.shiftright(F.pmod("hash", F.lit(2**FILTER_BITS)), 6)
    nonzero_words = (
        wanted.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, "<i8")
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return [
        size for (size,) in wanted.select(F.size("types")).distinct().collect()
    ], bitmap.view(np.uint8)


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], window_filter: Broadcast
) -> Iterator[pa.RecordBatch]:
    sizes, bitmap = window_filter.value
    for chunk in arrays.iter_chunks(batches):
        for tokenization, tokens in enumerate(
            tokenize_literal_and_template(decode_texts(chunk["text"]))
        ):
            canonical = tokens.canonical() + tokenization
            for size in sizes:
                hashes = arrays.span_hashes(
                    canonical, slice(None, -size), slice(size, None)
                )
                bit_indices = hashes.view(np.int64) & (2**FILTER_BITS - 1)
                starts = np.flatnonzero(
                    bitmap.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
                    & 1
                    != 0
                )
                starts = starts[
                    starts + size
                    <= tokens.bounds[np.searchsorted(tokens.bounds, starts, "right")]
                ]
                yield pa.record_batch(
                    _build_window_columns(
                        chunk,
                        tokens,
                        starts,
                        np.full(len(starts), size),
                        hashes[starts],
                    )
                )


def _verify_occurrences(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    """Yield one row per occurrence that meets the rule's coverage and consistency thresholds."""
    for batch in batches:
        row_indices, coverages, changed_slots = [], [], []
        for row_index, (matches, num_tokens) in enumerate(
            zip(batch["matches"], batch["tokens"].to_pylist())
        ):
            for occurrence in _find_occurrences(matches.as_py(), rule.window):
                slots = [token for token in occurrence.values() if token[0] != WORD]
                if len(occurrence) >= min(
                    rule.enough, num_tokens
                ) and _count_consistent_slots(slots) >= rule.consistency * len(slots):
                    row_indices.append(row_index)
                    coverages.append(len(occurrence) / num_tokens)
                    changed_slots.append(
                        sum(
                            item_value != doc_value
                            for _, item_value, doc_value in slots
                        )
                    )
        verified = batch.select(["digest", "owner"]).take(
            pa.array(row_indices, pa.int64())
        )
        verified = verified.append_column("coverage", pa.array(coverages, pa.float64()))
        yield verified.append_column(
            "changed_slots", pa.array(changed_slots, pa.int32())
        )


def _find_occurrences(
    matches: list[dict], max_drift: int
) -> Iterator[dict[int, tuple]]:
    """Chain aligned matches into occurrences, each mapping item position to (type, item value, document value)."""
    occurrence, item_position, offset = {}, 0, 0
    for match in matches:
        if occurrence and (
            match["place"] <= item_position
            or abs(match["at"] - match["place"] - offset) > max_drift
        ):
            yield occurrence
            occurrence = {}
        item_position = match["place"]
        offset = match["at"] - match["place"]
        occurrence.update(
            enumerate(
                zip(match["types"], match["fillers"], match["found"]), item_position
            )
        )
    yield occurrence


def _count_consistent_slots(slots: list[tuple]) -> int:
    """Count the slots consistent with one substitution mapping, built greedily from the most frequent replacements."""
    mapped_values = set()
    used_names = set()
    num_consistent = 0
    for (slot_type, item_value, doc_value), frequency in Counter(slots).most_common():
        if (slot_type, item_value) not in mapped_values and not (
            slot_type == NAME and doc_value in used_names
        ):
            mapped_values.add((slot_type, item_value))
            used_names.add(doc_value)
            num_consistent += frequency
    return num_consistent
