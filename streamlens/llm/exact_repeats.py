"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A *window* is a suffix truncated to the match length. Sorting all windows in a corpus makes duplicates
adjacent, but shuffling them individually would multiply the data size by that length. Instead, the first
radix digit is the window's *anchor* (minimizer): its half-length substring with the smallest hash. Equal
windows share an anchor, as do long runs of consecutive windows, which are shuffled as one text *segment*.

1. Count anchors. A window whose anchor occurs only once is unique and needs no further sorting.
2. Bucket the remaining segments by anchor. One task sorts each bucket, eight bytes at a time.
3. Split oversized buckets by a longer substring of their windows, and finally by the full window.

Hashes are used only for bucketing. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm import arrays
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
from streamlens.operators.joins import skew_join

DIGIT_BYTES = 8
SEGMENTS_PER_BATCH = 4096

# A segment's ``start`` within its text, its number of ``windows``, and its anchor's ``offset`` within the segment.
LOCATION_SCHEMA = "text_id bigint, bucket bigint, start int, windows int, offset int"
RUN_SCHEMA = "text_id bigint, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, max_bucket_size: int = 512
) -> DataFrame:
    """Add ``spans``, the merged (start, end) byte ranges removed as duplicates, and ``kept``, the remaining bytes.

    A byte is removed if it falls in a window of ``length`` UTF-8 bytes that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones. ``max_bucket_size``
    limits the number of segments sorted per bucket and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Every row is returned and
    counts as an occurrence regardless of its id, so duplicate rows lose all their text. Empty input gives
    empty output.
    """
    if length < DIGIT_BYTES:
        raise ValueError(f"length must be at least {DIGIT_BYTES}")
    with workspace(docs.sparkSession) as work:
        texts = deduplicate_texts(docs, work)
        duplicate_texts = texts.filter(
            (F.col("copies") > 1) & (F.octet_length("text") >= length)
        )
        full_text_runs = duplicate_texts.select(
            "text_id", F.lit(0).alias("start"), F.octet_length("text").alias("end")
        )
        anchors = work.store(
            texts.select("text_id", "text").mapInArrow(
                partial(_extract_anchors, length=length), LOCATION_SCHEMA
            )
        )
        periodic_runs = anchors.filter("bucket IS NULL").selectExpr(
            "text_id", "start", f"start + windows + {length} - 1"
        )
        runs = _find_duplicate_runs(
            _find_candidate_segments(anchors, texts, length, work),
            length,
            max_bucket_size,
            work,
        )
        runs_by_text = reduce(
            DataFrame.union, [full_text_runs, periodic_runs, *runs]
        ).groupBy("text_id")
        runs_by_text = runs_by_text.agg(
            F.collect_list(F.array("start", "end")).alias("runs")
        )
        runs_by_digest = work.keep(
            runs_by_text.join(texts, "text_id").select("digest", "runs")
        )

    schema = "spans array<struct<start: int, end: int>>, kept binary"
    content = text_or_empty("doc.text").cast("binary")
    return unpack_docs(
        with_computed_columns(
            join_by_text_digest(docs, runs_by_digest),
            _remove_spans,
            schema,
            content,
            F.col("runs"),
        ),
        "spans",
        "kept",
    )


def find_duplicate_windows(
    content: np.ndarray, starts: np.ndarray, first_digits: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``starts`` whose ``length``-byte window equals another window with the same first digit.

    Each radix pass sorts only the groups that differ on the current digit, then drops singleton groups.
    The groups remaining at full depth are the duplicate windows.
    """
    digits_by_offset = np.ndarray(
        len(content) - DIGIT_BYTES + 1, ">u8", content, strides=1
    ).astype(np.uint64)
    order = np.argsort(first_digits, kind="stable")
    starts, is_group_start = _drop_singleton_groups(
        starts[order], arrays.run_start_mask(first_digits[order])
    )
    for depth in range(0, length, DIGIT_BYTES):
        digits = digits_by_offset[min(depth, length - DIGIT_BYTES) :].take(starts)
        is_split_point = arrays.run_start_mask(digits) & ~is_group_start
        if is_split_point.any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split_point]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            starts[to_sort], digits[to_sort] = starts[order], digits[order]
            starts, is_group_start = _drop_singleton_groups(
                starts, is_group_start | arrays.run_start_mask(digits)
            )
    return starts


def _drop_singleton_groups(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop groups of size one. ``is_group_start`` marks the first element of each group."""
    keep_mask = ~arrays.alone(is_group_start)
    return starts[keep_mask], is_group_start[keep_mask]


def _find_candidate_segments(
    anchors: DataFrame, texts: DataFrame, length: int, work: Workspace
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes in ``piece``."""
    locations = F.collect_list(F.struct(*anchors.columns, "pieces")).alias("places")
    candidates = join_texts(
        work.store(_drop_singleton_buckets(anchors).groupBy("text_id").agg(locations)),
        texts,
    )
    schema = f"{LOCATION_SCHEMA}, pieces bigint, piece binary"
    return work.store(
        candidates.select("text", "places").mapInArrow(
            partial(_extract_segment_bytes, length=length), schema
        )
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        locations = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
        content, bounds = arrays.flatten_bytes(chunk["text"])
        starts = (
            bounds[arrays.parent_indices(chunk["places"].offsets.to_numpy())]
            + locations["start"].to_numpy()
        )
        ends = starts + locations["windows"].to_numpy() + length - 1
        for batch_start in range(0, len(locations), SEGMENTS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + SEGMENTS_PER_BATCH)
            segments = [
                content[start:end].tobytes()
                for start, end in zip(
                    starts[batch_slice].tolist(), ends[batch_slice].tolist()
                )
            ]
            yield locations[batch_slice].append_column("piece", pa.array(segments))


def _drop_singleton_buckets(segments: DataFrame) -> DataFrame:
    """Drop buckets with a single segment and add the bucket size as ``pieces``."""
    bucket_sizes = segments.groupBy("bucket").agg(F.count("*").alias("pieces"))
    return skew_join(segments, bucket_sizes.filter(F.col("pieces") > 1), ["bucket"])


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        content, bounds = arrays.flatten_bytes(chunk["text"])
        for base in range(0, len(content) - length + 1, arrays.CHUNK_BYTES):
            block = content[base : base + arrays.CHUNK_BYTES + length - 1]
            hashes, anchors = _compute_minimizers(block, length)
            # A segment ends when the anchor changes or at the last window of its text.
            is_segment_start = arrays.run_start_mask(anchors)
            is_segment_start[
                bounds[(bounds >= base) & (bounds < base + len(is_segment_start))]
                - base
            ] = True
            starts = np.flatnonzero(is_segment_start)
            text_indices = np.searchsorted(bounds, base + starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(is_segment_start)),
                bounds[text_indices + 1] - base - length + 1,
            )
            starts, text_indices, window_counts = (
                values[ends > starts]
                for values in (starts, text_indices, ends - starts)
            )
            buckets = hashes[anchors[starts]].view(np.int64)
            offsets = anchors[starts] - starts

            # Periodic text would produce one identical segment per period. Keep the first as a candidate,
            # and reuse the second, with a null bucket, to mark the entire run as a duplicate.
            is_periodic = np.zeros(len(starts), bool)
            keep_mask = np.ones(len(starts), bool)
            run_bounds = arrays.run_offsets(
                text_indices, buckets, window_counts, offsets
            )
            for first, end in np.column_stack([run_bounds[:-1], run_bounds[1:]])[
                np.diff(run_bounds) > 2
            ]:
                period = window_counts[first]
                run = block[starts[first] : starts[end - 1] + period + length - 1]
                if np.array_equal(run[period:], run[:-period]):
                    starts[first + 1], window_counts[first + 1] = (
                        starts[first],
                        len(run) - length + 1,
                    )
                    is_periodic[first + 1], keep_mask[first + 2 : end] = True, False

            locations = {
                "start": base + starts - bounds[text_indices],
                "windows": window_counts,
                "offset": offsets,
            }
            keys = {
                "text_id": chunk["text_id"].take(text_indices),
                "bucket": pa.array(buckets, mask=is_periodic),
            }
            yield pa.record_batch(
                keys | {name: locations[name].astype(np.int32) for name in locations}
            ).filter(keep_mask)


def _compute_minimizers(
    content: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all half-length substring hashes and each window's minimizer position (leftmost on ties)."""
    anchor_length = length // 2
    position_mask = np.uint64(2**32 - 1)
    hashes = arrays.span_hashes(
        content, slice(None, -anchor_length), slice(anchor_length, None)
    )
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = length - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return hashes, (minimizers & position_mask).view(np.int64)


def _find_duplicate_runs(
    segments: DataFrame, length: int, max_bucket_size: int, work: Workspace
) -> Iterator[DataFrame]:
    """Yield runs of duplicate windows as (text_id, start, end) for each level of bucket splitting."""
    sort_buckets = partial(_sort_buckets, length=length)
    for next_width in (isqrt(length // 2), 1, None):
        yield work.store(
            map_sorted_partitions(
                segments.filter(F.col("pieces") <= max_bucket_size),
                sort_buckets,
                RUN_SCHEMA,
                "bucket",
            )
        )
        oversized_buckets = segments.filter(F.col("pieces") > max_bucket_size)
        if oversized_buckets.isEmpty():
            return
        # Identical segments are duplicates in full. Keep one so the rest of the bucket can still match against it.
        first_location = F.min(F.struct("text_id", "start", "windows", "offset")).alias(
            "first"
        )
        distinct_segments = work.store(
            oversized_buckets.groupBy("piece").agg(
                F.count("*").alias("copies"), first_location
            )
        )
        duplicate_segments = oversized_buckets.join(
            distinct_segments.filter(F.col("copies") > 1), "piece", "left_semi"
        )
        yield work.store(
            duplicate_segments.selectExpr(
                "text_id", "start", "start + length(piece) AS end"
            )
        )
        if next_width:
            segments = work.store(
                _drop_singleton_buckets(
                    _split_segments(
                        distinct_segments.select("piece", "first.*"), next_width, length
                    )
                )
            )


def _split_segments(segments: DataFrame, width: int, length: int) -> DataFrame:
    """Split segments at anchor offsets divisible by ``width`` and bucket each part by the bytes its windows share."""
    offset = F.col("offset")
    last_window = F.col("windows") - 1
    min_offset = offset - last_window
    parts = segments.withColumn(
        "low",
        F.explode(F.sequence(min_offset - min_offset % width, offset, F.lit(width))),
    )
    shared_start = offset - F.col("low")
    first_window = F.greatest(shared_start - width + 1, F.lit(0))
    window_count = F.least(shared_start, last_window) - first_window + 1
    return parts.select(
        F.xxhash64(F.substring("piece", shared_start + 1, length - width + 1)).alias(
            "bucket"
        ),
        "text_id",
        (F.col("start") + first_window).alias("start"),
        window_count.alias("windows"),
        (offset - first_window).alias("offset"),
        F.substring("piece", first_window + 1, window_count + length - 1).alias(
            "piece"
        ),
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        buckets, starts, window_counts, offsets = arrays.columns_to_numpy(
            batch, "bucket", "start", "windows", "offset"
        )
        encoded = batch["piece"].dictionary_encode()
        content, bounds = arrays.flatten_bytes(encoded.dictionary)
        segment_ids = encoded.indices.to_numpy()
        _, first_rows, copies = np.unique(
            segment_ids, return_index=True, return_counts=True
        )

        suffixes = arrays.ranges(bounds[:-1], window_counts[first_rows])
        anchor_digits = np.cumsum(arrays.run_start_mask(buckets)) * length - offsets
        is_duplicate = np.zeros(len(content), bool)
        is_duplicate[suffixes] = np.repeat(copies > 1, window_counts[first_rows])
        first_digits = arrays.ranges(
            anchor_digits[first_rows], window_counts[first_rows]
        )
        is_duplicate[
            find_duplicate_windows(content, suffixes, first_digits, length)
        ] = True

        run_starts, run_ends = arrays.find_true_runs(is_duplicate)
        first_runs = np.searchsorted(run_starts, bounds)
        run_counts = np.diff(first_runs)[segment_ids]
        run_indices = arrays.ranges(first_runs[segment_ids], run_counts)
        shifts = np.repeat(starts - bounds[segment_ids], run_counts)
        yield pa.record_batch(
            {
                "text_id": np.repeat(batch["text_id"].to_numpy(), run_counts),
                "start": (run_starts[run_indices] + shifts).astype(np.int32),
                "end": (run_ends[run_indices] + shifts + length - 1).astype(np.int32),
            }
        )


def _remove_spans(texts: pa.Array, runs: pa.Array) -> tuple[list, list]:
    spans = [arrays.merge_spans(text_runs or ()) for text_runs in runs.to_pylist()]
    return spans, list(map(arrays.without_spans, texts.to_pylist(), spans))
