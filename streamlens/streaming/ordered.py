"""Streaming pattern matching that requires individual events in event-time order.

A stateful function would process all events for a key in one task, or the entire stream if there is no
key. Instead, events are buffered in Spark's state store, partitioned by the whole row, until the
watermark passes them. Each micro-batch then covers a complete time range, which the batch operators
search in parallel. Only partial matches are carried over to the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.times import STREAM_TIME, add_ms
from streamlens.operators.patterns import (
    match_response_within,
    followed_by_with_pending,
    followed_by,
)
from streamlens.sources.tables import create_file_stream_reader
from streamlens.storage import SharedPath, cached
from streamlens.streaming.batches import BatchWriter, CarryoverTable
from streamlens.streaming.job import END_OF_TIME_MS, StreamJob
from streamlens.streaming.keyed import (
    STEP_SCHEMA,
    pair_consecutive_steps,
    step_columns,
    extract_pair_keys,
)


def finalize_events(
    job: StreamJob,
    events_df: DataFrame,
    time_col: str,
    delay_ms: int,
    show_end: bool = False,
) -> DataFrame:
    """Buffer events until the watermark passes them, and drop exact duplicates. See ``StreamJob.watermark``.

    Unlike ``dropDuplicates``, an aggregation combines any number of duplicates before the shuffle.
    """
    # Add 1 ms because Spark treats an event exactly at the watermark as late.
    watermarked_df = job.watermark(events_df, time_col, delay_ms + 1, show_end)
    return (
        watermarked_df.groupBy(*watermarked_df.columns)
        .count()
        .select(*watermarked_df.columns)
    )


def write_followed_by(
    job: StreamJob,
    name: str,
    events_df: DataFrame,
    write_batch: BatchWriter,
    *,
    first: Column,
    second: Column,
    order: Sequence[str],
    delay_ms: int,
    keys: Sequence[str] = (),
) -> None:
    """Write the ``followed_by`` matches in a stream. ``order`` must start with the event-time column.

    Without keys, at most one event is pending, and it is carried over to the next batch. With keys, any number
    can be pending, so each batch sends only its first and last event per key to a second query with keyed state.
    """
    if keys:
        _write_keyed_matches(
            job,
            name,
            finalize_events(job, events_df, order[0], delay_ms),
            write_batch,
            first,
            second,
            order,
            keys,
        )
        return

    def match_batch(
        batch_df: DataFrame, _: Column, batch_id: int, carryover: CarryoverTable
    ) -> None:
        write_batch_matches(
            batch_df, first, second, order, write_batch, batch_id, carryover
        )

    _for_each_finalized_batch(job, name, events_df, order[0], delay_ms, match_batch)


def write_batch_matches(
    batch_df: DataFrame,
    first: Column,
    second: Column,
    order: Sequence[str],
    write_batch: BatchWriter,
    batch_id: int,
    carryover: CarryoverTable,
) -> None:
    """Write the unkeyed matches in a finalized batch, and carry over its last event if it could start a match."""
    with cached(
        followed_by_with_pending(batch_df, first, second, order)
    ) as candidates_df:
        write_batch(candidates_df.filter(F.col("second").isNotNull()), batch_id)
        carryover.hand_on(
            batch_id, candidates_df.filter(F.col("second").isNull()).select("first.*")
        )


def write_answered_within(
    job: StreamJob,
    name: str,
    events_df: DataFrame,
    write_batch: BatchWriter,
    *,
    first: Column,
    second: Column,
    order: Sequence[str],
    within_ms: int,
    delay_ms: int,
    keys: Sequence[str] = (),
) -> None:
    """Apply ``match_response_within`` to a stream, writing each request once, on response or timeout."""

    def match_batch(
        batch_df: DataFrame,
        max_event_time: Column,
        batch_id: int,
        carryover: CarryoverTable,
    ) -> None:
        is_resolved = F.col("answer").isNotNull() | (
            add_ms(order[0], within_ms) <= max_event_time
        )
        with cached(
            match_response_within(batch_df, first, second, order, within_ms, keys)
        ) as requests_df:
            write_batch(requests_df.filter(is_resolved), batch_id)
            carryover.hand_on(batch_id, requests_df.filter(~is_resolved))

    _for_each_finalized_batch(job, name, events_df, order[0], delay_ms, match_batch)


def _write_keyed_matches(
    job: StreamJob,
    name: str,
    finalized_df: DataFrame,
    write_batch: BatchWriter,
    first: Column,
    second: Column,
    order: Sequence[str],
    keys: Sequence[str],
) -> None:
    events_df = finalized_df.drop(STREAM_TIME)
    boundary_dir = f"{job.checkpoint}/ends/{name}"

    def get_boundary_events(batch_df: DataFrame) -> DataFrame:
        event = F.struct(*events_df.columns)
        sort_key = F.struct(*order)
        closing = F.min_by(F.when(second, event), sort_key)
        opening = F.max_by(F.when(first, event), sort_key)
        return batch_df.groupBy(F.struct(*keys).alias("key")).agg(
            closing.alias("closing"), opening.alias("opening")
        )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.count():
            write_batch(followed_by(batch_df, first, second, order, keys), batch_id)
            step_cols = step_columns(
                F.col("key"), F.lit(batch_id), F.col("closing"), F.col("opening")
            )
            get_boundary_events(batch_df).select(step_cols).write.mode(
                "append"
            ).parquet(boundary_dir)

    SharedPath(job.spark, boundary_dir).make_folder()
    job.for_each_batch(name, events_df, match_batch)
    job.next_stage()
    cross_batch_df = pair_consecutive_steps(
        create_file_stream_reader(job.spark).schema(STEP_SCHEMA).parquet(boundary_dir),
        events_df.schema,
        job.shards(),
    )
    # The second query uses negative batch IDs so that its output never collides with the first query's.
    job.for_each_batch(
        f"{name}-across",
        extract_pair_keys(cross_batch_df, keys),
        lambda batch_df, batch_id: write_batch(batch_df, -1 - batch_id),
    )


def _for_each_finalized_batch(
    job: StreamJob,
    name: str,
    events_df: DataFrame,
    time_col: str,
    delay_ms: int,
    match_batch: Callable[[DataFrame, Column, int, CarryoverTable], None],
) -> None:
    """Call ``match_batch`` with the carried-over and newly finalized events, and the batch's maximum event time."""
    carryover = CarryoverTable(job, name, events_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_event_time_us = batch_df.agg(F.unix_micros(F.max(time_col))).first()[0]
        if max_event_time_us is not None:
            new_events_df = batch_df.filter(F.unix_millis(time_col) < END_OF_TIME_MS)
            combined_df = carryover.received_by(batch_id).unionByName(new_events_df)
            match_batch(
                combined_df,
                F.timestamp_micros(F.lit(max_event_time_us)),
                batch_id,
                carryover,
            )

    job.for_each_batch(
        name,
        finalize_events(job, events_df, time_col, delay_ms, show_end=True).drop(
            STREAM_TIME
        ),
        process_batch,
    )
