"""Sequence monitor: emits a label whenever an 'a' event is immediately followed by a 'b' event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import match_label
from streamlens.operators.tokens import parse_token_lines
from streamlens.sources.tables import TOKEN_LINES, TOPIC_RECORDS
from streamlens.sources.topics import Topic
from streamlens.streaming.batches import (
    BatchWriter,
    create_batch_text_writer,
    create_batch_table_writer,
)
from streamlens.streaming.clock import with_processing_time
from streamlens.streaming.job import StreamJob
from streamlens.streaming.ordered import write_followed_by
from streamlens.streaming.replay import ReplaySpec, replay

# Allowed lateness for out-of-order token events.
SEQUENCE_DELAY_MS = 1_000
MATCH_SCHEMA = (
    "first_seq bigint, second_seq bigint, match_ts timestamp, match_label string"
)
KEYED_MATCH_SCHEMA = "partition_id bigint, record_offset bigint, record_key binary, match_ts timestamp, match_label string"


def sequence_monitor_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    timed_by: str = "arrival",
    delay_ms: int = SEQUENCE_DELAY_MS,
) -> StreamJob:
    """Detect each 'a' immediately followed by a 'b' in the stream, across all producers.

    Each match is written to the ``matches`` table, and its label, e.g. ``a1b2``, to the ``labels`` text sink.

    ``timed_by`` is 'arrival' (the line's own timestamp) or 'clock' (processing time, so one producer's
    clock skew cannot make other events late). Lines that are read together are ordered by ``seq``.
    """
    if timed_by not in ("arrival", "clock"):
        raise ValueError(f"timed_by must be 'arrival' or 'clock', not {timed_by!r}")
    job = StreamJob(spark, output, checkpoint)
    append_matches = create_batch_table_writer(job, "matches", MATCH_SCHEMA)
    append_labels = create_batch_text_writer(job, "labels", F.col("match_label"))

    def write_matches(matches: DataFrame, batch_id: int) -> None:
        append_matches(
            matches.withColumns(
                {"first_seq": F.col("first.seq"), "second_seq": F.col("second.seq")}
            ),
            batch_id,
        )
        append_labels(matches, batch_id)

    lines = job.read_lines(source, TOKEN_LINES)
    lines = with_processing_time(lines) if timed_by == "clock" else lines
    _match_a_then_b(
        job,
        lines,
        write_matches,
        keys=[],
        order=["arrival_ts", "seq"],
        delay_ms=delay_ms,
    )
    return job


def sequence_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored token lines through the sequence monitor and return its matches."""
    return replay(
        spark, sequence_monitor_job, ReplaySpec(TOKEN_LINES, data_dir), output
    ).read("matches")


def keyed_sequence_job(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    delay_ms: int = SEQUENCE_DELAY_MS,
) -> StreamJob:
    """Append each 'a' immediately followed by a 'b' to ``matches``, matching per record key across partitions.

    Events are ordered by record timestamp. Records without a timestamp are dropped.
    """
    job = StreamJob(spark, output, checkpoint)
    append_matches = create_batch_table_writer(job, "matches", KEYED_MATCH_SCHEMA)

    def write_matches(matches: DataFrame, batch_id: int) -> None:
        append_matches(
            matches.select("*", "first.partition_id", "first.record_offset"), batch_id
        )

    order = ["record_ts", "partition_id", "record_offset"]
    _match_a_then_b(
        job,
        job.read_lines(source, TOKEN_LINES),
        write_matches,
        ["record_key"],
        order,
        delay_ms,
    )
    return job


def stream_sequence_keyed_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored 'tokens' topic, restarting the job once midway, and return the keyed matches."""
    spec = ReplaySpec(
        TOPIC_RECORDS, data_dir, order="record_ts", deliveries=2, topic="tokens"
    )
    return replay(spark, keyed_sequence_job, spec, output, restart=True).read("matches")


def _match_a_then_b(
    job: StreamJob,
    lines: DataFrame,
    write_matches: BatchWriter,
    keys: list[str],
    order: list[str],
    delay_ms: int,
) -> None:
    """Pass matches to ``write_matches``, adding ``match_label`` and ``match_ts`` (the second event's timestamp)."""
    match_columns = {
        "match_ts": F.col("second")[order[0]],
        "match_label": match_label(
            F.col("first.event_value"), F.col("second.event_value")
        ),
    }
    write_followed_by(
        job,
        "matches",
        parse_token_lines(lines).select(*keys, *order, "is_a", "is_b", "event_value"),
        lambda matches, batch_id: write_matches(
            matches.withColumns(match_columns), batch_id
        ),
        first=F.col("is_a"),
        second=F.col("is_b"),
        keys=keys,
        order=order,
        delay_ms=delay_ms,
    )
