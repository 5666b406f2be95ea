"""Resume sequence monitoring from a consumer group's committed offsets, starting with its backlog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import match_label
from streamlens.operators.tokens import parse_token_lines
from streamlens.plans.topics.offsets import resume_from_group_offsets
from streamlens.sources.tables import GROUP_COMMITS, TOKEN_LINES, TOPIC_RECORDS
from streamlens.sources.topics import OFFSET_BITS, POSITION_SCHEMA, Topic
from streamlens.streaming.appends import AppendOnceTable
from streamlens.streaming.batches import (
    CarryoverTable,
    create_batch_text_writer,
    create_batch_table_writer,
)
from streamlens.streaming.clock import with_processing_time
from streamlens.streaming.job import StreamJob
from streamlens.streaming.ordered import write_batch_matches
from streamlens.streaming.replay import ReplaySpec, replay

EVENT_COLUMNS = [
    "seq",
    "partition_id",
    "record_offset",
    "arrival_ts",
    "parse_status",
    "event_type",
    "event_value",
]
MATCH_SCHEMA = (
    "first_partition bigint, first_offset bigint, second_partition bigint, second_offset bigint,"
    " match_ts timestamp, match_label string"
)
READ_ORDER = ["batch", "partition_id", "record_offset"]


def topic_sequence_job(
    spark: SparkSession, source: Topic, output: str, checkpoint: str
) -> StreamJob:
    """Match each 'a' record immediately followed by a 'b' in a topic's read order, ignoring timestamps and keys.

    Records in a micro-batch are ordered by partition, then offset. The ``events`` table stores each record once,
    even if it is redelivered much later, with its processing time and parse status. A match is written to
    the ``matches`` table, and its label to the ``labels`` text sink, as soon as its 'b' is read.
    """
    job = StreamJob(spark, output, checkpoint)
    events = parse_token_lines(
        with_processing_time(job.read_lines(source, TOKEN_LINES))
    )
    events = events.select(*EVENT_COLUMNS, "is_a", "is_b")
    append_new_events = AppendOnceTable(
        job, "events", events.schema, ["partition_id", "record_offset"]
    ).append
    carryover = CarryoverTable(job, "last_a", _with_batch_id(events, 0).schema)
    append_matches = create_batch_table_writer(job, "matches", MATCH_SCHEMA)
    append_labels = create_batch_text_writer(job, "labels", F.col("match_label"))

    def write_matches(pairs: DataFrame, batch_id: int) -> None:
        append_matches(_format_matches(pairs), batch_id)
        append_labels(_format_matches(pairs), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            candidate_events = carryover.received_by(batch_id).unionByName(
                _with_batch_id(append_new_events(batch, batch_id), batch_id)
            )
            write_batch_matches(
                candidate_events,
                F.col("is_a"),
                F.col("is_b"),
                READ_ORDER,
                write_matches,
                batch_id,
                carryover,
            )

    job.for_each_batch("matches", events, process_batch)
    return job


def sequence_topic_takeover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    group: str = "monitor",
    topic: str = "tokens",
) -> DataFrame:
    """Process a consumer group's backlog in a stored topic of token lines and return the matches."""
    stored_topic = Topic(TOPIC_RECORDS.location(data_dir), topic, group)
    resumed_topic = resume_from_group_offsets(
        stored_topic,
        TOPIC_RECORDS.read(spark, data_dir),
        GROUP_COMMITS.read(spark, data_dir),
    )

    def build_job(session: SparkSession, broker: str, *paths: str) -> StreamJob:
        return topic_sequence_job(
            session, replace(resumed_topic, location=broker), *paths
        )

    spec = ReplaySpec(
        TOPIC_RECORDS,
        data_dir,
        "place",
        deliveries=2,
        derive=lambda records: _with_replay_position(records, resumed_topic),
    )
    return replay(spark, build_job, spec, output, end_input=False).read("matches")


def _with_batch_id(events: DataFrame, batch_id: int) -> DataFrame:
    return events.withColumn("batch", F.lit(batch_id).cast("bigint"))


def _format_matches(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("first.partition_id").alias("first_partition"),
        F.col("first.record_offset").alias("first_offset"),
        F.col("second.partition_id").alias("second_partition"),
        F.col("second.record_offset").alias("second_offset"),
        F.col("second.arrival_ts").alias("match_ts"),
        match_label(F.col("first.event_value"), F.col("second.event_value")).alias(
            "match_label"
        ),
    )


def _with_replay_position(records: DataFrame, resumed_topic: Topic) -> DataFrame:
    """Add a ``place`` sort key, non-decreasing in read order, so the backlog splits evenly across deliveries."""
    start_offsets = records.sparkSession.createDataFrame(
        list(resumed_topic.start.items()), POSITION_SCHEMA
    )
    is_unread = (F.col("topic") == resumed_topic.name) & (
        F.col("record_offset") >= F.col("start_offset")
    )
    normalized_offset = F.least(
        F.greatest(F.col("record_offset") / 2**OFFSET_BITS, F.lit(0.0)), F.lit(1.0)
    )
    joined = records.join(F.broadcast(start_offsets), "partition_id", "left")
    return joined.withColumn(
        "place", F.when(is_unread, F.col("partition_id") + normalized_offset)
    )
