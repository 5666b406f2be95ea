"""Jobs that copy a topic's raw lines to a table or another topic without parsing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import decode_utf8
from streamlens.sources.tables import TOPIC_RECORDS
from streamlens.sources.topics import Topic, records_to_lines
from streamlens.streaming.appends import AppendOnceTable
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, replay

POSITION_COLUMNS = ["partition_id", "record_offset"]


def topic_lines_job(
    spark: SparkSession, source: Topic, output: str, checkpoint: str
) -> StreamJob:
    """Append a topic's records to the ``lines`` table as text with an arrival timestamp.

    Records are deduplicated by partition and offset, scanning only stored lines in overlapping offset
    ranges. This needs no streaming state and is exact regardless of a duplicate's timestamp or delay.
    """
    job = StreamJob(spark, output, checkpoint)
    lines = records_to_lines(source.stream(spark, checkpoint))
    lines = lines.select(
        *POSITION_COLUMNS, "record_ts", "stamp_source", "raw_line", "arrival_ts", "seq"
    )
    job.for_each_batch(
        "lines",
        lines,
        AppendOnceTable(job, "lines", lines.schema, POSITION_COLUMNS).append,
    )
    return job


def topic_line_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Subscribe to the stored 'access' topic from its earliest offsets, and return its lines."""
    replay_spec = ReplaySpec(TOPIC_RECORDS, data_dir, order="record_ts", topic="access")
    job = replay(spark, topic_lines_job, replay_spec, output, end_input=False)
    return job.read("lines").drop("arrival_ts", "seq")


def relay_job(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
) -> StreamJob:
    """Relay a topic's lines to another topic as unkeyed, valid UTF-8 records with at-least-once delivery.

    The source partition and offset are sent as headers so that consumers can deduplicate.
    """
    job = StreamJob(spark, output, checkpoint)
    records = source.stream(spark, checkpoint).filter(F.col("payload").isNotNull())
    job.publish(
        target or job.topic(f"{source.name}_copy"),
        records,
        decode_utf8(F.col("payload")),
        *POSITION_COLUMNS,
    )
    return job


def raw_line_relay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the stored 'access' topic with one restart midway, and return the deduplicated output records."""
    replay_spec = ReplaySpec(
        TOPIC_RECORDS, data_dir, order="record_ts", deliveries=2, topic="access"
    )
    job = replay(spark, relay_job, replay_spec, output, end_input=False, restart=True)
    relayed = job.topic("access_copy").published(
        spark, *(f"{name} bigint" for name in POSITION_COLUMNS)
    )
    return relayed.select(
        *POSITION_COLUMNS, "topic", "record_key", "payload"
    ).distinct()
