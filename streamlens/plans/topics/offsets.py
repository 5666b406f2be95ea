"""Topic offset tracking: consumer group commits, missing offsets and consumer lag."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import coalesce_zero
from streamlens.operators.ordering import with_next_row
from streamlens.sources.sinks import write_table
from streamlens.sources.tables import GROUP_COMMITS, TOPIC_RECORDS
from streamlens.sources.topics import Topic, records_to_lines
from streamlens.storage import broadcast_if_small, new_scratch_path

PARTITION_KEYS = ["topic", "partition_id"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest ``next_offset`` per partition, even if that commit rewinds or clears the offset."""
    latest_offset = F.max_by("next_offset", F.struct("commit_ts", "commit_id"))
    return commits.groupBy("group_name", *PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def start_positions(
    records: DataFrame, commits: DataFrame, group: str, topic: str
) -> DataFrame:
    """Return each partition's ``start_offset`` and ``start_rule`` for a consumer resuming from ``group``.

    Uses the committed offset, falling back to the end offset if there is no commit or its record has expired.
    """
    is_topic = F.col("topic") == topic
    bounds = F.min("record_offset").alias("first"), F.max("record_offset").alias("last")
    retained_ranges = records.filter(is_topic).groupBy(*PARTITION_KEYS).agg(*bounds)
    committed = get_latest_commits(
        commits.filter(is_topic & (F.col("group_name") == group))
    )
    has_valid_commit = F.col("next_offset") >= F.coalesce("first", "next_offset")
    return retained_ranges.join(committed, PARTITION_KEYS, "full").select(
        *PARTITION_KEYS,
        F.when(has_valid_commit, F.col("next_offset"))
        .otherwise(coalesce_zero(F.col("last") + 1))
        .alias("start_offset"),
        F.when(has_valid_commit, "committed").otherwise("latest").alias("start_rule"),
    )


def resume_from_group_offsets(
    topic: Topic, records: DataFrame, commits: DataFrame
) -> Topic:
    """Return a copy of ``topic`` with per-partition starting offsets that resume from its consumer group."""
    positions = start_positions(records, commits, topic.group, topic.name)
    return replace(
        topic, start=dict(positions.select("partition_id", "start_offset").collect())
    )


def topic_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    group: str = "monitor",
    topic: str = "access",
) -> DataFrame:
    """Read the lines of a topic that a consumer group has not consumed yet, without committing offsets.

    Writes each partition's starting offset to ``start_positions``.
    """
    records = TOPIC_RECORDS.read(spark, data_dir).filter(F.col("topic") == topic)
    positions = write_table(
        start_positions(records, GROUP_COMMITS.read(spark, data_dir), group, topic),
        f"{output or new_scratch_path(spark, 'resume')}/start_positions",
    )
    unread = records.join(positions, PARTITION_KEYS).filter(
        F.col("record_offset") >= F.col("start_offset")
    )
    return (
        records_to_lines(unread)
        .select("partition_id", "record_offset", "record_ts", "raw_line")
        .distinct()
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag and oldest unread timestamp per partition."""
    positions = broadcast_if_small(
        get_latest_commits(GROUP_COMMITS.read(spark, data_dir))
    )
    is_unread = F.col("record_offset") >= F.col("next_offset")
    end_offset = F.max("record_offset") + 1
    lag = end_offset - F.col("next_offset")
    return (
        _read_record_times(spark, data_dir)
        .distinct()
        .join(positions, PARTITION_KEYS)
        .unionByName(positions, allowMissingColumns=True)
        .groupBy("group_name", *PARTITION_KEYS, "next_offset")
        .agg(
            end_offset.alias("end_offset"),
            F.when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
            F.when(F.col("next_offset").isNotNull(), F.count_if(is_unread)).alias(
                "unread_records"
            ),
            F.min(F.when(is_unread, F.col("record_ts"))).alias("oldest_unread_ts"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for missing offsets, duplicate records and out-of-order timestamps."""
    records = _read_record_times(spark, data_dir)
    gap_size = F.col("next.record_offset") - F.col("record_offset") - 1
    audit = (
        with_next_row(records, ["record_offset"], PARTITION_KEYS, distinct=True)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count("*").alias("record_count"),
            coalesce_zero(F.sum(gap_size)).alias("missing_offsets"),
            F.count_if(gap_size > 0).alias("gap_count"),
            coalesce_zero(F.max(gap_size)).alias("largest_gap"),
            F.count_if(F.col("next.record_ts") < F.col("record_ts")).alias(
                "time_reversals"
            ),
        )
    )
    return audit.join(
        records.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("fetched")),
        PARTITION_KEYS,
    ).select(
        *PARTITION_KEYS,
        "first_offset",
        "last_offset",
        "record_count",
        (F.col("fetched") - F.col("record_count")).alias("repeat_count"),
        "missing_offsets",
        "gap_count",
        "largest_gap",
        "time_reversals",
    )


def _read_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOPIC_RECORDS.read(spark, data_dir).select(
        *PARTITION_KEYS, "record_offset", "record_ts"
    )
