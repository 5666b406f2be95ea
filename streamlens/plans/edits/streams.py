"""Streaming jobs over edits: event-time totals, sessionization and mass removal alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import byte_change, edit_count, net_bytes
from streamlens.functions.times import MINUTE_MS, STREAM_TIME
from streamlens.operators.recurrence import pair_matching_windows
from streamlens.operators.windows import EDIT_WINDOW_MS, edit_totals
from streamlens.plans.edits.monitor import EDIT_DELAY_MS, read_edits
from streamlens.sources.tables import EDIT_EVENTS
from streamlens.sources.topics import Topic
from streamlens.streaming.job import StreamJob
from streamlens.streaming.ordered import finalize_events
from streamlens.streaming.replay import ReplaySpec, replay
from streamlens.streaming.source_time import aggregate_event_time_windows

REMOVAL_ALARM_SCHEMA = "user_name string, first_start timestamp, second_start timestamp, first_net_bytes bigint, second_net_bytes bigint"


def ascending_totals_job(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """Append three-second totals to ``windows`` from a feed ordered by ``edit_ts``, with no watermark delay."""
    job = StreamJob(spark, output, checkpoint)
    edits = EDIT_EVENTS.stream(spark, source).select(
        "edit_ts", "user_name", "byte_diff"
    )
    aggregates = [edit_count(), net_bytes()]
    windows = aggregate_event_time_windows(
        job,
        edits,
        ["user_name"],
        "edit_ts",
        aggregates,
        length_ms=EDIT_WINDOW_MS,
        delay_ms=0,
    )
    job.write_table("windows", windows)
    return job


def stream_ascending_edit_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored edits in event-time order and return the window totals. The last window stays open."""
    spec = ReplaySpec(EDIT_EVENTS, data_dir, order="edit_ts", deliveries=2)
    return replay(spark, ascending_totals_job, spec, output, end_input=False).read(
        "windows"
    )


def edit_sessions_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    gap_ms: int = 5 * MINUTE_MS,
) -> StreamJob:
    """Append each user's edit sessions to ``sessions``. A session ends after more than ``gap_ms`` of inactivity."""
    job = StreamJob(spark, output, checkpoint)
    sessions = (
        _read_deduplicated_user_edits(job, source)
        .groupBy("user_name", F.session_window(STREAM_TIME, f"{gap_ms} milliseconds"))
        .agg(
            F.min("arrival_ts").alias("session_start"),
            F.max("arrival_ts").alias("last_edit_ts"),
            edit_count(),
            net_bytes(),
            F.sum(F.abs(byte_change())).alias("churn_bytes"),
        )
    )
    job.write_table("sessions", sessions.drop("session_window"))
    return job


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored edits and return the totals per user and session."""
    return replay(
        spark, edit_sessions_job, ReplaySpec(EDIT_EVENTS, data_dir), output
    ).read("sessions")


def mass_removal_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    removed_bytes: int = 1_000,
    within_ms: int = 10 * MINUTE_MS,
) -> StreamJob:
    """Append a JSON line to ``alarms`` when a user makes repeated mass removals.

    An alarm requires a net removal of at least ``removed_bytes`` in each of two windows within ``within_ms``.
    """
    job = StreamJob(spark, output, checkpoint)
    is_mass_removal = F.col("net_bytes") <= -removed_bytes
    totals = edit_totals(_read_deduplicated_user_edits(job, source)).select(
        "user_name", "window_start", "net_bytes"
    )
    removals = job.through_table("removals", totals.filter(is_mass_removal))
    pairs = pair_matching_windows(
        removals,
        is_mass_removal,
        ["user_name"],
        within_ms=within_ms,
        shards=job.shards(),
    )
    alarm = F.struct(
        "user_name",
        *(
            F.col(f"{side}.window_start").alias(f"{side}_start")
            for side in ("first", "second")
        ),
        *(
            F.col(f"{side}.net_bytes").alias(f"{side}_net_bytes")
            for side in ("first", "second")
        ),
    )
    job.write_lines("alarms", pairs, F.to_json(alarm, {"timeZone": "UTC"}))
    return job


def stream_mass_removal_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored edits and return alarms for users with two mass removals within ten minutes."""
    job = replay(spark, mass_removal_job, ReplaySpec(EDIT_EVENTS, data_dir), output)
    return spark.read.schema(REMOVAL_ALARM_SCHEMA).json(job.path("alarms"))


def _read_deduplicated_user_edits(job: StreamJob, source: str | Topic) -> DataFrame:
    edits = read_edits(job, source).filter(F.col("user_name").isNotNull())
    return finalize_events(
        job,
        edits.select("seq", "arrival_ts", "user_name", "byte_diff"),
        "arrival_ts",
        EDIT_DELAY_MS,
    )
