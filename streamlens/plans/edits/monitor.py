"""Edit volume monitor: net bytes changed per user in three-second windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import parse_tuple, format_tuple
from streamlens.functions.measures import byte_change, sums
from streamlens.operators.windows import (
    EDIT_WINDOW_MS,
    deduplicate_within_windows,
    edit_totals,
)
from streamlens.plans.ingest.events import read_edit_feed
from streamlens.sources.tables import EDIT_EVENTS, EDIT_FEED_LINES
from streamlens.sources.topics import Topic, may_contain_duplicates
from streamlens.streaming.clock import await_idle, sum_processing_time_windows
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, feed, replay, resolve_unused_output

# Allowed lateness: how long an edit window stays open after its end time.
EDIT_DELAY_MS = 2_000
# Schema of the record header that holds a published total's window start.
WINDOW_HEADER = "window_start_ms bigint"


def read_edits(job: StreamJob, source: str | Topic) -> DataFrame:
    """Read a stream of edits from a topic of JSON lines or a directory of typed edits."""
    return (
        read_edit_feed(job, source)
        if isinstance(source, Topic)
        else EDIT_EVENTS.stream(job.spark, source)
    )


def edit_monitor_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    window_ms: int = EDIT_WINDOW_MS,
    delay_ms: int = EDIT_DELAY_MS,
    console: bool = True,
) -> StreamJob:
    """Write net bytes per user and window, e.g. ``(Lumo,-7)``, to the ``lines`` text sink and the console.

    The text output omits the window, so the ``totals`` table stores the same rows with their window start.
    """
    job = StreamJob(spark, output, checkpoint)
    totals = _compute_closed_window_totals(
        job, read_edits(job, source), source, window_ms, delay_ms
    )
    _report_totals(
        job,
        job.through_table("totals", totals.withColumn("total_text", _format_total())),
        console,
    )
    return job


def edit_volume_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored edits through the edit volume monitor and return the reported totals."""
    return replay(
        spark, edit_monitor_job, ReplaySpec(EDIT_EVENTS, data_dir), output
    ).read("totals")


def edit_publisher_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
) -> StreamJob:
    """Read the JSON edit feed and publish each user's three-second total, e.g. ``(Lumo,-7)``, to a topic.

    The window start is sent as a record header. Invalid lines are written to ``quarantine``.
    """
    job = StreamJob(spark, output, checkpoint)
    totals = _compute_closed_window_totals(
        job, read_edit_feed(job, source), source, EDIT_WINDOW_MS, EDIT_DELAY_MS
    )
    publish_totals(job, totals, target or job.topic("edit_totals"))
    return job


def edit_totals_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the totals of the stored edit feed, and read the records back as a consumer would."""
    job = replay(
        spark, edit_publisher_job, ReplaySpec(EDIT_FEED_LINES, data_dir), output
    )
    payload_text = F.col("payload").cast("string")
    user_name, net_bytes = parse_tuple(payload_text)
    return (
        job.topic("edit_totals")
        .published(spark, WINDOW_HEADER)
        .select(
            user_name.alias("user_name"),
            F.timestamp_millis("window_start_ms").alias("window_start"),
            net_bytes.alias("net_bytes"),
            "topic",
            "record_key",
            payload_text.alias("payload_text"),
        )
    )


def clock_edit_monitor_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
    window_ms: int = EDIT_WINDOW_MS,
    delay_ms: int = EDIT_DELAY_MS,
    report: bool = True,
) -> StreamJob:
    """Append per-user totals to ``windows`` using processing time, so windows close even while the feed is idle.

    Edits are timestamped on read. With ``report``, the totals are also written to the ``lines`` text
    sink and the console, as in ``edit_monitor_job``. With ``target``, they are published to that topic,
    as in ``edit_publisher_job``. This job runs until it is stopped.
    """
    job = StreamJob(spark, output, checkpoint, has_timers=True)
    unit_count = F.lit(1).cast("long").alias("edits")
    edits = read_edits(job, source).select(
        "user_name", unit_count, byte_change().alias("net_bytes")
    )
    windows = job.through_table(
        "windows",
        sum_processing_time_windows(
            edits, "user_name", window_ms, delay_ms, job.shards()
        ),
    )
    if report:
        _report_totals(job, windows, console=True)
    if target:
        publish_totals(job, windows, target)
    return job


def stream_idle_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored edits through the processing-time monitor until it is idle, then sum its output per user."""
    with feed(spark, ReplaySpec(EDIT_EVENTS, data_dir)) as replay_feed:
        job = clock_edit_monitor_job(
            spark,
            replay_feed.source,
            resolve_unused_output(spark, output),
            replay_feed.checkpoint,
            report=False,
        )
        job.partitions = replay_feed.partitions
        with job.running(interval_ms=250) as (query,):
            for _ in replay_feed.deliveries():
                await_idle(query)
    return job.read("windows").groupBy("user_name").agg(*sums("edits", "net_bytes"))


def publish_totals(job: StreamJob, totals: DataFrame, target: Topic) -> None:
    """Publish each total as text, e.g. ``(Lumo,-7)``, with its window start in ``WINDOW_HEADER``."""
    totals_with_header = totals.withColumn(
        "window_start_ms", F.unix_millis("window_start")
    )
    job.publish(target, totals_with_header, _format_total(), "window_start_ms")


def _compute_closed_window_totals(
    job: StreamJob, edits: DataFrame, source: str | Topic, window_ms: int, delay_ms: int
) -> DataFrame:
    watermarked = job.watermark(
        edits.select("seq", "arrival_ts", "user_name", "byte_diff"),
        "arrival_ts",
        delay_ms,
    )
    if may_contain_duplicates(source):
        watermarked = deduplicate_within_windows(watermarked, "arrival_ts", window_ms)
    return edit_totals(watermarked, length_ms=window_ms).select(
        "user_name", "window_start", "net_bytes"
    )


def _format_total() -> Column:
    return format_tuple("user_name", "net_bytes")


def _report_totals(job: StreamJob, totals: DataFrame, console: bool) -> None:
    job.write_lines("lines", totals, _format_total())
    if console:
        job.print_lines(totals, _format_total())
