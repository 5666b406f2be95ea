"""Additional streaming alerts on access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import failure_rate, is_failing, outcome_sums
from streamlens.functions.times import (
    MINUTE_MS,
    ms_between,
    from_stream_time,
    stream_window,
)
from streamlens.operators.access_log import readable_requests
from streamlens.operators.alarms import failure_alarms
from streamlens.operators.windows import DOWNLOAD_WINDOW_MS, download_sums
from streamlens.plans.downloads.monitor import DOWNLOAD_DELAY_MS
from streamlens.plans.downloads.totals import read_download_stream
from streamlens.sources.tables import ACCESS_LINES
from streamlens.sources.topics import Topic
from streamlens.streaming.batches import create_batch_table_writer
from streamlens.streaming.job import StreamJob
from streamlens.streaming.ordered import write_answered_within
from streamlens.streaming.replay import ReplaySpec, replay
from streamlens.streaming.silence import signs_of_life, detect_inactivity

ALARM_COLUMNS = ["package", "first_start", "second_start", "failure_rate"]
RECOVERY_SCHEMA = "seq bigint, client string, package string, status_code int, recovery_seq bigint, wait_ms bigint"


def expiring_alarms_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    within_ms: int = 10 * MINUTE_MS,
) -> StreamJob:
    """Append failure alarms to ``alarms``, evicting a failing window from state after ``within_ms`` of event time.

    Package keys include query strings, so their cardinality is unbounded and state would grow forever without a TTL.
    """
    job = StreamJob(spark, output, checkpoint)
    windows = download_sums(read_download_stream(job, source), "row_time")
    failing_windows = job.through_table("failing_windows", windows.filter(is_failing()))
    alarms = failure_alarms(failing_windows, within_ms=within_ms, shards=job.shards())
    job.write_table("alarms", alarms.select(*ALARM_COLUMNS))
    return job


def stream_alarms_with_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and return alarms whose two windows are within ten minutes of each other."""
    return replay(
        spark, expiring_alarms_job, ReplaySpec(ACCESS_LINES, data_dir), output
    ).read("alarms")


def strict_alarms_job(
    spark: SparkSession, source: str | Topic, output: str, checkpoint: str
) -> StreamJob:
    """Append to ``alarms`` when two consecutive non-empty windows of a package are failing.

    A healthy window clears the pending failing window, so state is kept only for currently failing packages.
    """
    job = StreamJob(spark, output, checkpoint)
    windows = job.through_table(
        "windows", download_sums(read_download_stream(job, source), "row_time")
    )
    job.write_table(
        "alarms",
        failure_alarms(windows, strict=True, shards=job.shards()).select(
            *ALARM_COLUMNS
        ),
    )
    return job


def stream_strict_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and return alarms with no healthy window between the two failing windows."""
    return replay(
        spark, strict_alarms_job, ReplaySpec(ACCESS_LINES, data_dir), output
    ).read("alarms")


def sliding_failure_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    steps: int = 6,
    min_downloads: int = 5,
) -> StreamJob:
    """Append to ``failing_windows`` the sliding windows in which most of a package's downloads failed.

    Each window spans ``steps`` ten-second intervals and slides by one. Lines are pre-aggregated per interval,
    so only the partial sums are replicated across overlapping windows.
    """
    job = StreamJob(spark, output, checkpoint)
    failing_windows = (
        read_download_stream(job, source)
        .groupBy("package", stream_window(DOWNLOAD_WINDOW_MS))
        .agg(*outcome_sums())
        .groupBy(
            "package",
            stream_window(
                steps * DOWNLOAD_WINDOW_MS, DOWNLOAD_WINDOW_MS, over="window"
            ),
        )
        .agg(*outcome_sums())
        .filter(is_failing() & (F.col("success") + F.col("failure") >= min_downloads))
        .select(
            "package",
            from_stream_time("window.start").alias("window_start"),
            "success",
            "failure",
        )
    )
    job.write_table(
        "failing_windows", failing_windows.withColumn("failure_rate", failure_rate())
    )
    return job


def stream_sliding_failure_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and return each package's majority-failure one-minute sliding windows."""
    return replay(
        spark, sliding_failure_job, ReplaySpec(ACCESS_LINES, data_dir), output
    ).read("failing_windows")


def silent_hosts_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    quiet_ms: int = 5 * MINUTE_MS,
) -> StreamJob:
    """Append to ``alerts`` when a host has sent no log lines for ``quiet_ms``, and again when it resumes.

    An inactive host can never trigger a failure alarm, so inactivity needs its own alert.
    """
    job = StreamJob(spark, output, checkpoint)
    lines = ACCESS_LINES.stream(spark, source).select("edge_host", "arrival_ts")
    heartbeats = signs_of_life(
        job.watermark(lines, "arrival_ts", DOWNLOAD_DELAY_MS),
        "edge_host",
        "arrival_ts",
        quiet_ms,
    )
    job.write_table(
        "alerts",
        detect_inactivity(
            job.through_table("signs_of_life", heartbeats), "edge_host", quiet_ms
        ),
    )
    return job


def stream_silent_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and return the latest version of each host inactivity alert."""
    alerts = replay(
        spark, silent_hosts_job, ReplaySpec(ACCESS_LINES, data_dir), output
    ).read("alerts")
    return alerts.groupBy("edge_host", "last_seen_ts").agg(
        F.max("resumed_ts").alias("resumed_ts")
    )


def retry_recovery_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    within_ms: int = MINUTE_MS,
) -> StreamJob:
    """Append each failed download to ``failures`` once it is known whether a retry succeeded within ``within_ms``."""
    job = StreamJob(spark, output, checkpoint)
    write_batch = create_batch_table_writer(job, "failures", RECOVERY_SCHEMA)
    recovery_cols = {
        "recovery_seq": F.col("answer.seq"),
        "wait_ms": ms_between("arrival_ts", "answer.arrival_ts"),
    }
    requests = readable_requests(job.read_lines(source, ACCESS_LINES))
    write_answered_within(
        job,
        "failures",
        requests.select(
            "client", "package", "arrival_ts", "failure", "seq", "status_code"
        ),
        lambda failures, batch_id: write_batch(
            failures.withColumns(recovery_cols), batch_id
        ),
        first=F.col("failure") == 1,
        second=F.col("failure") == 0,
        keys=["client", "package"],
        # Successes sort first on timestamp ties, because only a strictly later success counts as a recovery.
        order=["arrival_ts", "failure", "seq"],
        within_ms=within_ms,
        delay_ms=DOWNLOAD_DELAY_MS,
    )
    return job


def stream_retry_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and report whether each failure's client retried successfully within a minute."""
    return replay(
        spark, retry_recovery_job, ReplaySpec(ACCESS_LINES, data_dir), output
    ).read("failures")
