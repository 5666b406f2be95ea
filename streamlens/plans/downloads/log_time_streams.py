"""Streaming aggregations on log event time, with three strategies for handling late or duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import is_failing, outcome_sums
from streamlens.functions.times import MINUTE_MS, period_start, utc_date
from streamlens.operators.access_log import (
    parse_access_lines,
    timed_requests,
    with_log_time,
)
from streamlens.operators.windows import DOWNLOAD_WINDOW_MS
from streamlens.plans.downloads.monitor import DOWNLOAD_DELAY_MS
from streamlens.sources.tables import ACCESS_LINES
from streamlens.streaming.appends import AppendOnceTable
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, replay
from streamlens.streaming.source_time import aggregate_event_time_windows
from streamlens.streaming.upserts import UpsertedTable

LATE_LINE_DELIVERIES = 8
COUNTED_COLUMNS = ["package", "log_ts", "success", "failure"]
MINUTE_TOTALS_SCHEMA = (
    "package string, window_start timestamp, success bigint, failure bigint, failing boolean, last_seq bigint,"
    " log_date date"
)


def late_line_drop_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    delay_ms: int = DOWNLOAD_DELAY_MS,
) -> StreamJob:
    """Append ten-second totals to ``windows``, dropping late lines whose window has already closed."""
    job = StreamJob(spark, output, checkpoint)
    requests = timed_requests(ACCESS_LINES.stream(spark, source)).select(
        *COUNTED_COLUMNS
    )
    _write_windows(job, requests, delay_ms, distinct=False)
    return job


def stream_late_line_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored logs in eight equal ``seq`` ranges and aggregate by log time, dropping late lines."""

    def compute_split_points(min_seq: int, max_seq: int) -> list[int]:
        span = max_seq - min_seq + 1
        num_ranges = LATE_LINE_DELIVERIES
        return [
            min_seq + (i * span + num_ranges - 1) // num_ranges
            for i in range(1, num_ranges)
        ]

    replay_spec = ReplaySpec(
        ACCESS_LINES, data_dir, order="seq", cuts=compute_split_points
    )
    return replay(spark, late_line_drop_job, replay_spec, output).read("windows")


def deduplicated_totals_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    delay_ms: int = DOWNLOAD_DELAY_MS,
) -> StreamJob:
    """Append ten-second totals to ``windows``, deduplicating lines that a host sent more than once.

    The deduplication key is the host and the SHA-256 digest of the raw line. Duplicates share the
    same log time, so a request's state can be evicted as soon as its window has closed.
    """
    job = StreamJob(spark, output, checkpoint)
    digest = F.unhex(F.sha2("raw_line", 256)).alias("line_digest")
    requests = timed_requests(ACCESS_LINES.stream(spark, source)).select(
        *COUNTED_COLUMNS, "edge_host", digest
    )
    _write_windows(job, requests, delay_ms, distinct=True)
    return job


def stream_deduplicated_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored logs as a stream and aggregate by log time, dropping duplicate lines."""
    replay_spec = ReplaySpec(
        ACCESS_LINES,
        data_dir,
        "log_ts",
        derive=lambda lines: with_log_time(parse_access_lines(lines)),
    )
    return replay(spark, deduplicated_totals_job, replay_spec, output).read("windows")


def totals_upsert_job(
    spark: SparkSession, source: str, output: str, checkpoint: str
) -> StreamJob:
    """Upsert each micro-batch into the ``totals`` table by package and minute, with no limit on lateness.

    The ``counted`` table tracks every merged line by ``seq``, which makes the upsert idempotent.
    Input may arrive in any order, and redelivered lines have no effect, even in new files.
    """
    job = StreamJob(spark, output, checkpoint)
    minute = period_start("log_ts", MINUTE_MS).alias("window_start")
    date = utc_date("log_ts").alias("log_date")
    requests = timed_requests(ACCESS_LINES.stream(spark, source))
    lines = requests.select("seq", "package", minute, date, "success", "failure")
    counted_table = AppendOnceTable(job, "counted", lines.schema, ["seq"])
    totals_table = UpsertedTable(
        job, "totals", MINUTE_TOTALS_SCHEMA, ["package", "window_start"], "log_date"
    )

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("package", "window_start", "log_date")
        return grouped.agg(
            *outcome_sums(), F.max("last_seq").alias("last_seq")
        ).withColumn("failing", is_failing())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = aggregate_by_minute(
            counted_table.append(batch_df, batch_id).withColumnRenamed(
                "seq", "last_seq"
            )
        )
        totals_table.apply(
            changes,
            batch_id,
            lambda stored, updates: aggregate_by_minute(stored.unionByName(updates)),
        )

    job.for_each_batch("totals", lines, upsert_batch)
    return job


def stream_totals_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stored logs into a per-minute totals table, restarting once midway, and return the table."""
    replay_spec = ReplaySpec(ACCESS_LINES, data_dir, order="seq", deliveries=4)
    job = replay(
        spark, totals_upsert_job, replay_spec, output, end_input=False, restart=True
    )
    return job.read("totals").drop("log_date")


def _write_windows(
    job: StreamJob, requests: DataFrame, delay_ms: int, distinct: bool
) -> None:
    windows = aggregate_event_time_windows(
        job,
        requests,
        ["package"],
        "log_ts",
        outcome_sums(),
        length_ms=DOWNLOAD_WINDOW_MS,
        delay_ms=delay_ms,
        distinct=distinct,
    )
    job.write_table("windows", windows)
