"""Batch and streaming jobs that compute, export and publish download totals per package and window."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import TOTALS_JSON_SCHEMA, totals_json
from streamlens.functions.measures import outcome_sums
from streamlens.functions.times import MINUTE_MS, STREAM_OFFSET_MS, period_start
from streamlens.operators.access_log import parse_access_lines
from streamlens.operators.windows import (
    DOWNLOAD_WINDOW_MS,
    download_sums,
    download_totals,
)
from streamlens.plans.downloads.monitor import DOWNLOAD_DELAY_MS
from streamlens.sources.sinks import read_delimited
from streamlens.sources.tables import ACCESS_LINES, TOPIC_RECORDS
from streamlens.sources.topics import Topic, may_contain_duplicates, records_to_lines
from streamlens.streaming.job import StreamJob
from streamlens.streaming.ordered import finalize_events
from streamlens.streaming.replay import ReplaySpec, replay
from streamlens.streaming.source_time import aggregate_event_time_windows

# Sum offsets within the minute, because a sum of epoch timestamps overflows after a few million rows.
MINUTE_TOTALS_SQL = """
    SELECT unix_millis(window.start) - :lead_ms + sum(pmod(unix_millis(row_time), 60000)) div count(*) AS mean_ms,
           package, sum(success) AS success, sum(failure) AS failure
    FROM IDENTIFIER(:view)
    GROUP BY window(stream_time, '1 minute'), package
"""


def download_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored downloads per package and ten-second window, flagging windows where most failed."""
    return download_totals(parse_access_lines(ACCESS_LINES.read(spark, data_dir)))


def read_download_stream(
    job: StreamJob, source: str | Topic, delay_ms: int = DOWNLOAD_DELAY_MS
) -> DataFrame:
    """Read access-log lines as a watermarked stream of ``row_time``, ``package``, ``success`` and ``failure``."""
    parsed = parse_access_lines(job.read_lines(source, ACCESS_LINES))
    downloads = parsed.select(
        "seq", F.col("arrival_ts").alias("row_time"), "package", "success", "failure"
    )
    if may_contain_duplicates(source):
        return finalize_events(job, downloads, "row_time", delay_ms).drop("seq")
    return job.watermark(downloads.drop("seq"), "row_time", delay_ms)


def closed_windows_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    window_ms: int = DOWNLOAD_WINDOW_MS,
    delay_ms: int = DOWNLOAD_DELAY_MS,
) -> StreamJob:
    """Append each package's totals to ``windows`` once, after the watermark passes the end of the window."""
    job = StreamJob(spark, output, checkpoint)
    job.write_table(
        "windows",
        download_sums(
            read_download_stream(job, source, delay_ms), "row_time", window_ms
        ),
    )
    return job


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored logs without signalling end of input, and return the download windows that have closed."""
    replay_spec = ReplaySpec(ACCESS_LINES, data_dir, deliveries=2)
    return replay(spark, closed_windows_job, replay_spec, output, end_input=False).read(
        "windows"
    )


def sums_export_job(
    spark: SparkSession, source: str | Topic, output: str, checkpoint: str
) -> StreamJob:
    """Export success and failure counts per package and ten-second window to ``sums``, as lines such as ``3|1``."""
    job = StreamJob(spark, output, checkpoint)
    job.write_delimited(
        "sums",
        download_sums(read_download_stream(job, source), "row_time").select(
            "success", "failure"
        ),
    )
    return job


def download_sums_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ten-second sums of the stored logs as pipe-delimited files, and read them back."""
    job = replay(spark, sums_export_job, ReplaySpec(ACCESS_LINES, data_dir), output)
    return read_delimited(spark, job.path("sums"), "success bigint, failure bigint")


def sql_export_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    sql: str = MINUTE_TOTALS_SQL,
    view: str | None = None,
) -> StreamJob:
    """Register the download stream as a temp view and write a query's results to ``export`` as pipe-delimited files.

    The query can reference the stream as ``IDENTIFIER(:view)``. A caller-supplied ``view`` stays
    registered. Windows are defined on ``stream_time``, which is ``row_time`` plus ``:lead_ms``, a whole
    number of weeks. The default query returns each package's totals per minute, with their mean timestamp.
    """
    job = StreamJob(spark, output, checkpoint)
    view_name = view or f"downloads_{uuid.uuid4().hex}"
    read_download_stream(job, source).createOrReplaceTempView(view_name)
    job.write_delimited(
        "export", spark.sql(sql, args={"view": view_name, "lead_ms": STREAM_OFFSET_MS})
    )
    if view is None:
        spark.catalog.dropTempView(view_name)
    return job


def download_minute_sql_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored logs' totals per package and minute using SQL, and read them back."""
    job = replay(spark, sql_export_job, ReplaySpec(ACCESS_LINES, data_dir), output)
    totals = read_delimited(
        spark,
        job.path("export"),
        "mean_ms bigint, package string, success bigint, failure bigint",
    )
    minute = period_start(F.timestamp_millis("mean_ms"), MINUTE_MS)
    return totals.select(
        "package", minute.alias("window_start"), "mean_ms", "success", "failure"
    )


def download_publisher_job(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
) -> StreamJob:
    """Consume access-log lines from one topic and publish ten-second totals to another, as JSON.

    Windows use the record timestamp as event time and are labelled with their earliest timestamp.
    Records without a timestamp go to ``quarantine`` unchanged.
    """
    job = StreamJob(spark, output, checkpoint)
    records = source.stream(spark, checkpoint)
    job.write_table("quarantine", records.filter(F.col("record_ts").isNull()))

    parsed = parse_access_lines(records_to_lines(records))
    totals = aggregate_event_time_windows(
        job,
        parsed.select(
            "partition_id",
            "record_offset",
            "record_ts",
            "package",
            "success",
            "failure",
        ),
        ["package"],
        "record_ts",
        [F.min(F.unix_millis("record_ts")).alias("earliest_ms"), *outcome_sums()],
        length_ms=DOWNLOAD_WINDOW_MS,
        delay_ms=DOWNLOAD_DELAY_MS,
        distinct=may_contain_duplicates(source),
    )
    job.publish(
        target or job.topic("download_totals"),
        totals,
        totals_json(F.col("earliest_ms")),
    )
    return job


def download_totals_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the download totals of the stored 'access' topic, and read the records back."""
    replay_spec = ReplaySpec(TOPIC_RECORDS, data_dir, order="record_ts", topic="access")
    records = (
        replay(spark, download_publisher_job, replay_spec, output)
        .topic("download_totals")
        .published(spark)
    )
    return (
        records.withColumn(
            "totals", F.from_json(F.col("payload").cast("string"), TOTALS_JSON_SCHEMA)
        )
        .select(
            "topic",
            "record_key",
            "totals.package",
            "totals.time",
            "totals.success",
            "totals.failure",
        )
        .withColumnRenamed("time", "time_ms")
    )
