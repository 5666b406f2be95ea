"""The download monitor: totals per package every ten seconds, and an alarm on two failing windows."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import (
    ALARM_JSON_SCHEMA,
    TOTALS_JSON_SCHEMA,
    alarm_json,
    totals_json,
)
from streamlens.functions.measures import truncated_rate
from streamlens.functions.times import ms_between
from streamlens.operators.access_log import parse_access_lines, with_log_time
from streamlens.operators.alarms import failure_alarms
from streamlens.operators.windows import (
    DOWNLOAD_WINDOW_MS,
    deduplicate_within_windows,
    download_totals,
)
from streamlens.session import run_concurrently
from streamlens.sources.sinks import write_lines, write_table
from streamlens.sources.tables import ACCESS_LINES, TOPIC_RECORDS
from streamlens.sources.topics import Topic, may_contain_duplicates
from streamlens.storage import materialize, new_scratch_path
from streamlens.streaming.clock import with_processing_time
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, feed, replay, resolve_unused_output

# Watermark delay: how far out of order access-log lines may arrive.
DOWNLOAD_DELAY_MS = 3_500
# Maps each totals feed to the column it uses as the window timestamp.
TOTALS_FEEDS = {"totals_first": "first_ms", "totals_midpoint": "midpoint_ms"}
TIME_COLUMNS = {"arrival": "arrival_ts", "clock": "arrival_ts", "log": "log_ts"}
QUARANTINE_COLUMNS = ["seq", "arrival_ts", "parse_status", "reason", "raw_line"]


def download_monitor_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
    alarm_target: Topic | None = None,
    timed_by: str = "arrival",
    max_ahead_ms: int | None = None,
    window_ms: int = DOWNLOAD_WINDOW_MS,
    delay_ms: int = DOWNLOAD_DELAY_MS,
    strict: bool = False,
    alarm_within_ms: int | None = None,
    truncate_rate: bool = False,
    console: bool = False,
) -> StreamJob:
    """Publish each package's download totals per window, and raise an alarm when it has two failing windows.

    Lines are parsed and aggregated once, into the ``windows`` table. That table feeds the JSON directories
    ``totals_first`` and ``totals_midpoint``; the former is also sent to the ``target`` topic and, optionally,
    the ``console``. Alarms are written to the ``alarm_pairs`` table, the ``alarms`` JSON directory and,
    if given, the ``alarm_target`` topic.

    ``timed_by`` is 'arrival' (the line's arrival timestamp), 'clock' (processing time) or 'log' (the
    event time parsed from the line; lines without one go to ``quarantine``). A single far-future log
    time would advance the watermark and make all subsequent lines late, so ``max_ahead_ms`` also
    quarantines lines whose log time exceeds their arrival time by more than that amount.
    """
    if timed_by not in TIME_COLUMNS:
        raise ValueError(
            f"timed_by must be one of {sorted(TIME_COLUMNS)}, not {timed_by!r}"
        )
    job = StreamJob(spark, output, checkpoint)
    lines = job.read_lines(source, ACCESS_LINES)
    parsed = parse_access_lines(
        with_processing_time(lines) if timed_by == "clock" else lines
    )
    if timed_by == "log":
        parsed = with_log_time(parsed)
        if max_ahead_ms is not None:
            is_within_tolerance = ms_between("arrival_ts", "log_ts") <= max_ahead_ms
            parsed = parsed.withColumn(
                "log_ts", F.when(is_within_tolerance, F.col("log_ts"))
            )
        job.write_table("quarantine", _get_untimed_lines(parsed))

    time_col = TIME_COLUMNS[timed_by]
    downloads = job.watermark(
        parsed.select("seq", time_col, "package", "success", "failure"),
        time_col,
        delay_ms,
    )
    if may_contain_duplicates(source):
        downloads = deduplicate_within_windows(downloads, time_col, window_ms)
    windows = job.through_table(
        "windows", download_totals(downloads, time_col, window_ms)
    )
    for feed_name, feed_time_col in TOTALS_FEEDS.items():
        job.write_lines(feed_name, windows, totals_json(F.col(feed_time_col)))
    job.publish(
        target or job.topic("download_totals"), windows, totals_json(F.col("first_ms"))
    )
    if console:
        job.print_lines(windows, totals_json(F.col("first_ms")))

    alarms = job.through_table(
        "alarm_pairs",
        failure_alarms(windows, strict, alarm_within_ms, shards=job.shards()),
    )
    job.write_lines("alarms", alarms, alarm_json(truncate_rate))
    if alarm_target:
        job.publish(alarm_target, alarms, alarm_json(truncate_rate))
    return job


def read_feeds(spark: SparkSession, output: str) -> DataFrame:
    """Read and union the monitor's three JSON feeds, one row per line. Columns missing from a feed are null."""
    schemas = {
        **dict.fromkeys(TOTALS_FEEDS, TOTALS_JSON_SCHEMA),
        "alarms": ALARM_JSON_SCHEMA,
    }
    feeds = [
        spark.read.schema(schema)
        .json(f"{output}/{name}")
        .withColumn("feed", F.lit(name))
        for name, schema in schemas.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds
    ).select(
        "feed",
        "package",
        F.col("time").alias("time_ms"),
        "success",
        "failure",
        F.col("failureRate").alias("failure_rate"),
        truncated_rate(F.col("failureRate")).alias("failure_rate_trunc"),
    )


def download_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the download monitor over stored access logs, and return every line that it published."""
    job = replay(
        spark, download_monitor_job, ReplaySpec(ACCESS_LINES, data_dir), output
    )
    return read_feeds(spark, job.output)


def download_monitor_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restart the download monitor halfway through the stored logs and return the output of both runs."""
    replay_spec = ReplaySpec(
        ACCESS_LINES,
        data_dir,
        cuts=lambda earliest, latest: [(earliest + latest) // 2 + 1],
    )
    job = replay(spark, download_monitor_job, replay_spec, output, restart=True)
    return _join_windows_with_alarms(job.read("windows"), job.read("alarm_pairs"))


def live_clock_download_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a live run: subscribe at the latest offsets, use processing time and publish continuously.

    A directory simulates the broker. Stored records are delivered to it while the monitor runs, with
    the second half delayed to a later window so that alarms can fire. Returns every published line.
    Timestamps depend on the wall clock, but each package's overall totals are deterministic.
    """
    output = resolve_unused_output(spark, output)
    with feed(
        spark, ReplaySpec(TOPIC_RECORDS, data_dir, order="record_ts", deliveries=2)
    ) as broker:
        source = Topic(broker.source, "access", group="monitor", start="latest")
        alarm_topic = Topic(f"{output}/topics", "download_alarms")
        job = download_monitor_job(
            spark,
            source,
            output,
            broker.checkpoint,
            alarm_target=alarm_topic,
            timed_by="clock",
        )
        job.partitions = broker.partitions
        with job.running(interval_ms=250) as queries:
            for delivery in broker.deliveries():
                next_window_s = (
                    (time.time() * 1000 // DOWNLOAD_WINDOW_MS + 1)
                    * DOWNLOAD_WINDOW_MS
                    / 1000
                )
                queries[0].processAllAvailable()
                if delivery.ends_first_half:
                    time.sleep(max(next_window_s - time.time(), 0))
            job.end_input()
            for query in queries:
                query.processAllAvailable()
    return read_feeds(spark, output)


def download_log_time_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the monitor's totals and alarms from stored logs, using log time as the event time.

    No lines are dropped as late, and lines without a log time go to ``quarantine``. The tables and JSON
    directories have the same names as in ``download_monitor_job``, and a rerun overwrites them.
    """
    output = output or new_scratch_path(spark, "download-backfill")
    parsed = with_log_time(parse_access_lines(ACCESS_LINES.read(spark, data_dir)))
    quarantine_cols = [
        F.when(F.col("log_ts").isNull(), F.col(name)).alias(name)
        for name in QUARANTINE_COLUMNS[1:]
    ]
    parsed = materialize(
        parsed.select(
            "seq", "log_ts", "package", "success", "failure", *quarantine_cols
        )
    )
    windows, _ = run_concurrently(
        spark,
        lambda: write_table(
            download_totals(parsed, "log_ts"), f"{output}/windows", replace=True
        ),
        lambda: write_table(
            _get_untimed_lines(parsed), f"{output}/quarantine", replace=True
        ),
    )

    def write_totals() -> None:
        for feed_name, feed_time_col in TOTALS_FEEDS.items():
            write_lines(
                windows,
                totals_json(F.col(feed_time_col)),
                f"{output}/{feed_name}",
                replace=True,
            )

    def write_alarms() -> DataFrame:
        alarms = write_table(
            failure_alarms(windows), f"{output}/alarm_pairs", replace=True
        )
        write_lines(alarms, alarm_json(), f"{output}/alarms", replace=True)
        return alarms

    alarms, _ = run_concurrently(spark, write_alarms, write_totals)
    return _join_windows_with_alarms(windows, alarms)


def _get_untimed_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter(F.col("log_ts").isNull())
        .select(*QUARANTINE_COLUMNS)
        .fillna({"reason": "bad_time"})
    )


def _join_windows_with_alarms(windows: DataFrame, alarms: DataFrame) -> DataFrame:
    """Left join each window to the alarm that starts in it, if any."""
    alarm_starts = alarms.select(
        "package",
        F.col("first_start").alias("window_start"),
        "second_start",
        "failure_rate",
    )
    totals = windows.select(
        "package", "window_start", "success", "failure", "first_ms", "midpoint_ms"
    )
    return totals.join(alarm_starts, ["package", "window_start"], "left")
