"""Tests for streaming job output before and after watermark advances, restarts and failures."""

import json
import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamlens.plans.downloads.live_alerts import (
    expiring_alarms_job,
    retry_recovery_job,
    silent_hosts_job,
)
from streamlens.plans.downloads.live_tables import package_status_job
from streamlens.plans.downloads.log_time_streams import (
    deduplicated_totals_job,
    late_line_drop_job,
    totals_upsert_job,
)
from streamlens.plans.downloads.monitor import (
    download_monitor_job,
    live_clock_download_monitor,
    read_feeds,
)
from streamlens.plans.downloads.totals import (
    closed_windows_job,
    sql_export_job,
    stream_closed_windows,
)
from streamlens.plans.edits.monitor import clock_edit_monitor_job, edit_monitor_job
from streamlens.plans.edits.streams import ascending_totals_job, edit_sessions_job
from streamlens.plans.ingest.events import edit_feed_job
from streamlens.plans.sequences.monitor import sequence_monitor_job
from streamlens.session import scoped_settings
from streamlens.sources.tables import (
    ACCESS_LINES,
    EDIT_EVENTS,
    EDIT_FEED_LINES,
    TOKEN_LINES,
    TOPIC_RECORDS,
)
from streamlens.sources.topics import Topic
from streamlens.storage import SharedPath
from streamlens.streaming import batches, replay
from streamlens.streaming.appends import AppendOnceTable
from streamlens.streaming.clock import await_idle
from streamlens.streaming.replay import ReplaySpec
from streamlens.streaming.upserts import UpsertedTable
from tests.support import read_sorted_lines, make_log_line, collect_rows, store


@pytest.fixture
def stepper(spark, folders):
    """Build step functions that deliver rows and run a new job instance, simulating a process restart."""

    def make_step(job_factory, table, **options):
        def step(*rows, end=False):
            if rows:
                folders.deliver(table, rows)
            job = job_factory(spark, *folders.locations, **options)
            if end:
                job.end_input()
            job.catch_up()
            return job

        return step

    return make_step


def make_download(time_ms, status=500, package="p", host="h", seq=None):
    log_time = f"{datetime.fromtimestamp(time_ms // 1000, UTC):%d/%b/%Y:%H:%M:%S} GMT"
    return (
        time_ms if seq is None else seq,
        time_ms,
        host,
        make_log_line(package, status, log_time),
    )


def make_edit(time_ms, user="u", byte_diff=1, seq=None):
    return {
        "seq": seq or time_ms,
        "arrival_ts": time_ms,
        "edit_ts": time_ms,
        "user_name": user,
        "byte_diff": byte_diff,
    }


def read_state(job, query_name, operator_id=0, **options):
    return job.spark.read.load(
        f"{job.checkpoint}/queries/{query_name}",
        "statestore",
        operatorId=operator_id,
        **options,
    )


def fail_once_after(monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original)
        raise OSError("lost before the batch was committed")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_window_closes_exactly_when_watermark_reaches_window_end(stepper):
    step = stepper(closed_windows_job, ACCESS_LINES)
    assert (
        collect_rows(
            step(make_download(101_000), make_download(113_499)).read("windows")
        )
        == []
    )
    assert collect_rows(step((0, 113_500, None, "a bad line")).read("windows")) == [
        ("p", 100_000, 110_000, 0, 1)
    ]


def test_late_line_is_counted_only_while_window_is_open(stepper):
    step = stepper(late_line_drop_job, ACCESS_LINES)
    step(make_download(-28_800_000), make_download(101_000), make_download(116_000))
    job = step(
        make_download(102_000, 200),
        make_download(111_000),
        make_download(-28_800_000, seq=1),
        end=True,
    )
    assert collect_rows(job.read("windows")) == [
        ("p", -28_800_000, 0, 1),
        ("p", 100_000, 0, 1),
        ("p", 110_000, 0, 2),
    ]


def test_monitor_restores_open_windows_and_pending_alarms_on_restart(
    spark, stepper, folders
):
    original_conf = spark.conf.getAll
    step = stepper(download_monitor_job, ACCESS_LINES)
    job = step(
        make_download(1_000),
        make_download(2_000),
        make_download(9_000, 200),
        make_download(25_000, seq=10_000),
    )
    published = collect_rows(read_feeds(spark, job.output), "feed", "time_ms")
    assert published == [("totals_first", 1_000), ("totals_midpoint", 5_250)]

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        step(make_download(24_000, seq=10_001), make_download(40_000, 200, "other"))
    assert read_sorted_lines(spark, job.path("alarms")) == [
        '{"time":5250,"package":"p","failureRate":0.8}'
    ]
    assert [
        json.loads(line)["time"]
        for line in read_sorted_lines(spark, job.path("totals_midpoint"))
    ] == [24_500, 5_250]
    assert collect_rows(job.topic("download_totals").published(spark)) == [
        ("download_totals", None, line.encode())
        for line in read_sorted_lines(spark, job.path("totals_first"))
    ]

    output_paths = sorted(Path(folders.output).rglob("*"))
    step()
    assert sorted(Path(folders.output).rglob("*")) == output_paths
    assert spark.conf.getAll == original_conf


def test_strict_log_time_monitor_resets_failure_state_on_healthy_window(stepper):
    step = stepper(
        download_monitor_job,
        ACCESS_LINES,
        strict=True,
        timed_by="log",
        max_ahead_ms=60_000,
    )
    step(
        make_download(1_000),
        make_download(15_000, 200),
        (0, 0, None, make_log_line(time="never")),
    )
    step(
        make_download(30_000),
        (1, 30_000, None, make_log_line(time="01/Jan/2999:00:00:00 GMT")),
    )
    job = step(make_download(90_000), end=True)
    assert collect_rows(job.read("alarm_pairs"), "first_start", "second_start") == [
        (30_000, 90_000)
    ]
    assert collect_rows(job.read("quarantine"), "seq", "reason") == [
        (0, "bad_time"),
        (1, "bad_time"),
    ]


def test_pending_window_stays_in_state_exactly_until_expiry(stepper):
    step = stepper(expiring_alarms_job, ACCESS_LINES)
    step(
        make_download(10_000, package="stale"),
        make_download(20_000),
        make_download(610_000, package="q"),
        make_download(625_000),
    )
    job = step(make_download(640_000, 200))
    assert collect_rows(job.read("alarms")) == [("p", 20_000, 620_000, 1.0)]
    pending_keys = collect_rows(
        read_state(job, "alarms", stateVarName="waiting"), "user_map_key.key"
    )
    assert [json.loads(key)["package"] for (key,) in pending_keys] == ["p", "q"]


def test_deduplication_state_is_evicted_when_window_closes(stepper):
    step = stepper(deduplicated_totals_job, ACCESS_LINES)
    step(make_download(1_000), make_download(1_000, host=None, seq=1))
    job = step(
        make_download(1_000, seq=2),
        make_download(1_000, host=None, seq=3),
        make_download(60_000),
    )
    assert collect_rows(job.read("windows")) == [("p", 0, 0, 2)]
    assert (
        sum(read_state(job, "windows", operator_id).count() for operator_id in (0, 1))
        == 1
    )


def test_silent_host_is_reported_before_it_recovers(stepper):
    step = stepper(silent_hosts_job, ACCESS_LINES)
    job = step(
        make_download(1_000),
        make_download(301_000),
        make_download(601_000, host=None),
        make_download(700_000, host=None),
    )
    assert collect_rows(job.read("alerts")) == []
    assert collect_rows(step(make_download(800_000, host=None)).read("alerts")) == [
        ("h", 301_000, None)
    ]
    assert collect_rows(step(make_download(900_000), end=True).read("alerts")) == [
        ("h", 301_000, None),
        ("h", 301_000, 900_000),
    ]


def test_failure_is_written_once_on_recovery_or_timeout(stepper):
    step = stepper(retry_recovery_job, ACCESS_LINES)
    failures = (
        make_download(1_000, package="lost"),
        make_download(30_000),
        make_download(70_000),
    )
    job = step(
        *failures,
        make_download(30_000, 200, seq=1),
        make_download(62_000, 200, "other"),
    )
    assert collect_rows(job.read("failures"), "seq", "recovery_seq") == [(1_000, None)]
    job = step(make_download(90_000, 200), make_download(95_000), end=True)
    wait_times = collect_rows(job.read("failures"), "seq", "wait_ms")
    assert wait_times == [
        (1_000, None),
        (30_000, 60_000),
        (70_000, 20_000),
        (95_000, None),
    ]


def test_sequence_monitor_reorders_within_one_second_and_drops_late_events(
    spark, stepper
):
    step = stepper(sequence_monitor_job, TOKEN_LINES)
    step((1, 10_000, 1, "a 1"), (2, 20_000, 2, "b 2"), (3, 20_900, 3, "b 4"))
    job = step((4, 15_000, 4, "c 0"), (5, 20_500, 5, "a 3"), end=True)
    assert read_sorted_lines(spark, job.path("labels")) == ["a1b2", "a3b4"]


def test_sequence_monitor_accepts_event_exactly_one_second_out_of_order(spark, stepper):
    step = stepper(sequence_monitor_job, TOKEN_LINES)
    step((1, 11_000, 1, "b 2"))
    assert read_sorted_lines(
        spark, step((2, 10_000, 1, "a 1"), end=True).path("labels")
    ) == ["a1b2"]


def test_partial_match_is_recovered_after_failed_batch(stepper, monkeypatch):
    step = stepper(sequence_monitor_job, TOKEN_LINES)
    step((1, 1_000, 1, "a 1"), (2, 5_000, 1, "b 2"))
    fail_once_after(monkeypatch, batches.CarryoverTable, "hand_on")
    with pytest.raises(StreamingQueryException):
        step((3, 6_000, 1, "a 3"), (4, 9_000, 1, "b 4"))
    assert collect_rows(step(end=True).read("matches"), "match_label") == [
        ("a1b2",),
        ("a3b4",),
    ]


def test_redelivered_rows_do_not_change_totals(stepper):
    step = stepper(totals_upsert_job, ACCESS_LINES)
    first_batch = make_download(1_000, seq=1), make_download(86_400_000, seq=2)
    step(*first_batch)
    job = step(*first_batch, make_download(2_000, 200, seq=3))
    assert collect_rows(job.read("totals").drop("log_date")) == [
        ("p", 0, 1, 1, False, 3),
        ("p", 86_400_000, 0, 1, True, 2),
    ]


def test_rows_with_lower_seq_are_counted_once_after_failed_batch(stepper, monkeypatch):
    step = stepper(totals_upsert_job, ACCESS_LINES)
    step(make_download(1_000, seq=10))
    fail_once_after(monkeypatch, AppendOnceTable, "append")
    with pytest.raises(StreamingQueryException):
        step(
            *[make_download(1_000, package="q", seq=5)] * 2,
            make_download(2_000, seq=6),
            make_download(1_000, seq=10),
        )
    assert collect_rows(step().read("totals"), "package", "failure", "last_seq") == [
        ("p", 2, 10),
        ("q", 1, 5),
    ]


def test_totals_remain_correct_after_checkpoint_loss(stepper, folders):
    step = stepper(totals_upsert_job, ACCESS_LINES)
    step(make_download(1_000))
    Path(folders.checkpoint).rename(f"{folders.checkpoint}-lost")
    assert collect_rows(step(make_download(2_000)).read("totals"), "failure") == [(2,)]


def test_source_file_is_read_regardless_of_age(stepper, folders):
    step = stepper(edit_feed_job, EDIT_FEED_LINES)
    step((1, 0, '{"user":"u","byteDiff":1}'))
    folders.deliver(
        EDIT_FEED_LINES, [(2, 0, '{"user":"u","byteDiff":2}'), (3, 0, "not json")]
    )
    os.utime(f"{folders.source}/2.parquet", (0, time.time() - 9 * 86_400))
    job = step()
    assert collect_rows(job.read("edits"), "seq") == [(1,), (2,)]
    assert collect_rows(job.read("quarantine")) == [(3, 0, "malformed", "not json")]


def test_upsert_is_idempotent_on_batch_retry(stepper, monkeypatch):
    step = stepper(package_status_job, ACCESS_LINES)
    step(make_download(1_000, 200), make_download(10_000), make_download(30_000))
    fail_once_after(monkeypatch, UpsertedTable, "apply")
    with pytest.raises(StreamingQueryException):
        step(make_download(50_000))
    status = step(end=True).read("status")
    assert collect_rows(status.drop("failing_windows")) == [
        ("p", 50_000, 0, 1, 3, 2, 1_000)
    ]


def test_equal_timestamps_across_batches_are_counted_with_zero_watermark_delay(stepper):
    step = stepper(ascending_totals_job, EDIT_EVENTS)
    assert collect_rows(step(make_edit(2_999), make_edit(3_000)).read("windows")) == [
        ("u", 0, 1, 1)
    ]
    assert collect_rows(step(make_edit(3_000), make_edit(6_000)).read("windows")) == [
        ("u", 0, 1, 1),
        ("u", 3_000, 2, 2),
    ]


def test_gap_of_exactly_five_minutes_extends_session(stepper):
    step = stepper(edit_sessions_job, EDIT_EVENTS)
    step(make_edit(1_000, byte_diff=-(2**31)), make_edit(302_000, "other"))
    job = step(make_edit(301_000), make_edit(301_000), make_edit(601_001), end=True)
    assert collect_rows(job.read("sessions").filter("user_name = 'u'")) == [
        ("u", 1_000, 301_000, 2, 1 - 2**31, 1 + 2**31),
        ("u", 601_001, 601_001, 1, 1, 1),
    ]


def test_processing_time_windows_are_emitted_while_source_is_idle(spark, folders):
    job = clock_edit_monitor_job(spark, *folders.locations)
    with job.running(interval_ms=100) as (query, *report_queries):
        for _ in range(4):
            folders.deliver(
                EDIT_EVENTS,
                [
                    make_edit(0, "u", 2**31 - 1),
                    make_edit(0, None, None),
                    make_edit(0, "", -7),
                ],
            )
            query.awaitTermination(1)
        await_idle(query)
        for report_query in report_queries:
            report_query.processAllAvailable()
    windows = job.read("windows")
    assert len(read_sorted_lines(spark, job.path("lines"))) == windows.count()
    assert collect_rows(
        windows.groupBy("user_name")
        .sum("edits", "net_bytes")
        .toDF("user", "edits", "net")
    ) == [
        (None, 4, 0),
        ("", 4, -28),
        ("u", 4, 4 * (2**31 - 1)),
    ]
    emitted = collect_rows(
        windows, "user_name", "window_start", "window_end", "emitted_ts"
    )
    assert len({row[:2] for row in emitted}) == len(emitted)
    assert all(
        start % 3_000 == 0 and end == start + 3_000 and emitted_ts >= end + 2_000
        for _, start, end, emitted_ts in emitted
    )


def test_edit_monitor_reads_json_lines_from_topic(spark, folders):
    valid_record = ("edits", 0, 1, 1_000, None, b'{"user":"Lumo","byteDiff":-7}')
    folders.deliver(
        TOPIC_RECORDS,
        [valid_record, valid_record, ("edits", 0, 2, 1_000, None, b"not json")],
    )
    job = edit_monitor_job(
        spark, Topic(folders.source, "edits"), folders.output, folders.checkpoint
    )
    job.end_input()
    job.catch_up()
    assert read_sorted_lines(spark, job.path("lines")) == ["(Lumo,-7)"]
    assert collect_rows(job.read("quarantine"), "parse_status", "raw_line") == [
        ("malformed", "not json")
    ]


def test_replay_splits_history_into_configured_number_of_time_ordered_batches(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    timestamps = collect_rows(ACCESS_LINES.read(spark, data_dir), "arrival_ts")
    with scoped_settings(spark, {replay.DELIVERIES_KEY: "5"}), replay.feed(
        spark, ReplaySpec(ACCESS_LINES, data_dir)
    ) as feed:
        snapshots = [
            collect_rows(spark.read.parquet(f"{feed.source}/*"), "arrival_ts")
            for _ in feed.deliveries()
        ]
    assert len(snapshots) == 5 and snapshots[-1] == timestamps
    assert all(snapshot == timestamps[: len(snapshot)] for snapshot in snapshots)
    assert not SharedPath(spark, feed.source).exists()


def test_replay_refuses_to_overwrite_existing_output(spark, tmp_path):
    data_dir = store(tmp_path, ACCESS_LINES, [])
    with pytest.raises(FileExistsError):
        stream_closed_windows(spark, data_dir, output=data_dir)


def test_custom_sql_queries_download_stream_via_temp_view(spark, stepper):
    sql = "SELECT package, sum(failure) FROM downloads GROUP BY window(stream_time, '1 hour'), package"
    step = stepper(sql_export_job, ACCESS_LINES, sql=sql, view="downloads")
    job = step(
        make_download(1_000),
        make_download(900_000),
        make_download(1_000, package="a|b"),
        end=True,
    )
    assert read_sorted_lines(spark, job.path("export")) == ['"a|b"|1', "p|2"]
    assert spark.catalog.dropTempView("downloads")


def test_live_monitor_publishes_complete_totals_and_raises_alarms(spark, tmp_path):
    lines = [make_log_line("broken", 503), make_log_line("fine", 200)] * 10
    records = [
        ("access", 0, offset, offset, None, line.encode())
        for offset, line in enumerate(lines)
    ]
    started_ms = datetime.now().timestamp() * 1000
    feeds = live_clock_download_monitor(
        spark, store(tmp_path, TOPIC_RECORDS, records * 2), f"{tmp_path}/out"
    )
    totals = (
        feeds.filter("feed = 'totals_first'")
        .groupBy("package")
        .sum("success", "failure")
    )
    assert sorted(map(tuple, totals.collect())) == [("broken", 0, 10), ("fine", 10, 0)]
    assert collect_rows(feeds.filter("feed = 'alarms'"), "package", "failure_rate") == [
        ("broken", 1.0)
    ]
    assert (
        Topic(f"{tmp_path}/out/topics", "download_alarms").published(spark).count() == 1
    )
    assert feeds.filter(F.col("time_ms") < started_ms).isEmpty()
