"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import streamlens
from streamlens import catalog
from streamlens.cli import main
from streamlens.sources.tables import EDIT_EVENTS, GROUP_COMMITS, TOPIC_RECORDS
from streamlens.sources.topics import Topic
from streamlens.streaming.clock import await_idle
from streamlens.streaming.job import StreamJob
from tests.support import read_sorted_lines, make_log_line, collect_rows, store


def location_options(folders):
    return [
        "--source",
        folders.source,
        "--output",
        folders.output,
        "--checkpoint",
        folders.checkpoint,
    ]


@pytest.mark.parametrize(
    "kind, names",
    [
        ("query", catalog.discover_queries()),
        ("stream", catalog.discover_streaming_jobs()),
    ],
)
def test_help_lists_every_job(capsys, kind, names):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_query_writes_output_files_and_saves_result(spark, data_root, tmp_path):
    options = [
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["query", "topic_resume_from_commits", "--group", "archiver", *options], spark)
    assert "raw_line" in spark.read.parquet(f"{tmp_path}/result").columns
    assert not spark.read.parquet(f"{tmp_path}/out/start_positions").isEmpty()


def test_options_are_passed_to_streaming_job(spark, folders, tmp_path):
    lines = [make_log_line(status=status).encode() for status in (500, 500, 200, 500)]
    folders.deliver(
        TOPIC_RECORDS,
        [
            ("logs", 0, offset, 1_000 + offset * 400, None, line)
            for offset, line in enumerate(lines)
        ],
    )
    options = [
        "--topic",
        "logs",
        "--start",
        "earliest",
        "--target",
        f"{tmp_path}/broker/totals",
        "--window-ms",
        "1000",
    ]
    main(
        [
            "stream",
            "download_monitor",
            *location_options(folders),
            *options,
            "--truncate-rate",
            "--finish",
        ],
        spark,
    )
    assert read_sorted_lines(spark, f"{folders.output}/alarms") == [
        '{"time":1500,"package":"app.apk","failureRate":0}'
    ]
    assert Topic(f"{tmp_path}/broker", "totals").published(spark).count() == 2


def test_job_starts_from_committed_group_offsets(spark, folders, tmp_path):
    folders.deliver(
        TOPIC_RECORDS, [("logs", 0, offset, 0, None, b"line") for offset in range(5)]
    )
    commits_path = GROUP_COMMITS.location(
        store(tmp_path, GROUP_COMMITS, [(1, 0, "mine", "logs", 0, 3)])
    )
    options = [
        "--topic",
        "logs",
        "--group",
        "mine",
        "--commits",
        commits_path,
        "--once",
    ]
    main(["stream", "topic_lines", *location_options(folders), *options], spark)
    assert collect_rows(
        spark.read.parquet(f"{folders.output}/lines"), "record_offset"
    ) == [(3,), (4,)]


def test_future_timestamp_causes_no_late_records_in_processing_time(spark, folders):
    command = [
        "stream",
        "sequence_monitor",
        *location_options(folders),
        "--topic",
        "t",
        "--start",
        "earliest",
    ]
    for offset, (time_ms, line, mode) in enumerate(
        [(10**14, b"a 1", "--once"), (0, b"b 2", "--finish")]
    ):
        folders.deliver(TOPIC_RECORDS, [("t", 0, offset, time_ms, None, line)])
        main([*command, "--timed-by", "clock", mode], spark)
    assert read_sorted_lines(spark, f"{folders.output}/labels") == ["a1b2"]


def test_processing_time_window_totals_are_published(
    spark, folders, tmp_path, monkeypatch
):
    def run_until_idle(job, interval_ms):
        with job.running(interval_ms) as (parse_query, _, window_query, publish_query):
            parse_query.processAllAvailable()
            await_idle(window_query)
            publish_query.processAllAvailable()

    monkeypatch.setattr(StreamJob, "run", run_until_idle)
    folders.deliver(
        TOPIC_RECORDS, [("edits", 0, 1, None, None, b'{"user":"Lumo","byteDiff":-7}')]
    )
    options = [
        "--topic",
        "edits",
        "--start",
        "earliest",
        "--target",
        f"{tmp_path}/broker/totals",
        "--no-report",
    ]
    main(
        [
            "stream",
            "clock_edit_monitor",
            *location_options(folders),
            *options,
            "--interval-ms",
            "100",
        ],
        spark,
    )
    assert collect_rows(
        Topic(f"{tmp_path}/broker", "totals").published(spark), "payload"
    ) == [(b"(Lumo,-7)",)]


def test_finish_drains_backlog_across_micro_batches(spark, folders):
    for seq in range(4):
        folders.deliver(
            EDIT_EVENTS,
            [
                {
                    "seq": seq,
                    "arrival_ts": seq * 9_000,
                    "user_name": "u",
                    "byte_diff": seq,
                }
            ],
        )
        os.utime(f"{folders.source}/{seq + 1}.parquet", (seq, seq))
    options = ["--no-console", "--max-batch-bytes", "1", "--finish"]
    main(["stream", "edit_monitor", *location_options(folders), *options], spark)
    assert read_sorted_lines(spark, f"{folders.output}/lines") == [
        f"(u,{i})" for i in range(4)
    ]
    assert Path(f"{folders.checkpoint}/queries/totals/commits/4").exists()


def test_edit_monitor_prints_each_line_once(spark, folders, tmp_path):
    users = [f"user {i}" for i in range(3_000)]
    folders.deliver(
        EDIT_EVENTS,
        [
            {"seq": 1, "arrival_ts": 1, "user_name": user, "byte_diff": -7}
            for user in users
        ],
    )
    command = [
        sys.executable,
        "-m",
        "streamlens",
        "--master",
        "local[4]",
        "stream",
        "edit_monitor",
        "--finish",
    ]
    process = subprocess.run(
        [*command, *location_options(folders)],
        env={**os.environ, "PYTHONPATH": str(Path(streamlens.__file__).parents[1])},
        cwd=tmp_path,
        stdout=subprocess.PIPE,
        stderr=subprocess.STDOUT,
        text=True,
        check=True,
        timeout=600,
    )
    expected = sorted(f"({user},-7)" for user in users)
    assert (
        sorted(line for line in process.stdout.splitlines() if line.startswith("("))
        == expected
    )
    assert read_sorted_lines(spark, f"{folders.output}/lines") == expected
