"""Tests for reading the checkpointed state of a stopped download monitor."""

from pathlib import Path

import pytest

from streamlens.cli import main
from streamlens.plans.downloads.checkpoints import held_windows
from streamlens.plans.downloads.monitor import download_monitor_job
from streamlens.sources.tables import ACCESS_LINES, TOPIC_RECORDS
from streamlens.sources.topics import Topic
from tests.support import make_log_line, collect_rows

# The last line advances the watermark exactly to the end of the window that starts at 10 seconds.
LINES = [
    (-15_000, make_log_line("p", 500)),
    (-1, make_log_line("p", 500)),
    (-1, make_log_line("p", 404)),
    (5_000, make_log_line("p", 200)),
    (19_999, make_log_line("q", 500)),
    (20_000, make_log_line("p", 500)),
    (23_500, "no log line"),
]
EXPECTED_STATE = [
    ("Illegal_MSG", 20_000, "open", 0, 0),
    ("p", -10_000, "waiting", 0, 2),
    ("p", 20_000, "open", 0, 1),
    ("q", 10_000, "waiting", 0, 1),
]


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_state_report_is_read_only_and_monitor_resumes(spark, folders):
    folders.deliver(
        ACCESS_LINES,
        [(seq, time_ms, None, line) for seq, (time_ms, line) in enumerate(LINES)],
    )
    job = download_monitor_job(spark, *folders.locations)
    job.partitions = 2
    job.catch_up()
    checkpoint_before = read_folder_contents(folders.checkpoint)
    assert collect_rows(held_windows(spark, folders.checkpoint)) == EXPECTED_STATE
    assert read_folder_contents(folders.checkpoint) == checkpoint_before

    job.end_input()
    job.catch_up()
    assert collect_rows(job.read("alarm_pairs"), "first_start", "second_start") == [
        (-20_000, -10_000),
        (-10_000, 20_000),
    ]
    assert collect_rows(held_windows(spark, folders.checkpoint)) == [
        ("p", 20_000, "waiting", 0, 1),
        EXPECTED_STATE[-1],
    ]


def test_duplicate_records_are_counted_once_in_state(spark, folders, tmp_path):
    records = [
        ("logs", 0, offset, time_ms, None, line.encode())
        for offset, (time_ms, line) in enumerate(LINES)
    ]
    folders.deliver(TOPIC_RECORDS, records * 2)
    job = download_monitor_job(
        spark, Topic(folders.source, "logs"), folders.output, folders.checkpoint
    )
    job.partitions = 2
    job.catch_up()
    main(
        ["held", "--checkpoint", folders.checkpoint, "--save", f"{tmp_path}/held"],
        spark,
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/held")) == EXPECTED_STATE


def test_missing_checkpoint_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        held_windows(spark, str(tmp_path))
