"""Tests that implausible but valid timestamps, from reset or faulty clocks, are assigned to the correct windows."""

from datetime import datetime

import pytest

from streamlens import catalog
from streamlens.plans.downloads.log_time_streams import (
    stream_deduplicated_totals,
    stream_late_line_drop,
    stream_totals_upsert,
)
from streamlens.plans.downloads.monitor import download_log_time_backfill
from streamlens.plans.downloads.totals import download_totals_publish
from streamlens.plans.edits.streams import stream_ascending_edit_totals
from streamlens.sources.tables import (
    ACCESS_LINES,
    EDIT_EVENTS,
    EDIT_FEED_LINES,
    TOKEN_LINES,
    TOPIC_RECORDS,
)
from tests.support import make_log_line, collect_rows, store

# In UTC, the first and last timestamps fall outside the years 1 to 9999.
LOG_TIMES = [
    "01/Jan/0001:00:00:00 +0800",
    "10/Oct/1582:00:00:00 +0000",
    "01/Jan/1970:00:00:00 +0800",
    "01/Jan/1970:00:00:00 +0000",
    "31/Dec/9999:23:59:00 -0500",
]


@pytest.mark.parametrize(
    "query",
    [
        download_log_time_backfill,
        stream_deduplicated_totals,
        stream_late_line_drop,
        stream_totals_upsert,
    ],
)
def test_extreme_timestamps_are_counted_in_correct_windows(spark, tmp_path, query):
    lines = [
        make_log_line(status=status, time=time)
        for time in LOG_TIMES
        for status in (200, 500)
    ]
    data_dir = store(
        tmp_path,
        ACCESS_LINES,
        [(seq, 1_000, None, line) for seq, line in enumerate(lines)],
    )
    expected = [
        (datetime.strptime(time, "%d/%b/%Y:%H:%M:%S %z").timestamp() * 1000, 1, 1)
        for time in LOG_TIMES
    ]
    assert (
        collect_rows(query(spark, data_dir), "window_start", "success", "failure")
        == expected
    )


def test_pre_epoch_edits_and_records_are_not_dropped_as_late(spark, tmp_path):
    timestamps = [-30_000, -1, 0, 60_000, None]
    store(
        tmp_path,
        EDIT_EVENTS,
        [
            {"seq": seq, "arrival_ts": 1, "edit_ts": time_ms}
            for seq, time_ms in enumerate(timestamps)
        ],
    )
    records = [
        ("access", 0, offset, time_ms, None, make_log_line().encode())
        for offset, time_ms in enumerate(timestamps)
    ]
    data_dir = store(tmp_path, TOPIC_RECORDS, records * 2)
    assert collect_rows(
        stream_ascending_edit_totals(spark, data_dir), "window_start"
    ) == [(-30_000,), (-3_000,), (0,)]
    assert collect_rows(
        download_totals_publish(spark, data_dir), "time_ms", "success"
    ) == [(time_ms, 1) for time_ms in timestamps[:-1]]


# Each timestamp is in its own 10-second window; in a shared window the midpoint would be rounded towards the epoch.
TIMES_AROUND_EPOCH = [-700_000, -60_000, -20_000, -1, 0, 30_000, 400_000]
DAY_MS = 86_400_000
EPOCH_MS_COLUMNS = {"time_ms", "first_ms", "midpoint_ms", "mean_ms"}


def write_time_shifted_tables(data_dir, shift_ms):
    arrivals = list(enumerate(time_ms + shift_ms for time_ms in TIMES_AROUND_EPOCH))
    tokens = [(seq, time_ms, f"{'ba'[seq % 2]} {seq}") for seq, time_ms in arrivals]
    downloads = [
        (time_ms, "h", make_log_line(status=200 if seq == 5 else 500))
        for seq, time_ms in arrivals
    ] * 5
    store(
        data_dir,
        ACCESS_LINES,
        [(seq, *download) for seq, download in enumerate(downloads)],
    )
    store(
        data_dir,
        TOKEN_LINES,
        [(seq, time_ms, 1, line) for seq, time_ms, line in tokens],
    )
    store(
        data_dir,
        TOPIC_RECORDS,
        [
            ("tokens", 0, seq, time_ms, b"k", line.encode())
            for seq, time_ms, line in tokens
        ],
    )
    store(
        data_dir,
        EDIT_FEED_LINES,
        [(seq, time_ms, '{"user":"u","byteDiff":1}') for seq, time_ms in arrivals],
    )
    edits = [
        {"seq": seq, "arrival_ts": time_ms, "user_name": "u", "byte_diff": -1_000}
        for seq, time_ms in arrivals
    ]
    return store(data_dir, EDIT_EVENTS, edits)


@pytest.mark.parametrize(
    "name, row_count",
    [
        ("download_minute_sql_export", 4),
        ("download_monitor", 19),
        ("download_monitor_restart", 7),
        ("download_sums_export", 7),
        ("edit_totals_publish", 7),
        ("edit_volume_monitor", 7),
        ("sequence_monitor", 3),
        ("stream_alarms_with_expiry", 4),
        ("stream_closed_windows", 6),
        ("stream_edit_sessions", 3),
        ("stream_mass_removal_alarms", 5),
        ("stream_package_status", 1),
        ("stream_retry_recovery", 30),
        ("stream_sequence_keyed_restart", 3),
        ("stream_silent_hosts", 2),
        ("stream_sliding_failure_rate", 23),
        ("stream_strict_alarms", 4),
    ],
)
def test_stream_results_match_before_and_after_epoch(spark, tmp_path, name, row_count):
    def run_with_time_shift(shift_ms):
        result_df = catalog.discover_queries()[name](
            spark, write_time_shifted_tables(tmp_path / str(shift_ms), shift_ms)
        )
        time_column_mask = [
            dtype == "timestamp" or column in EPOCH_MS_COLUMNS
            for column, dtype in result_df.dtypes
        ]
        return [
            [
                value - shift_ms if is_time and value is not None else value
                for value, is_time in zip(row, time_column_mask)
            ]
            for row in collect_rows(result_df)
        ]

    rows_around_epoch = run_with_time_shift(0)
    assert len(rows_around_epoch) == row_count
    assert rows_around_epoch == run_with_time_shift(DAY_MS)
