"""Tests for query edge cases using small inputs and hand-computed expected results."""

import math
from datetime import UTC, datetime

import pytest

from streamlens import catalog
from streamlens.sources import tables
from tests.support import read_sorted_lines, make_log_line, collect_rows, store

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the tables passed by keyword, runs a catalog query and collects its rows."""

    def run_query(query_name, *args, **input_tables):
        for table_name, rows in input_tables.items():
            store(tmp_path, getattr(tables, table_name.upper()), rows)
        return collect_rows(
            catalog.discover_queries()[query_name](spark, str(tmp_path), *args)
        )

    return run_query


def line(time_ms, status=500, package="p", host="h", logged_s=None, client="192.0.2.1"):
    log_time = datetime.fromtimestamp(
        time_ms // 1000 if logged_s is None else logged_s, UTC
    )
    return (
        time_ms,
        host,
        make_log_line(package, status, f"{log_time:%d/%b/%Y:%H:%M:%S} GMT", client),
    )


def with_sequence_numbers(*rows):
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def edits(*rows):
    """Build edit events from (time, user, byte_diff[, title]) tuples, duplicating each to simulate redelivery."""
    columns = ["seq", "edit_ts", "user_name", "byte_diff", "title"]
    defaults = {"channel": "#c", "title": "t"}
    return [
        defaults | dict(zip(columns, row), arrival_ts=row[1])
        for row in with_sequence_numbers(*rows)
    ] * 2


def test_download_sums_and_per_minute_exports(spark, result, tmp_path):
    failures = [
        line(time_ms) for time_ms in (1_000, 2_000, 19_999, 25_000, 24_000, 55_000)
    ]
    lines = with_sequence_numbers(
        *failures, line(9_000, 200), line(10_000, 200), line(26_000, package="q")
    )
    sums = result("download_sums_export", f"{tmp_path}/out", access_lines=lines)
    assert sums == [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2)]
    assert read_sorted_lines(spark, f"{tmp_path}/out/sums") == [
        "0|1",
        "0|1",
        "0|2",
        "1|1",
        "1|2",
    ]
    assert result("download_minute_sql_export") == [
        ("p", 0, 18_249, 2, 6),
        ("q", 0, 26_000, 0, 1),
    ]


def test_download_totals_publish_quarantines_records_without_timestamp(
    spark, result, tmp_path
):
    payload = make_log_line("p").encode()
    records = [
        ("access", 0, offset, time_ms, None, payload)
        for offset, time_ms in enumerate([9_999, 5, None])
    ]
    published = result(
        "download_totals_publish", f"{tmp_path}/out", topic_records=records
    )
    assert published == [("download_totals", None, "p", 5, 2, 0)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == records[2:]


def test_published_edit_totals(spark, result, tmp_path):
    edit_template = '{"user":"a,\\u0029","byteDiff":%d}'
    lines = with_sequence_numbers(
        (0, edit_template % 5),
        (2_999, edit_template % -5),
        (3_000, edit_template % -7),
        (3_000, "{}"),
    )
    assert result("edit_totals_publish", f"{tmp_path}/out", edit_feed_lines=lines) == [
        ("a,)", 0, 0, "edit_totals", None, "(a,),0)"),
        ("a,)", 3_000, -7, "edit_totals", None, "(a,),-7)"),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        (4, 3_000, "invalid", "{}")
    ]


def test_edit_topic_totals_aggregate_or_quarantine_every_record(
    spark, result, tmp_path
):
    valid_payload = b'{"user":"u","byteDiff":4}'
    messages = [
        (0, valid_payload),
        (2_999, valid_payload),
        (None, valid_payload),
        (5, b"{}"),
        (None, None),
    ]
    records = [
        ("edits", 0, offset, time_ms, None, payload)
        for offset, (time_ms, payload) in enumerate(messages)
    ]
    assert result(
        "edit_topic_totals", f"{tmp_path}/out", topic_records=records * 2
    ) == [("u", 0, 3_000, 2, 8)]
    quarantine = spark.read.parquet(f"{tmp_path}/out/records/kind=quarantine")
    quarantined_rows = collect_rows(quarantine, "record_offset", "reason", "raw_line")
    assert quarantined_rows == [
        (2, "no_time", valid_payload.decode()),
        (3, "invalid", "{}"),
        (4, "malformed", None),
    ]


def test_raw_line_relay(result):
    payloads = [b"", b" x\xff", None, b""]
    records = [
        ("access", 0, offset, offset or None, b"key", payload)
        for offset, payload in enumerate(payloads)
    ]
    relayed = result(
        "raw_line_relay",
        topic_records=[*records * 2, ("Access", 0, 9, 0, None, b"other")],
    )
    expected = {0: "", 1: " x\ufffd", 3: ""}
    assert relayed == [
        (0, offset, "access_copy", None, text.encode())
        for offset, text in expected.items()
    ]


def test_keyed_sequences_match_across_restart(result):
    events = [(0, 1, b"k", b"a 1"), (0, 2, None, b"a 2"), (0, 3, b"x", b"a 3")]
    events += [
        (1, DAY, b"k", b"b -6"),
        (1, DAY, None, b"b 7"),
        (1, DAY, b"x", None),
        (1, DAY, b"x", b"b 8"),
    ]
    events += [(1, 4, b"t", b"a 4"), (0, 4, b"t", b"b 5"), (0, None, b"k", b"c 0")]
    records = [
        ("tokens", partition, offset, *rest)
        for offset, partition, *rest in with_sequence_numbers(*events)
    ]
    matches = result("stream_sequence_keyed_restart", topic_records=records * 2)
    assert matches == [(0, 1, b"k", DAY, "a1b-6"), (0, 2, None, DAY, "a2b7")]


def test_sliding_failure_rate_requires_five_lines_and_failure_majority(result):
    tied_lines = [line(100_000, status, "q") for status in (200, 500) * 3]
    lines = with_sequence_numbers(
        *[line(100_000)] * 3,
        line(150_000, 200),
        line(159_999, 200),
        line(160_000),
        *tied_lines,
    )
    assert result("stream_sliding_failure_rate", access_lines=lines) == [
        ("p", 100_000, 2, 3, 0.6)
    ]


def test_mass_removal_alarms_pair_windows_within_ten_minutes(result):
    removed_bytes_by_time = {
        0: 600,
        2_999: 400,
        9_000: 999,
        602_999: 2_000,
        1_203_000: 5_000,
    }
    events = edits(
        *((time_ms, "u", -size) for time_ms, size in removed_bytes_by_time.items())
    )
    assert result("stream_mass_removal_alarms", edit_events=events) == [
        ("u", 0, 600_000, -1_000, -2_000)
    ]


def test_offset_audit_and_consumer_group_lag(result):
    offset_timestamps = [(3, 50), (4, 40), (8, None), (10, 45), (10, 45)]
    records = [
        ("t", 0, offset, time_ms, None, None) for offset, time_ms in offset_timestamps
    ]
    assert result("topic_offset_audit", topic_records=records) == [
        ("t", 0, 3, 10, 4, 1, 4, 2, 3, 1)
    ]
    commits = [
        (5, "back", 0, 10),
        (5, "back", 0, 5),
        (1, "erased", 0, 3),
        (2, "erased", 0, None),
    ]
    commits += [(1, "far", 0, 99), (1, "far", 1, 7)]
    commits = [
        (seq, time_ms, group, "t", *rest)
        for seq, time_ms, group, *rest in with_sequence_numbers(*commits)
    ]
    assert result("consumer_group_lag", group_commits=commits) == [
        ("back", "t", 0, 5, 11, 6, 2, 45),
        ("erased", "t", 0, None, 11, None, None, None),
        ("far", "t", 0, 99, 11, 0, 0, None),
        ("far", "t", 1, 7, None, None, 0, None),
    ]


def test_token_transition_counts_and_surprise_scores(result):
    tokens = with_sequence_numbers(
        (0, 1, "a 1"),
        (10, 1, "b 1"),
        (10, 2, "a 1"),
        (40, None, "b 1"),
        (50, 1, "a 1"),
        (55, 2, "bad"),
    )
    assert result("token_transition_counts", token_lines=tokens) == [
        ("a", "b", 2, pytest.approx(2 / 3), 20, 30),
        ("a", "error", 1, pytest.approx(1 / 3), 5, 5),
        ("b", "a", 2, 1, 5, 10),
    ]
    surprise_after_a = math.log2(5 / 2)
    surprise_after_b = math.log2(4 / 2)
    expected = [
        (1, 2, (surprise_after_a + surprise_after_b) / 2, surprise_after_a),
        (2, 1, surprise_after_a, surprise_after_a),
    ]
    assert result("producer_sequence_surprise") == list(map(pytest.approx, expected))


def test_views_directly_followed_by_clicks(result):
    first_user_events = [
        (1, 0, 1, "view"),
        (1, 0, 1, "view"),
        (3, DAY, 1, "click"),
        (4, None, 1, "view"),
    ]
    second_user_events = [
        (2, 5, 2, "view"),
        (5, 6, 2, None),
        (5, 6, 2, "click"),
        (6, 7, 2, "view"),
        (7, 8, 2, "Click"),
    ]
    assert result(
        "event_view_click_pairs", user_events=first_user_events + second_user_events
    ) == [(1, 1, 0, 3, DAY)]


def test_late_events_cause_lost_and_spurious_matches(result):
    events = [
        (1_000, "a 1"),
        (5_000, "b 2"),
        (3_999, "a 3"),
        (8_000, "b 4"),
        (7_000, "a 5"),
    ]
    tokens = with_sequence_numbers(*((time_ms, 1, text) for time_ms, text in events))
    match_outcomes = result("sequence_late_event_impact", token_lines=tokens)
    assert match_outcomes == [(1, 2, "spurious"), (3, 2, "lost"), (5, 4, "kept")]


def test_late_line_audit_and_watermark_delay_sweep(result):
    first_interval_lines = line(0, logged_s=23), line(4_999, logged_s=5)
    lines = with_sequence_numbers(
        *first_interval_lines,
        line(5_000, logged_s=9),
        line(5_000, logged_s=19),
        line(5_000, logged_s=20),
    )
    assert result("late_line_audit", access_lines=lines) == [
        (3, "h", "p", 9_000, 19_500, 10_500, True),
        (4, "h", "p", 19_000, 19_500, 500, False),
    ]
    assert result("watermark_delay_sweep") == [
        *((delay, 5, 2, 2, 1) for delay in (0, 1_000, 2_000)),
        *((delay, 5, 1, 1, 0) for delay in (3_500, 10_000)),
        *((delay, 5, 0, 0, 0) for delay in (60_000, 600_000)),
    ]


def test_reconciliation_reports_only_windows_where_arrival_and_log_totals_differ(
    result,
):
    lines = with_sequence_numbers(
        line(9_999, 200),
        line(10_000, logged_s=9),
        line(20_000),
        line(30_000, logged_s=40),
    )
    assert result("arrival_log_time_reconciliation", access_lines=lines) == [
        ("p", 0, 1, 0, 1, 1, "neither"),
        ("p", 10_000, 0, 1, 0, 0, "arrival"),
        ("p", 30_000, 0, 1, 0, 0, "arrival"),
        ("p", 40_000, 0, 0, 0, 1, "log"),
    ]


def test_incident_causes_break_ties(result):
    failures = (
        line(0, 503, host="b"),
        line(1, 404, host="B", client="192.0.2.2"),
        line(2, 503, host=None),
    )
    lines = with_sequence_numbers(
        *failures, line(3, 200, host="c"), line(69_999, 404, host=None), line(130_000)
    )
    assert result("incident_causes", access_lines=lines) == [
        ("p", 0, 4, 404, 2, "B", 1, 2, 2)
    ]


def test_top_failing_package_metrics_include_packages_outside_top_ten(result):
    first_hour_lines = [line(HOUR - 1, package=name) for name in "abcdefghijk"]
    lines = with_sequence_numbers(
        *first_hour_lines,
        line(HOUR, package="k"),
        line(HOUR, 200, "k"),
        line(3 * HOUR, package="k"),
    )
    assert result("top_failing_packages_hourly", access_lines=lines) == [
        *(
            (0, rank, name, 0, 1, pytest.approx(1 / 11), 0)
            for rank, name in enumerate("abcdefghij", 1)
        ),
        (HOUR, 1, "k", 1, 1, 1, 1),
        (3 * HOUR, 1, "k", 0, 1, 1, 0),
    ]


def test_release_versions_are_compared_numerically(result):
    old_release = "a-b-3.09.1.apk?x=1"
    new_release = "a-b-3.10.0.apk"
    downloads = [
        (0, 200, old_release),
        (HOUR, 200, new_release),
        (HOUR, 500, new_release),
        (HOUR, 200, "a-b-3.9.1.apk"),
        (2 * HOUR, 200, old_release),
    ]
    lines = with_sequence_numbers(
        *(line(*download) for download in downloads), line(0, 200, "a-b-4.0.0.APK")
    )
    assert result("release_failure_comparison", access_lines=lines) == [
        ("a-b", "3.10.0", 2, 1, 0.5, "3.9.1", 0, 0.5),
        ("a-b", "3.9.1", 3, 0, 0, None, None, None),
    ]
    assert result("version_adoption_hourly") == [
        ("a-b", "3.10.0", HOUR, 1, 0.5, 1, True),
        ("a-b", "3.9.1", 0, 1, 1, 1, True),
        ("a-b", "3.9.1", HOUR, 1, 0.5, 2, False),
        ("a-b", "3.9.1", 2 * HOUR, 1, 1, 3, False),
    ]


def test_alarm_rule_backtest_covers_all_variants(result):
    lines = with_sequence_numbers(
        line(0), line(10_000, 399), line(20_000, 400, "p?x"), line(MINUTE)
    )
    assert result("alarm_rule_backtest", access_lines=lines) == [
        (10, "no_error", "full", 4, 3, 1, 0, 1),
        (10, "no_error", "no_query", 4, 3, 2, 1, 1),
        (10, "only_200", "full", 4, 4, 2, 2, 1),
        (10, "only_200", "no_query", 4, 4, 3, 3, 1),
        (60, "no_error", "full", 3, 2, 0, 0, 0),
        (60, "no_error", "no_query", 2, 2, 1, 1, 1),
        (60, "only_200", "full", 3, 3, 1, 1, 1),
        (60, "only_200", "no_query", 2, 2, 1, 1, 1),
    ]


def test_host_alarm_requires_two_consecutive_failing_calendar_minutes(result):
    host_lines = (
        line(MINUTE - 1),
        line(MINUTE, package="q"),
        line(MINUTE),
        line(MINUTE, 200, "r"),
        line(3 * MINUTE),
    )
    lines = with_sequence_numbers(
        *host_lines, line(0, 200, host="g"), line(MINUTE, host="g"), line(0, host=None)
    )
    assert result("host_failure_alarms", access_lines=lines) == [
        ("h", 0, 1, 3, 0.75, 2, 0.5)
    ]


def test_spike_score_uses_baseline_of_exactly_one_day(result):
    lines = with_sequence_numbers(
        line(MINUTE - 1), line(MINUTE, 200), line(DAY, 200), *[line(DAY + MINUTE)] * 5
    )
    spikes = result("failure_rate_spikes", access_lines=lines)
    assert spikes == [("p", DAY + MINUTE, 5, 5, 2, 0, pytest.approx(15**0.5))]


def test_top_editors_are_ranked_by_net_bytes_added_and_removed(result):
    events = edits(
        *((0, user, 7) for user in "fedcba"),
        (1, "z", 5),
        (2, "z", -5),
        (HOUR - 1, "y", -1),
        (3, None, 99),
    )
    assert result("top_editors_hourly", edit_events=events) == [
        *(("#c", 0, "added", rank, user, 1, 7) for rank, user in enumerate("abcde", 1)),
        ("#c", 0, "removed", 1, "y", 1, -1),
    ]


def test_edit_war_groups_require_mutual_reverts(result):
    interrupted_revert = (
        (0, "c", 9, "other"),
        (1, None, 1, "other"),
        (2, "a", -9, "other"),
    )
    events = edits(
        (0, "a", 5),
        (10, "b", -5),
        (10, "a", 5),
        (30, "c", -5),
        (40, "c", 5),
        *interrupted_revert,
    )
    assert result("edit_revert_pairs", edit_events=events) == [
        (1, 2, "#c", "t", "a", "b", 5, 10),
        (2, 3, "#c", "t", "b", "a", -5, 0),
        (3, 4, "#c", "t", "a", "c", 5, 20),
    ]
    assert result("edit_war_groups") == [("a", "a", 2, 1, 2), ("b", "a", 2, 1, 2)]
