"""Tests for windowed totals, their first and midpoint timestamps, and the alarms derived from them."""

import random
from collections import defaultdict
from fractions import Fraction
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.functions.formats import alarm_json, totals_json, format_tuple
from streamlens.functions.midpoint import CHUNK_BITS
from streamlens.operators.alarms import drift_alarms, failure_alarms, incidents
from streamlens.operators.windows import download_sums, download_totals, edit_totals
from streamlens.session import scoped_settings
from tests.support import make_df, collect_rows

DOWNLOADS_SCHEMA = (
    "seq bigint, arrival_ts timestamp, package string, success bigint, failure bigint"
)
EXAMPLE_DOWNLOADS = [
    (1, 1000, "p", 0, 1),
    (2, 2000, "p", 0, 1),
    (3, 9000, "p", 1, 0),
    (4, 10000, "p", 1, 0),
    (5, 19999, "p", 0, 1),
    (6, 25000, "p", 0, 1),
    (7, 24000, "p", 0, 1),
    (8, 26000, "q", 0, 1),
    (9, 55000, "p", 0, 1),
]


def reference_midpoints(downloads):
    times_by_window = defaultdict(list)
    for _, time_ms, package, *_ in sorted(downloads):
        times_by_window[package, time_ms // 10_000 * 10_000].append(time_ms)
    return sorted(
        (*window_key, times[0], reduce(lambda acc, x: int(Fraction(acc + x, 2)), times))
        for window_key, times in times_by_window.items()
    )


def assert_midpoints_are_exact(spark, downloads):
    totals = download_totals(make_df(spark, DOWNLOADS_SCHEMA, downloads))
    assert collect_rows(
        totals, "package", "window_start", "first_ms", "midpoint_ms"
    ) == reference_midpoints(downloads)


def test_download_totals(spark):
    assert collect_rows(
        download_totals(make_df(spark, DOWNLOADS_SCHEMA, EXAMPLE_DOWNLOADS))
    ) == [
        ("p", 0, 10000, 1, 2, True, 1000, 5250),
        ("p", 10000, 20000, 1, 1, False, 10000, 14999),
        ("p", 20000, 30000, 0, 2, True, 25000, 24500),
        ("p", 50000, 60000, 0, 1, True, 55000, 55000),
        ("q", 20000, 30000, 0, 1, True, 26000, 26000),
    ]


def test_midpoint_is_exact_across_chunks_before_and_after_epoch(spark):
    rng = random.Random(3)
    downloads = []
    seq = -(2**30)
    for _ in range(30_000):
        seq += rng.choices([1, 2**CHUNK_BITS], [2_000, 1])[0]
        package = min(int(rng.paretovariate(0.4)), 500)
        downloads.append((seq, rng.randrange(-10_000, 10_000), str(package), 1, 0))
    assert_midpoints_are_exact(spark, downloads)


def test_midpoint_depends_on_first_timestamp_after_many_equal_timestamps(spark):
    downloads = [
        (i * 2**12 + package, 5_000 if i else first_ms, str(package), 1, 0)
        for package, first_ms in enumerate([4_000, 6_000])
        for i in range(3_000)
    ]
    assert [row[-1] for row in reference_midpoints(downloads)] == [4_999, 5_000]
    assert_midpoints_are_exact(spark, downloads)


def test_alarms_skip_healthy_windows_unless_strict(spark):
    totals = download_totals(make_df(spark, DOWNLOADS_SCHEMA, EXAMPLE_DOWNLOADS))
    non_adjacent_alarm = ("p", 0, 20000, 5250, 1, 4, 0.8, 0)
    adjacent_alarm = ("p", 20000, 50000, 24500, 0, 3, 1.0, 1)
    assert collect_rows(failure_alarms(totals)) == [non_adjacent_alarm, adjacent_alarm]
    assert collect_rows(failure_alarms(totals, strict=True)) == [adjacent_alarm]
    assert collect_rows(failure_alarms(totals, within_ms=20_000)) == [
        non_adjacent_alarm
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 90_000), st.sampled_from("pq"), st.booleans()),
        min_size=10,
    )
)
def test_every_failing_window_except_last_per_package_starts_alarm(spark, lines):
    downloads = [
        (seq, time_ms, package, int(ok), int(not ok))
        for seq, (time_ms, package, ok) in enumerate(lines)
    ]
    sums = download_sums(make_df(spark, DOWNLOADS_SCHEMA, downloads))
    windows = collect_rows(sums, "package", "success", "failure")
    failing_packages = [
        package for package, success, failure in windows if success < failure
    ]
    alarms = collect_rows(failure_alarms(sums))
    assert sum(success + failure for _, success, failure in windows) == len(lines)
    assert len(alarms) == len(failing_packages) - len(set(failing_packages))
    assert set(collect_rows(failure_alarms(sums, strict=True))) <= set(alarms)


def test_totals_and_alarms_serialize_to_json(spark):
    totals = download_totals(make_df(spark, DOWNLOADS_SCHEMA, EXAMPLE_DOWNLOADS))
    first_alarm = failure_alarms(totals).filter("time_ms = 5250")
    assert collect_rows(
        totals.filter("first_ms = 1000").select(
            totals_json(F.col("first_ms")).alias("line")
        )
    ) == [('{"time":1000,"package":"p","success":1,"failure":2}',)]
    assert tuple(
        first_alarm.select(alarm_json(), alarm_json(truncate_rate=True)).first()
    ) == (
        '{"time":5250,"package":"p","failureRate":0.8}',
        '{"time":5250,"package":"p","failureRate":0}',
    )


def test_incidents_end_at_healthy_window_or_long_gap(spark):
    failing_starts = [0, 60_000, 130_000, 140_000, 160_000, 300_000, 310_000]
    healthy_starts = [150_000]
    downloads = [(0, start, "p", 0, 1) for start in failing_starts] + [
        (0, start, "p", 1, 1) for start in healthy_starts
    ]
    assert collect_rows(
        incidents(download_sums(make_df(spark, DOWNLOADS_SCHEMA, downloads)))
    ) == [
        ("p", 0, 70_000, 2, 0, 2, 150_000),
        ("p", 130_000, 150_000, 2, 0, 2, 150_000),
        ("p", 300_000, 320_000, 2, 0, 2, None),
    ]


def test_drift_score_carries_across_arrow_batches_and_resets_per_package(spark):
    downloads = [
        (0, i * 10_000, f"p{package}", 5, 4) for package in range(20) for i in range(13)
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        alarms = collect_rows(
            drift_alarms(download_sums(make_df(spark, DOWNLOADS_SCHEMA, downloads)))
        )
    expected_per_package = [(40_000, 35, 1), (90_000, 35, 2)]
    assert alarms == sorted(
        (f"p{package}", *alarm)
        for package in range(20)
        for alarm in expected_per_package
    )


def test_edit_totals_keep_zero_negative_and_bigint_sums(spark):
    edits = [
        (0, "u1", 120),
        (1500, "u2", -7),
        (2999, "u1", -20),
        (3000, "u1", 5),
        (4000, "u1", -5),
        (0, "u3", None),
    ]
    edits += [(0, None, 2**31 - 1)] * 2
    totals = edit_totals(
        make_df(spark, "arrival_ts timestamp, user_name string, byte_diff int", edits)
    )
    assert collect_rows(
        totals.select(
            "window_start", format_tuple("user_name", "net_bytes").alias("text")
        )
    ) == [
        (0, "(null,4294967294)"),
        (0, "(u1,100)"),
        (0, "(u2,-7)"),
        (0, "(u3,0)"),
        (3000, "(u1,0)"),
    ]
