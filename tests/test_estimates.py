"""Tests that compare approximate queries with exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from streamlens.operators.frequent import SUMMARY_SCHEMA, add_to_summary
from streamlens.plans.downloads.lateness import approx_shipping_lag_quantiles
from streamlens.plans.downloads.live_tables import approx_heavy_packages
from streamlens.plans.downloads.reports import approx_affected_clients
from streamlens.plans.edits.volume import (
    approx_active_editors,
    approx_edit_volume_quantiles,
)
from streamlens.plans.equivalent_sql import equivalent_sql
from streamlens.sources.tables import ACCESS_LINES, EDIT_EVENTS
from tests.support import make_df, make_log_line, collect_rows, run_sql, store

HOUR_MS = 3_600_000


def query_exact_rows(data_dir, columns, query_name):
    table = run_sql(data_dir, f"SELECT {columns} FROM ({equivalent_sql(query_name)})")
    return list(zip(*table.to_pydict().values()))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantiles(values, estimates):
    sorted_values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - 0.002) * len(values))
        max_rank = math.ceil((quantile + 0.002) * len(values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """High-cardinality data with more clients, users and values than any of the sketches can represent exactly."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("crowded")
    timestamps = [rng.randrange(30 * HOUR_MS) for _ in range(60_000)]
    clients = [f"c{rng.randrange(50_000)}" for _ in timestamps]
    lines = [
        make_log_line(rng.choice("ppq"), rng.choice([200, 500]), client=client)
        for client in clients
    ]
    store(
        data_dir,
        ACCESS_LINES,
        [(seq, timestamps[seq], None, line) for seq, line in enumerate(lines)],
    )
    edits = [
        {
            "seq": seq,
            "arrival_ts": time_ms,
            "user_name": f"u{rng.randrange(50_000)}",
            "byte_diff": seq * 7 % 9_973,
        }
        for seq, time_ms in enumerate(timestamps)
    ]
    return store(data_dir, EDIT_EVENTS, edits)


@pytest.fixture(params=["odd_data", "crowded_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_affected_clients(spark, data):
    requests = query_exact_rows(
        data, "package, arrival_ts::DATE, client, failure", "readable_requests"
    )
    groups = group_by_key(
        ((key, date), line)
        for package, date, *line in requests
        for key in (package, None)
    )
    assert {
        row[:2]: row[2:] for row in collect_rows(approx_affected_clients(spark, data))
    } == {
        key: (
            len(lines),
            approx_count(len({c for c, _ in lines})),
            approx_count(len({c for c, failed in lines if failed})),
        )
        for key, lines in groups.items()
    }


def test_active_editors(spark, data):
    edits = query_exact_rows(
        data,
        "channel, epoch_ms(date_trunc('hour', arrival_ts)), user_name",
        "stored_edits",
    )
    users = group_by_key(
        ((channel, hour), user) for channel, hour, user in edits if user is not None
    )

    def expected_distinct_users(channel, hour, window_hours):
        return approx_count(
            len(
                {
                    user
                    for lag in range(window_hours)
                    for user in users.get((channel, hour - lag * HOUR_MS), [])
                }
            )
        )

    assert {
        row[:2]: row[2:] for row in collect_rows(approx_active_editors(spark, data))
    } == {
        key: (expected_distinct_users(*key, 1), expected_distinct_users(*key, 24))
        for key in users
    }


def test_distinct_counts_ignore_duplicates_and_partitioning(
    spark, crowded_data, tmp_path
):
    for table in (ACCESS_LINES, EDIT_EVENTS):
        df = table.read(spark, crowded_data)
        df.union(df).repartition(5).write.parquet(table.location(str(tmp_path)))
    for query in (approx_affected_clients, approx_active_editors):
        baseline, with_duplicates = (
            collect_rows(query(spark, data_dir).drop("downloads"))
            for data_dir in (crowded_data, str(tmp_path))
        )
        assert baseline == with_duplicates


def test_shipping_lag_quantiles(spark, data):
    lags = group_by_key(
        query_exact_rows(
            data,
            "edge_host, date_diff('millisecond', log_ts, arrival_ts)",
            "timed_requests",
        )
    )
    for host, line_count, late_count, *estimates in collect_rows(
        approx_shipping_lag_quantiles(spark, data)
    ):
        values = lags.pop(host)
        assert (line_count, late_count) == (
            len(values),
            sum(lag > 3_500 for lag in values),
        )
        assert_quantiles(values, dict(zip([0.5, 0.95, 0.99], estimates)))
    assert not lags


def test_edit_volume_quantiles(spark, data):
    totals = group_by_key(
        query_exact_rows(data, "window_start::DATE, net_bytes", "edit_volume_monitor")
    )
    for date, count, min_bytes, max_bytes, *estimates in collect_rows(
        approx_edit_volume_quantiles(spark, data)
    ):
        values = totals.pop(date)
        assert (count, min_bytes, max_bytes) == (len(values), min(values), max(values))
        assert_quantiles(values, dict(zip([0.01, 0.5, 0.99], estimates)))
    assert not totals


def test_heavy_hitter_packages(spark, odd_data):
    failures = Counter(
        package
        for package, failed in query_exact_rows(
            odd_data, "package, failure", "parsed_requests"
        )
        if failed
    )
    total = failures.total()
    reported = collect_rows(approx_heavy_packages(spark, odd_data))
    assert {
        package for package, count in failures.items() if count >= 0.005 * total
    } <= {row[0] for row in reported}
    for package, estimate, reported_total in reported:
        assert reported_total == total and failures[package] >= 0.003 * total
        assert estimate == pytest.approx(failures[package], abs=0.001 * total)


def test_frequency_summary_respects_size_and_error_bounds(spark):
    rng = random.Random(7)
    max_counters = 20
    exact_counts = Counter()
    summary = []
    for batch_id in range(4):
        keys = [f"k{int(rng.paretovariate(0.5)) + batch_id}" for _ in range(3_000)]
        exact_counts.update(keys)
        batch_df = make_df(spark, "name string", [(key,) for key in keys])
        summary = collect_rows(
            add_to_summary(
                make_df(spark, SUMMARY_SCHEMA, summary), batch_df, "name", max_counters
            )
        )
        assert len(summary) <= max_counters + 1
    estimates = dict(summary)
    assert estimates[None] == exact_counts.total()
    assert all(
        0 <= count - estimates.get(key, 0) <= exact_counts.total() / (max_counters + 1)
        for key, count in exact_counts.items()
    )
