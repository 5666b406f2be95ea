"""Evaluate the ML models on holdout data. The bad log lines are synthetic test data."""

import numpy as np
import pytest

from streamlens.plans.downloads.models import (
    download_volume_forecast,
    next_window_failure_model,
    package_health_clusters,
)
from streamlens.plans.edits.bots import bot_edit_classifier
from streamlens.plans.equivalent_sql import equivalent_sql
from streamlens.plans.ingest.bad_lines import bad_line_templates
from streamlens.sources.tables import ACCESS_LINES
from tests.support import assert_same_table, make_log_line, collect_rows, run_sql, store

HOUR_MS = 3_600_000
SHARE_COLUMNS = ["share_ok", "share_client_error", "share_server_error", "share_other"]


def holdout_start_sql(table):
    return f"(SELECT make_timestamp((min(epoch_us(arrival_ts)) + 3 * max(epoch_us(arrival_ts))) // 4) FROM {table})"


def store_lines(data_dir, lines):
    return store(
        data_dir, ACCESS_LINES, [(seq, 0, None, line) for seq, line in enumerate(lines)]
    )


LINES_CUT = holdout_start_sql("access_lines")
EDITS_CUT = holdout_start_sql("edit_events")
WINDOW_EXAMPLES_SQL = f"""
    SELECT package, window_start, lead(failing) OVER history AS next_failing, lead(window_end) OVER history AS next_end
    FROM ({equivalent_sql("download_window_totals")}) WHERE package <> 'Illegal_MSG'
    WINDOW history AS (PARTITION BY package ORDER BY window_start) QUALIFY next_end IS NOT NULL
"""
HOST_HOURS_SQL = f"""
    WITH bounds AS (
        SELECT min(epoch_ms(arrival_ts)) // {HOUR_MS} AS first_hour, max(epoch_ms(arrival_ts)) // {HOUR_MS} AS open_hour
        FROM access_lines
    ), lines AS ({equivalent_sql("readable_requests")})
    SELECT edge_host, epoch_ms(hour * {HOUR_MS}) AS hour_start, hour >= open_hour - 12 AS is_test,
           count(*) FILTER (epoch_ms(arrival_ts) // {HOUR_MS} = hour) AS downloads
    FROM lines, (SELECT unnest(range(first_hour, open_hour)) AS hour, open_hour FROM bounds)
    WHERE edge_host IS NOT NULL
    GROUP BY ALL
"""
TEST_HOURS_SQL = f"""
    SELECT edge_host, hour_start, downloads, avg(downloads) FILTER (NOT is_test) OVER (PARTITION BY edge_host) AS usual
    FROM ({HOST_HOURS_SQL}) QUALIFY is_test AND usual > 0
"""


@pytest.fixture
def history(data_root):
    return str(data_root / "sf0.1")


def test_next_window_model_outperforms_base_rate(spark, history, tmp_path):
    predictions = next_window_failure_model(spark, history, str(tmp_path)).toPandas()
    train_pdf = run_sql(
        history, f"FROM ({WINDOW_EXAMPLES_SQL}) WHERE next_end <= {LINES_CUT}"
    ).to_pandas()
    brier_score = ((predictions.probability - predictions.next_failing) ** 2).mean()
    baseline_brier_score = (
        (train_pdf.next_failing.mean() - predictions.next_failing) ** 2
    ).mean()
    assert brier_score < 0.95 * baseline_brier_score
    assert (tmp_path / "model" / "metadata").is_dir()


def test_forecast_outperforms_per_host_mean(spark, history):
    forecast = download_volume_forecast(spark, history).toPandas()
    holdout = run_sql(history, TEST_HOURS_SQL).to_pandas()
    assert (forecast.forecast - forecast.downloads).abs().mean() < 0.8 * (
        holdout.usual - holdout.downloads
    ).abs().mean()


def test_bot_classifier_meets_auc_threshold(spark, history):
    predictions = bot_edit_classifier(spark, history).dropna().toPandas()
    bot_count = predictions.is_bot.sum()
    human_count = (~predictions.is_bot).sum()
    u_statistic = (
        predictions.bot_score.rank()[predictions.is_bot].sum()
        - bot_count * (bot_count + 1) / 2
    )
    assert u_statistic / (bot_count * human_count) >= 0.8


@pytest.mark.parametrize(
    "query, score, ceiling, expected",
    [
        (
            next_window_failure_model,
            "probability",
            1,
            f"SELECT * EXCLUDE (next_end) FROM ({WINDOW_EXAMPLES_SQL}) WHERE window_start >= {LINES_CUT}",
        ),
        (
            bot_edit_classifier,
            "bot_score",
            1,
            f"SELECT seq, is_bot FROM ({equivalent_sql('distinct_edits')}) WHERE arrival_ts >= {EDITS_CUT}",
        ),
        (
            download_volume_forecast,
            "forecast",
            10_000,
            f"SELECT * EXCLUDE (usual) FROM ({TEST_HOURS_SQL})",
        ),
    ],
    ids=["windows", "edits", "hours"],
)
def test_every_holdout_row_is_scored(spark, odd_data, query, score, ceiling, expected):
    predictions = query(spark, odd_data).toArrow()
    assert_same_table(predictions.drop_columns(score), run_sql(odd_data, expected))
    assert all(0 <= value <= ceiling for value in predictions[score].to_pylist())


def test_forecast_has_no_target_leakage(spark, tmp_path):
    times = [hour * HOUR_MS for hour in range(40) for _ in range(3 + hour % 5)]

    def run_forecast(name, extra_times):
        lines = [
            (seq, time_ms, "h", make_log_line())
            for seq, time_ms in enumerate(times + extra_times)
        ]
        data_dir = store(tmp_path / name, ACCESS_LINES, lines)
        return [
            value
            for _, value in collect_rows(
                download_volume_forecast(spark, data_dir), "hour_start", "forecast"
            )
        ]

    assert run_forecast("surge", [38 * HOUR_MS] * 500) == pytest.approx(
        run_forecast("plain", [])
    )


def test_health_clusters_have_low_within_cluster_variance(spark, history, tmp_path):
    packages = package_health_clusters(spark, history, str(tmp_path)).toPandas()
    clusters = (
        spark.read.parquet(f"{tmp_path}/cluster_profiles")
        .toPandas()
        .sort_values("cluster_id")
    )
    assert list(clusters.cluster_id) == [0, 1, 2, 3] and clusters.packages.sum() == len(
        packages
    )
    profiles = packages[SHARE_COLUMNS].to_numpy()
    squared_distances = (
        (profiles[:, None] - clusters[SHARE_COLUMNS].to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(packages)), packages.cluster_id
    ]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_squared_distances.sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    "failures, clusters", [([0], 1), ([0, 0, 20], 2), ([0] * 200 + [1, 2, 20], 4)]
)
def test_low_cardinality_profiles_get_separate_clusters(
    spark, tmp_path, failures, clusters
):
    statuses = {
        f"p{i}": [500] * failed + [200] * (20 - failed)
        for i, failed in enumerate(failures)
    }
    lines = [
        make_log_line(package, status)
        for package in statuses
        for status in statuses[package]
    ]
    packages_df = package_health_clusters(spark, store_lines(tmp_path, lines))
    assignments = set(collect_rows(packages_df, "share_ok", "cluster_id"))
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == clusters
    )


def test_templates_keep_constant_tokens_and_mask_variable_tokens(spark, tmp_path):
    names = [first + second for first in "bcdfg" for second in "aeiou"]
    lines = [
        *(f"worker {name} exited with code {i}" for i, name in enumerate(names)),
        *(f"cache {name} was purged by admin" for name in names[:10]),
        *(
            make_log_line(names[i], client=f"192.0.2.{i}").removesuffix(' "-" "agent"')
            for i in range(4)
        ),
        None,
        make_log_line(),
    ]
    templates_df = bad_line_templates(spark, store_lines(tmp_path, lines))
    assert collect_rows(
        templates_df, "template", "line_count", "line_share", "first_example"
    ) == [
        ('<ip> - - [<time>] "GET <path> HTTP/<num>" <num> <num>', 4, 0.1, lines[35]),
        ("<null>", 1, 0.025, None),
        ("cache <*> was purged by admin", 10, 0.25, lines[25]),
        ("worker <*> exited with code <num>", 25, 0.625, lines[0]),
    ]


def test_every_bad_line_has_one_template(spark, odd_data):
    parsed_sql = equivalent_sql("parsed_requests")
    counts_sql = f"SELECT reason, count(*) AS lines FROM ({parsed_sql}) WHERE reason IS NOT NULL GROUP BY reason"
    actual_df = (
        bad_line_templates(spark, odd_data)
        .groupBy("reason")
        .sum("line_count")
        .toDF("reason", "lines")
    )
    assert_same_table(actual_df.toArrow(), run_sql(odd_data, counts_sql))
