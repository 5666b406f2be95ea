"""Machine learning models trained on download history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from streamlens.functions.measures import is_failing, coalesce_zero
from streamlens.functions.times import DAY_MS, HOUR_MS, floor_to, ms_between
from streamlens.operators import learning
from streamlens.operators.access_log import (
    BAD_LINE_PACKAGE,
    SUCCESS_STATUS,
    readable_requests,
)
from streamlens.operators.windows import download_sums
from streamlens.sources.sinks import write_table
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import materialize, new_scratch_path

RECENT_WINDOWS = [1, 3, 10, 40]
FORECAST_HOURS = 12
HEALTH_CLUSTERS = 4
MIN_PROFILE_LINES = 20
# HTTP status code ranges for each category in a package's profile. All other codes count toward 'share_other'.
PROFILE_STATUS_RANGES = {
    "share_ok": (SUCCESS_STATUS, SUCCESS_STATUS),
    "share_client_error": (400, 499),
    "share_server_error": (500, 599),
}


def next_window_failure_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict whether a package's next window will fail, giving an earlier warning than the two-window alarm.

    Trains on the first three quarters of the history, saves the model as ``model``, and scores the
    last quarter. Features use only the package's current and preceding windows.
    """
    model_path = f"{output or new_scratch_path(spark, 'failure-model')}/model"
    lines = ACCESS_LINES.read(spark, data_dir)
    cutoff = learning.holdout_start(lines, "arrival_ts")
    package_window = Window.partitionBy("package").orderBy("window_start")
    features = _health_features(package_window)
    examples = materialize(
        download_sums(
            readable_requests(lines).filter(F.col("package") != BAD_LINE_PACKAGE)
        )
        .select(
            "package",
            "window_start",
            F.lead(is_failing()).over(package_window).alias("next_failing"),
            F.lead("window_end").over(package_window).alias("next_end"),
            learning.feature_array(*features),
        )
        .filter(F.col("next_end").isNotNull())
    )
    learning.train_classifier(
        examples.filter(F.col("next_end") <= cutoff),
        "next_failing",
        len(features),
        model_path,
    )
    holdout_df = examples.filter(F.col("window_start") >= cutoff).drop("next_end")
    return learning.with_probability(holdout_df, "probability", model_path)


def _health_features(package_window: WindowSpec) -> list[Column]:
    """Build features for a package's rolling and cumulative failure log-odds and its activity level."""
    cumulative = package_window.rowsBetween(Window.unboundedPreceding, 0)
    frames = [
        *(package_window.rowsBetween(1 - size, 0) for size in RECENT_WINDOWS),
        cumulative,
    ]
    window_count = F.count("*").over(cumulative)
    failing_count = F.sum(is_failing().cast("long")).over(cumulative)
    return [
        *(
            learning.log_odds(
                F.sum("failure").over(frame), F.sum("success").over(frame)
            )
            for frame in frames
        ),
        learning.log_odds(failing_count, window_count - failing_count),
        1 / F.sqrt(window_count),
        F.log(F.col("success") + F.col("failure")),
        F.log(ms_between(F.lag("window_start").over(package_window), "window_start")),
    ]


def download_volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each host's downloads one hour ahead, for the last twelve complete hours of the history.

    Trains a single linear model for all hosts on the earlier hours, using daily seasonality and lag
    features, and saves it as ``model``. Each forecast uses only the hours before it.
    """
    model_path = f"{output or new_scratch_path(spark, 'volume-forecast')}/model"
    lines = ACCESS_LINES.read(spark, data_dir).withColumn(
        "hour_ms", floor_to(F.unix_millis("arrival_ts"), HOUR_MS)
    )
    first_hour_ms, open_hour_ms = lines.agg(
        coalesce_zero(F.min("hour_ms")), coalesce_zero(F.max("hour_ms"))
    ).first()
    is_training = F.col("hour_ms") < open_hour_ms - FORECAST_HOURS * HOUR_MS

    requests = readable_requests(lines.filter(F.col("edge_host").isNotNull()))
    hourly_counts = materialize(
        requests.groupBy("edge_host", "hour_ms").agg(F.count("*").alias("downloads"))
    )
    hour_spine = F.explode(
        F.sequence(
            *(
                F.lit(value).cast("long")
                for value in (first_hour_ms, open_hour_ms, HOUR_MS)
            )
        )
    )
    hourly_series = (
        hourly_counts.filter(is_training)
        .select("edge_host")
        .distinct()
        .withColumn("hour_ms", hour_spine)
        .filter(F.col("hour_ms") < open_hour_ms)
        .join(hourly_counts, ["edge_host", "hour_ms"], "left")
        .join(
            hourly_counts.groupBy("hour_ms").agg(F.sum("downloads").alias("fleet")),
            "hour_ms",
            "left",
        )
        .fillna(0, ["downloads", "fleet"])
    )

    host_window = Window.partitionBy("edge_host").orderBy("hour_ms")
    historical_avg = F.avg("downloads").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = _traffic_features(host_window)
    examples = materialize(
        hourly_series.select(
            "*", historical_avg.alias("usual"), learning.feature_array(*features)
        )
    )
    train_df = examples.filter(is_training & F.col("usual").isNotNull())
    # The variance of counts grows with their mean, so without weights the busiest host would dominate the fit.
    learning.train_regression(
        train_df,
        "downloads",
        len(features),
        model_path,
        weight=1 / (F.col("usual") + 1),
    )
    return learning.with_prediction(
        examples.filter(~is_training), "forecast", model_path
    ).select(
        "edge_host",
        F.timestamp_millis("hour_ms").alias("hour_start"),
        "downloads",
        F.greatest("forecast", F.lit(0.0)).alias("forecast"),
    )


def _traffic_features(host_window: WindowSpec) -> list[Column]:
    """Build the host's lag feature, plus fleet lag and daily seasonality scaled by its historical traffic share."""
    preceding_hours = host_window.rowsBetween(Window.unboundedPreceding, -1)
    share = F.try_divide(
        F.sum("downloads").over(preceding_hours), F.sum("fleet").over(preceding_hours)
    )
    time_of_day = F.pmod("hour_ms", F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    return [
        F.lag("downloads").over(host_window),
        share * F.lag("fleet").over(host_window),
        share,
        share * F.sin(time_of_day),
        share * F.cos(time_of_day),
    ]


def package_health_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign packages to four clusters by status code distribution, such as healthy, withdrawn or server errors.

    Writes each cluster's size and mean profile to ``cluster_profiles``.
    """
    line_count = F.count("*")
    status_counts = {
        name: F.count_if(F.col("status_code").between(*bounds))
        for name, bounds in PROFILE_STATUS_RANGES.items()
    }
    status_counts["share_other"] = line_count - sum(status_counts.values())
    profiles = materialize(
        readable_requests(ACCESS_LINES.read(spark, data_dir))
        .groupBy("package")
        .agg(
            line_count.alias("lines"),
            *(
                (count / line_count).alias(name)
                for name, count in status_counts.items()
            ),
        )
        .filter(F.col("lines") >= MIN_PROFILE_LINES)
        .select(
            "package",
            *status_counts,
            learning.feature_array(*map(F.col, status_counts)),
        )
    )
    packages = learning.with_cluster(profiles, "cluster_id", HEALTH_CLUSTERS)
    mean_profile = [F.avg(name).alias(name) for name in status_counts]
    cluster_profiles = packages.groupBy("cluster_id").agg(
        F.count("*").alias("packages"), *mean_profile
    )
    write_table(
        cluster_profiles,
        f"{output or new_scratch_path(spark, 'health-clusters')}/cluster_profiles",
    )
    return packages
