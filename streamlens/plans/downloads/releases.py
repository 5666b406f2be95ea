"""Downloads by app and release, for packages named like ``app-3.9.1.apk``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.measures import failure_rate, outcome_sums, sums
from streamlens.functions.text import first_field
from streamlens.functions.times import HOUR_MS, period_start
from streamlens.operators.access_log import readable_requests
from streamlens.operators.columns import with_computed_once
from streamlens.sources.tables import ACCESS_LINES

RELEASE_FILE_PATTERN = r"(?s)\A(.+)-([0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9})\.apk\z"


def release_failure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's failure rate with that of the app's previous version, to detect regressions."""
    file_totals = (
        readable_requests(ACCESS_LINES.read(spark, data_dir))
        .groupBy(_file_name())
        .agg(*outcome_sums())
    )
    releases = (
        _parse_releases(file_totals).groupBy("app", "version").agg(*outcome_sums())
    )
    app_window = Window.partitionBy("app").orderBy("version")
    return releases.select(
        "app",
        _format_version(F.col("version")).alias("app_version"),
        (F.col("success") + F.col("failure")).alias("downloads"),
        "failure",
        failure_rate().alias("failure_rate"),
        _format_version(F.lag("version").over(app_window)).alias("previous_version"),
        F.lag(failure_rate()).over(app_window).alias("previous_rate"),
    ).withColumn("rate_change", F.col("failure_rate") - F.col("previous_rate"))


def version_adoption_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each release's rollout: its hourly share of the app's successful downloads and its running total."""
    file_totals = (
        readable_requests(ACCESS_LINES.read(spark, data_dir))
        .filter(F.col("success") == 1)
        .groupBy(_file_name(), period_start("arrival_ts", HOUR_MS).alias("hour_start"))
        .agg(*sums("success"))
    )
    hourly_totals = (
        _parse_releases(file_totals)
        .groupBy("app", "version", "hour_start")
        .agg(*sums("success"))
    )
    running_max_version = F.max("version").over(
        Window.partitionBy("app").orderBy("hour_start")
    )
    return hourly_totals.withColumn(
        "is_newest", F.col("version") == running_max_version
    ).select(
        "app",
        _format_version(F.col("version")).alias("app_version"),
        "hour_start",
        "success",
        (
            F.col("success")
            / F.sum("success").over(Window.partitionBy("app", "hour_start"))
        ).alias("hour_share"),
        F.sum("success")
        .over(Window.partitionBy("app", "version").orderBy("hour_start"))
        .alias("running_success"),
        "is_newest",
    )


def _file_name() -> Column:
    return first_field("package", "?").alias("file_name")


def _parse_releases(file_totals: DataFrame) -> DataFrame:
    """Parse ``file_name`` into ``app`` and ``version`` (an array of three integers), dropping non-release files."""
    app, version_str = (
        F.regexp_extract("file_name", RELEASE_FILE_PATTERN, group) for group in (1, 2)
    )
    return (
        with_computed_once(file_totals, app=app, numbers=version_str)
        .filter(F.col("app") != "")
        .withColumn("version", F.split("numbers", r"\.").cast("array<int>"))
    )


def _format_version(version: Column) -> Column:
    return F.array_join(version.cast("array<string>"), ".")
