"""Alarm rules over stored access logs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.measures import coalesce_zero, outcome_sums, sums
from streamlens.functions.text import first_field
from streamlens.functions.times import DAY_MS, MINUTE_MS, SECOND_MS, period_start
from streamlens.operators.access_log import SUCCESS_STATUS, readable_requests
from streamlens.operators.alarms import drift_alarms, failure_alarms
from streamlens.operators.windows import (
    DOWNLOAD_WINDOW_MS,
    download_sums,
    aggregate_tumbling_windows,
)
from streamlens.plans.downloads.totals import download_window_totals
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import materialize

MIN_SPIKE_DOWNLOADS = 5

# Alarm rule variants to backtest. Each success rule is an inclusive range of status codes.
BACKTEST_WINDOW_SECONDS = [10, 60]
BACKTEST_SUCCESS_RULES = {
    "only_200": (SUCCESS_STATUS, SUCCESS_STATUS),
    "no_error": (200, 399),
}
BACKTEST_KEY_RULES = {
    "full": F.col,
    "no_query": lambda package: first_field(package, "?"),
}
BACKTEST_COUNTS = [
    "window_count",
    "failing_windows",
    "alarm_count",
    "strict_alarm_count",
    "alarmed_keys",
]


def failure_rate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each majority-failure ten-second window with the package's next such window, regardless of the gap."""
    return failure_alarms(download_window_totals(spark, data_dir))


def failure_rate_alarms_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm only when a package has two failing windows and no healthy window between them."""
    return failure_alarms(download_window_totals(spark, data_dir), strict=True)


def failure_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alarms for packages with a sustained failure rate above 25%, even if no single window exceeds 50%."""
    return drift_alarms(
        download_sums(readable_requests(ACCESS_LINES.read(spark, data_dir)))
    )


def failure_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each package's failures per minute against its trailing 24-hour baseline.

    Only minutes with at least ``MIN_SPIKE_DOWNLOADS`` downloads are scored. ``spike_score`` is the z-score
    of the failure count under the baseline rate, Laplace-smoothed with one failure and one success.
    """
    requests = readable_requests(ACCESS_LINES.read(spark, data_dir))
    download_count = F.count("*").alias("downloads")
    window_spec = Window.partitionBy("package").orderBy("minute_ms")

    def sum_trailing_day(col_name: str) -> Column:
        # Spark recomputes a sliding frame for every row; subtracting two running sums takes a single pass.
        sum_before_now = F.sum(col_name).over(
            window_spec.rangeBetween(Window.unboundedPreceding, -1)
        )
        sum_before_lookback = F.sum(col_name).over(
            window_spec.rangeBetween(Window.unboundedPreceding, -DAY_MS - 1)
        )
        return coalesce_zero(sum_before_now) - coalesce_zero(sum_before_lookback)

    count_cols = ["downloads", "failure", "base_downloads", "base_failure"]
    downloads, failure, base_downloads, base_failure = (
        F.col(name).cast("decimal(18, 0)") for name in count_cols
    )
    scaled_excess = failure * (base_downloads + 2) - downloads * (base_failure + 1)
    scaled_stddev = F.sqrt(
        downloads.cast("double")
        * (base_failure + 1)
        * (base_downloads - base_failure + 1)
    )
    return (
        aggregate_tumbling_windows(
            requests,
            ["package"],
            "arrival_ts",
            MINUTE_MS,
            download_count,
            *sums("failure"),
        )
        .withColumn("minute_ms", F.unix_millis("window_start"))
        .withColumns(
            {
                "base_downloads": sum_trailing_day("downloads"),
                "base_failure": sum_trailing_day("failure"),
            }
        )
        .filter(F.col("downloads") >= MIN_SPIKE_DOWNLOADS)
        .select(
            "package",
            F.col("window_start").alias("minute_start"),
            *count_cols,
            (scaled_excess / scaled_stddev).alias("spike_score"),
        )
    )


def host_failure_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm when a host is failing for two consecutive minutes.

    The output helps distinguish host faults from package faults: a faulty host affects many packages
    while ``others_failure_rate`` stays low.
    """
    requests = readable_requests(
        ACCESS_LINES.read(spark, data_dir).filter(F.col("edge_host").isNotNull())
    )
    tagged_requests = requests.withColumn(
        "failed_package", F.when(F.col("failure") == 1, F.col("package"))
    )
    counts = materialize(
        aggregate_tumbling_windows(
            tagged_requests,
            ["edge_host", "failed_package"],
            "arrival_ts",
            MINUTE_MS,
            *outcome_sums(),
        )
    )

    host_minutes = counts.groupBy("edge_host", "window_start").agg(*outcome_sums())
    alarm_cols = ["edge_host", "first_start", "success", "failure", "failure_rate"]
    alarmed_minutes = failure_alarms(
        host_minutes, within_ms=MINUTE_MS, keys=["edge_host"]
    ).select(
        *alarm_cols,
        F.explode(F.array("first_start", "second_start")).alias("window_start"),
    )
    fleet_totals = counts.groupBy("window_start").agg(
        F.sum("failure").alias("fleet_failure"),
        F.sum(F.col("success") + F.col("failure")).alias("fleet_downloads"),
    )
    alarm_window = Window.partitionBy("edge_host", "first_start")
    other_hosts_rate = F.try_divide(
        F.sum("fleet_failure").over(alarm_window) - F.col("failure"),
        F.sum("fleet_downloads").over(alarm_window)
        - F.col("success")
        - F.col("failure"),
    )
    return (
        alarmed_minutes.join(fleet_totals, "window_start")
        .withColumn("others_failure_rate", other_hosts_rate)
        .join(
            counts.select("edge_host", "window_start", "failed_package").dropna(),
            ["edge_host", "window_start"],
        )
        .groupBy(*alarm_cols, "others_failure_rate")
        .agg(F.count_distinct("failed_package").alias("packages_hit"))
        .select(*alarm_cols, "packages_hit", "others_failure_rate")
    )


def alarm_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms that each rule variant would have raised, in a single pass over the logs.

    Variants differ in window length, in which status codes count as success, and in whether the key
    includes the query string.
    """
    key_cols = ["window_seconds", "key_rule", "key"]
    window_spec = Window.partitionBy(*key_cols).orderBy("window_start")
    failure_conditions = {
        rule: F.col(rule) * 2 < F.col("downloads") for rule in BACKTEST_SUCCESS_RULES
    }
    rule_aggs = [
        F.struct(
            F.lit(rule).alias("success_rule"),
            F.count_if(condition).alias("failing_windows"),
            F.count_if(f"{rule}_twice").alias("strict_alarm_count"),
        )
        for rule, condition in failure_conditions.items()
    ]
    counts_by_key = (
        _backtest_windows(readable_requests(ACCESS_LINES.read(spark, data_dir)))
        .withColumns(
            {
                f"{rule}_twice": condition & F.lead(condition).over(window_spec)
                for rule, condition in failure_conditions.items()
            }
        )
        .groupBy(*key_cols)
        .agg(F.count("*").alias("window_count"), F.array(*rule_aggs).alias("rules"))
        .select("window_seconds", "key_rule", "window_count", F.inline("rules"))
        .withColumn("alarm_count", F.greatest(F.col("failing_windows") - 1, F.lit(0)))
        .withColumn("alarmed_keys", (F.col("alarm_count") > 0).cast("long"))
    )
    variant_cols = ["window_seconds", "success_rule", "key_rule"]
    param_grid = product(
        BACKTEST_WINDOW_SECONDS, BACKTEST_SUCCESS_RULES, BACKTEST_KEY_RULES
    )
    all_variants = spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, values)) for values in param_grid))
    ).toDF(*variant_cols)
    return (
        counts_by_key.unionByName(all_variants, allowMissingColumns=True)
        .groupBy(*variant_cols)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in BACKTEST_COUNTS))
    )


def _backtest_windows(requests: DataFrame) -> DataFrame:
    """Count downloads and per-rule successes for every combination of window length and key rule."""
    status = F.col("status_code")
    success_aggs = [
        F.count_if(status.between(*bounds)).alias(rule)
        for rule, bounds in BACKTEST_SUCCESS_RULES.items()
    ]
    groupings = [
        F.struct(
            F.lit(seconds).alias("window_seconds"),
            F.lit(rule).alias("key_rule"),
            key_func("package").alias("key"),
            period_start("window_start", seconds * SECOND_MS).alias("window_start"),
        )
        for seconds, (rule, key_func) in product(
            BACKTEST_WINDOW_SECONDS, BACKTEST_KEY_RULES.items()
        )
    ]
    count_cols = ["downloads", *BACKTEST_SUCCESS_RULES]
    return (
        aggregate_tumbling_windows(
            requests,
            ["package"],
            "arrival_ts",
            DOWNLOAD_WINDOW_MS,
            F.count("*").alias("downloads"),
            *success_aggs,
        )
        .select(F.inline(F.array(*groupings)), *count_cols)
        .groupBy("window_seconds", "key_rule", "key", "window_start")
        .agg(*sums(*count_cols))
    )
