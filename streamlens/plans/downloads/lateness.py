"""Measure late-arriving access-log lines and their impact on a monitor that uses log time as event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import coalesce_zero
from streamlens.functions.sketches import approx_quantiles
from streamlens.functions.times import ms_between, period_start, add_ms, utc_date
from streamlens.operators.access_log import timed_requests
from streamlens.operators.ordering import with_preceding_max
from streamlens.operators.windows import DOWNLOAD_WINDOW_MS
from streamlens.plans.downloads.monitor import DOWNLOAD_DELAY_MS
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import broadcast_if_small, materialize
from streamlens.streaming.job import TRIGGER_INTERVAL_MS

SWEPT_DELAYS_MS = [0, 1_000, 2_000, 3_500, 10_000, 60_000, 600_000]


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that would have been behind the watermark, and whether their window had already closed."""
    lines = materialize(
        _read_lines_with_ticks(spark, data_dir).select(
            "seq", "edge_host", "package", "log_ts", "tick"
        )
    )
    return (
        lines.join(_max_event_time_before_tick(lines), "tick")
        .withColumn("watermark_ts", add_ms("newest_before", -DOWNLOAD_DELAY_MS))
        .filter(F.col("log_ts") < F.col("watermark_ts"))
        .select(
            "seq",
            "edge_host",
            "package",
            "log_ts",
            "watermark_ts",
            ms_between("log_ts", "watermark_ts").alias("behind_ms"),
            (_log_window_end() <= F.col("watermark_ts")).alias("dropped"),
        )
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and windows lost under each candidate watermark delay, to tune it on historical data."""
    tick_counts = materialize(
        _read_lines_with_ticks(spark, data_dir)
        .groupBy("package", _log_window_end().alias("window_end"), "tick")
        .agg(F.count("*").alias("lines"), F.max("log_ts").alias("log_ts"))
    )
    line_count = F.col("lines")
    lateness_ms = ms_between("window_end", "newest_before")
    dropped_aggs = [
        F.sum(F.when(lateness_ms >= delay, line_count)).alias(f"dropped_{delay}")
        for delay in SWEPT_DELAYS_MS
    ]
    windows = (
        tick_counts.join(_max_event_time_before_tick(tick_counts), "tick")
        .groupBy("package", "window_end")
        .agg(F.sum(line_count).alias("lines"), *dropped_aggs)
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_ms"),
            coalesce_zero(F.sum(line_count)).alias("timed_lines"),
            coalesce_zero(F.sum(f"dropped_{delay}")).alias("dropped_lines"),
            F.count(f"dropped_{delay}").alias("damaged_windows"),
            F.count_if(F.col(f"dropped_{delay}") == line_count).alias(
                "vanished_windows"
            ),
        )
        for delay in SWEPT_DELAYS_MS
    ]
    return windows.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def arrival_log_time_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose totals differ between arrival time and log time, and report which side is failing."""
    time_cols = {"arrival": "arrival_ts", "log": "log_ts"}
    window_assignments = [
        F.struct(
            F.lit(side).alias("side"),
            period_start(time_col, DOWNLOAD_WINDOW_MS).alias("window_start"),
        )
        for side, time_col in time_cols.items()
    ]
    side_sums = [
        F.sum(F.when(F.col("side") == side, F.col(flag)).otherwise(0)).alias(
            f"{side}_{flag}"
        )
        for side in time_cols
        for flag in ("success", "failure")
    ]
    arrival_failing, log_failing = (
        F.col(f"{side}_success") < F.col(f"{side}_failure") for side in time_cols
    )
    failing_on = (
        F.when(arrival_failing & log_failing, "both")
        .when(arrival_failing, "arrival")
        .when(log_failing, "log")
        .otherwise("neither")
    )
    return (
        timed_requests(ACCESS_LINES.read(spark, data_dir))
        .select("package", "success", "failure", F.inline(F.array(*window_assignments)))
        .groupBy("package", "window_start")
        .agg(*side_sums)
        .filter("arrival_success != log_success OR arrival_failure != log_failure")
        .withColumn("failing_on", failing_on)
    )


def approx_shipping_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-host quantiles of the lag from log time to arrival, to detect slow log shippers and clock skew."""
    lag_ms = ms_between("log_ts", "arrival_ts")
    return (
        timed_requests(ACCESS_LINES.read(spark, data_dir))
        .groupBy("edge_host")
        .agg(
            F.count("*").alias("timed_lines"),
            F.count_if(lag_ms > DOWNLOAD_DELAY_MS).alias("over_allowance"),
            *approx_quantiles(lag_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        )
    )


def _read_lines_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines that have a log timestamp and add ``tick``, the start of the trigger interval they arrived in.

    The watermark is updated once per tick.
    """
    lines = timed_requests(ACCESS_LINES.read(spark, data_dir))
    return lines.withColumn("tick", period_start("arrival_ts", TRIGGER_INTERVAL_MS))


def _max_event_time_before_tick(lines: DataFrame) -> DataFrame:
    ticks = lines.groupBy("tick").agg(F.max("log_ts").alias("newest"))
    day_number = F.unix_date(utc_date("tick"))
    max_event_times = with_preceding_max(
        ticks, "newest_before", F.col("newest"), ["tick"], slices=day_number
    )
    return broadcast_if_small(max_event_times.select("tick", "newest_before"))


def _log_window_end() -> Column:
    return add_ms(period_start("log_ts", DOWNLOAD_WINDOW_MS), DOWNLOAD_WINDOW_MS)
