"""Download service reports for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.formats import TOTALS_JSON_SCHEMA, totals_json
from streamlens.functions.measures import is_failing, coalesce_zero, outcome_sums, sums
from streamlens.functions.sketches import estimate_distinct_count, distinct_sketch
from streamlens.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    ms_between,
    period_start,
    utc_date,
)
from streamlens.operators.access_log import parse_access_lines, readable_requests
from streamlens.operators.ranking import top_n_per_group
from streamlens.operators.windows import (
    DOWNLOAD_WINDOW_MS,
    download_sums,
    aggregate_tumbling_windows,
)
from streamlens.sources.sinks import replace_partitions, write_lines, write_table
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import materialize, new_scratch_path

ROLLUP_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
TOP_PACKAGES = 10


def package_availability_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the success rate, share of healthy windows and alarm count per package and day.

    Writes ``availability``, partitioned by date. A rerun overwrites the partitions that it covers.
    """
    windows = download_sums(readable_requests(ACCESS_LINES.read(spark, data_dir)))
    daily_totals = windows.groupBy(
        "package", utc_date("window_start").alias("report_date")
    ).agg(
        *outcome_sums(),
        F.count("*").alias("active_windows"),
        F.count_if(is_failing()).alias("failing_windows"),
    )
    date = F.col("report_date")
    active_windows = F.col("active_windows")
    failing_windows = F.col("failing_windows")
    # Every failing window triggers an alarm, except a package's first.
    first_failing_date = F.min(F.when(failing_windows > 0, date)).over(
        Window.partitionBy("package")
    )
    report = daily_totals.select(
        "package",
        date,
        "success",
        "failure",
        (F.col("success") / (F.col("success") + F.col("failure"))).alias(
            "success_rate"
        ),
        active_windows,
        failing_windows,
        ((active_windows - failing_windows) / active_windows).alias("availability"),
        (failing_windows - date.eqNullSafe(first_failing_date).cast("long")).alias(
            "alarm_count"
        ),
    )
    return replace_partitions(
        report,
        f"{output or new_scratch_path(spark, 'report')}/availability",
        ["report_date"],
    )


def roll_up_totals_feed(
    spark: SparkSession, feed_path: str, table_path: str
) -> DataFrame:
    """Roll up a directory of the monitor's JSON totals into a table partitioned by grain, and return the table.

    Rows with a null package are totals across all packages. Duplicate input lines are counted once.
    """
    lines = (
        spark.read.schema(TOTALS_JSON_SCHEMA)
        .option("mode", "FAILFAST")
        .json(feed_path)
        .distinct()
    )
    minute_totals = lines.groupBy(
        "package", period_start(F.timestamp_millis("time"), MINUTE_MS).alias("minute")
    ).agg(
        *outcome_sums(),
        F.count("*").alias("window_count"),
        F.count_if(is_failing()).alias("failing_windows"),
    )
    groupings = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("minute", length_ms).alias("period_start"),
            package,
        )
        for grain, length_ms in ROLLUP_GRAINS.items()
        for package in (F.col("package"), F.lit(None).cast("string").alias("package"))
    ]
    count_cols = ["success", "failure", "window_count", "failing_windows"]
    grouped = minute_totals.select(F.inline(F.array(*groupings)), *count_cols).groupBy(
        "grain", "period_start", "package"
    )
    return write_table(grouped.agg(*sums(*count_cols)), table_path, ["grain"])


def totals_feed_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the JSON totals of the stored logs and roll them up by minute, hour and day."""
    output = output or new_scratch_path(spark, "rollup")
    downloads = parse_access_lines(ACCESS_LINES.read(spark, data_dir))
    first_ms = F.min_by(F.unix_millis("arrival_ts"), "seq").alias("first_ms")
    totals = aggregate_tumbling_windows(
        downloads,
        ["package"],
        "arrival_ts",
        DOWNLOAD_WINDOW_MS,
        first_ms,
        *outcome_sums(),
    )
    write_lines(totals, totals_json(F.col("first_ms")), f"{output}/totals_first")
    return roll_up_totals_feed(spark, f"{output}/totals_first", f"{output}/rollups")


def top_failing_packages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top ten packages by failed downloads, with their failure share and previous-hour failures."""
    requests = readable_requests(ACCESS_LINES.read(spark, data_dir))
    hourly_totals = materialize(
        download_sums(requests, length_ms=HOUR_MS).filter(F.col("failure") > 0)
    )
    package_window = Window.partitionBy("package").orderBy("window_start")
    is_consecutive = (
        ms_between(F.lag("window_start").over(package_window), "window_start")
        == HOUR_MS
    )
    lagged = hourly_totals.withColumn(
        "previous_failure",
        coalesce_zero(F.when(is_consecutive, F.lag("failure").over(package_window))),
    )
    return (
        top_n_per_group(
            lagged, ["window_start"], [F.desc("failure"), "package"], TOP_PACKAGES
        )
        .join(
            hourly_totals.groupBy("window_start").agg(
                F.sum("failure").alias("hour_failure")
            ),
            "window_start",
        )
        .select(
            F.col("window_start").alias("hour_start"),
            "place",
            "package",
            "success",
            "failure",
            (F.col("failure") / F.col("hour_failure")).alias("failure_share"),
            "previous_failure",
        )
    )


def approx_affected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per package and day, both overall and with at least one failed download.

    Rows with a null package are totals across all packages, computed by merging the per-package sketches.
    """
    client = F.col("client")
    return (
        readable_requests(ACCESS_LINES.read(spark, data_dir))
        .groupBy("package", utc_date("arrival_ts").alias("report_date"))
        .agg(
            F.count("*").alias("downloads"),
            distinct_sketch(client).alias("clients"),
            distinct_sketch(F.when(F.col("failure") == 1, client)).alias(
                "failed_clients"
            ),
        )
        .groupingSets(
            [["package", "report_date"], ["report_date"]], "package", "report_date"
        )
        .agg(
            *sums("downloads"),
            estimate_distinct_count(F.col("clients")).alias("approx_clients"),
            estimate_distinct_count(F.col("failed_clients")).alias(
                "approx_failed_clients"
            ),
        )
    )
