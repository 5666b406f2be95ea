"""Detect incidents (periods of sustained failure for a package) and summarize their causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import coalesce_zero, outcome_sums
from streamlens.operators.access_log import parse_access_lines
from streamlens.operators.alarms import incident_windows, incidents
from streamlens.operators.windows import (
    DOWNLOAD_WINDOW_MS,
    download_sums,
    aggregate_tumbling_windows,
)
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import materialize

CAUSE_COLUMNS = ["status_code", "edge_host", "client"]


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a package's overlapping alarms into incidents with start, end, size and recovery time."""
    return incidents(
        download_sums(parse_access_lines(ACCESS_LINES.read(spark, data_dir)))
    )


def incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incident's failed requests: top status code, top host, and affected host and client counts.

    The logs are scanned once, keeping the cause columns only for failures. Failures are matched to incidents
    by window, so the join is an equi-join regardless of the length of the incident or the package's history.
    """
    failure_details = {
        name: F.when(F.col("failure") == 1, F.col(name)) for name in CAUSE_COLUMNS
    }
    requests = parse_access_lines(ACCESS_LINES.read(spark, data_dir)).withColumns(
        failure_details
    )
    counts = materialize(
        aggregate_tumbling_windows(
            requests,
            ["package", *failure_details],
            "arrival_ts",
            DOWNLOAD_WINDOW_MS,
            *outcome_sums(),
        )
    )
    windows = incident_windows(
        counts.groupBy("package", "window_start").agg(*outcome_sums())
    )

    incident_keys = ["package", "start_ts"]
    cause_counts = (
        counts.filter(F.col("failure") > 0)
        .join(
            windows.select(*incident_keys, "window_start"), ["package", "window_start"]
        )
        .groupingSets(
            [[*incident_keys, name] for name in CAUSE_COLUMNS],
            *incident_keys,
            *CAUSE_COLUMNS,
        )
        .agg(F.sum("failure").alias("lines"))
    )
    top_status = _most_frequent("status_code")
    top_host = _most_frequent("edge_host")
    return cause_counts.groupBy(*incident_keys).agg(
        F.sum(F.when(F.col("status_code").isNotNull(), F.col("lines"))).alias(
            "failed_lines"
        ),
        top_status["value"].alias("top_status"),
        (-top_status["rank"]).alias("top_status_lines"),
        top_host["value"].alias("top_host"),
        coalesce_zero(-top_host["rank"]).alias("top_host_lines"),
        F.count("edge_host").alias("hosts_hit"),
        F.count("client").alias("clients_hit"),
    )


def _most_frequent(col_name: str) -> Column:
    """Return a struct with the most frequent non-null ``value`` and its negated line count as ``rank``.

    Ties resolve to the smallest value.
    """
    candidate = F.struct(
        (-F.col("lines")).alias("rank"), F.col(col_name).alias("value")
    )
    return F.min(F.when(F.col(col_name).isNotNull(), candidate))
