"""Batch edit volume queries over stored edits. Rows with the same ``seq`` are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import byte_change, edit_count, net_bytes
from streamlens.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    approx_quantiles,
)
from streamlens.functions.times import HOUR_MS, period_start, add_ms, utc_date
from streamlens.operators.edit_feed import parse_edit_feed
from streamlens.operators.ranking import top_n_per_group
from streamlens.operators.windows import (
    EDIT_WINDOW_MS,
    edit_totals,
    aggregate_tumbling_windows,
)
from streamlens.session import run_concurrently
from streamlens.sources.sinks import replace_partitions, write_table
from streamlens.sources.tables import EDIT_EVENTS, TOPIC_RECORDS
from streamlens.sources.topics import records_to_lines
from streamlens.storage import new_scratch_path

TOP_EDITORS = 5
TRAILING_HOURS = 24


def edit_volume_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each user's three-second volume by event time, unaffected by late arrivals and duplicates.

    Writes ``totals`` and, for edits with a null ``edit_ts``, ``quarantine``. Both are partitioned by
    date, and a rerun overwrites the partitions it covers.
    """
    output = output or new_scratch_path(spark, "edit-backfill")
    edits = EDIT_EVENTS.read(spark, data_dir)
    quarantined_edits = (
        edits.filter(F.col("edit_ts").isNull())
        .distinct()
        .withColumn("arrival_date", utc_date("arrival_ts"))
    )
    totals = aggregate_tumbling_windows(
        edits.select("seq", "edit_ts", "user_name", "byte_diff").distinct(),
        ["user_name"],
        "edit_ts",
        EDIT_WINDOW_MS,
        edit_count(),
        F.sum(F.greatest(byte_change(), F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-byte_change(), F.lit(0))).alias("bytes_removed"),
        net_bytes(),
    )
    totals_with_date = totals.drop("window_end").withColumn(
        "edit_date", utc_date("window_start")
    )
    stored_totals, _ = run_concurrently(
        spark,
        lambda: replace_partitions(totals_with_date, f"{output}/totals", ["edit_date"]),
        lambda: replace_partitions(
            quarantined_edits, f"{output}/quarantine", ["arrival_date"]
        ),
    )
    return stored_totals.drop("edit_date")


def edit_net_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit monitor's totals as a batch query, by arrival time and without deduplication."""
    return edit_totals(EDIT_EVENTS.read(spark, data_dir))


def edit_topic_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    topic: str = "edits",
) -> DataFrame:
    """Deduplicate a stored topic's JSON edit records and aggregate them per user and three-second ``record_ts`` window.

    Every record is written under ``records``. Valid records go to ``kind=counted``. The rest go to
    ``kind=quarantine`` with their raw line and a ``reason`` of 'malformed', 'invalid' or 'no_time'.
    """
    records = TOPIC_RECORDS.read(spark, data_dir).filter(F.col("topic") == topic)
    status = F.col("parse_status")
    record_ts = F.col("record_ts")
    reason = F.when(status != "ok", status).when(record_ts.isNull(), "no_time")
    classified_records = parse_edit_feed(records_to_lines(records)).select(
        "partition_id",
        "record_offset",
        record_ts,
        "user_name",
        "byte_diff",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("raw_line")).alias("raw_line"),
        F.when(reason.isNull(), "counted").otherwise("quarantine").alias("kind"),
    )
    stored_records = write_table(
        classified_records.distinct(),
        f"{output or new_scratch_path(spark, 'edit-topic')}/records",
        ["kind"],
    )
    return edit_totals(stored_records.filter(F.col("kind") == "counted"), "record_ts")


def top_editors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five users by net bytes added and the top five by net bytes removed, per channel and hour."""
    hourly_totals = (
        EDIT_EVENTS.read(spark, data_dir)
        .select("seq", "arrival_ts", "channel", "user_name", "byte_diff")
        .filter(F.col("user_name").isNotNull())
        .distinct()
        .groupBy(
            "channel",
            period_start("arrival_ts", HOUR_MS).alias("hour_start"),
            "user_name",
        )
        .agg(edit_count(), net_bytes())
        .filter(F.col("net_bytes") != 0)
        .withColumn(
            "direction", F.when(F.col("net_bytes") > 0, "added").otherwise("removed")
        )
    )
    group_keys = ["channel", "hour_start", "direction"]
    ranked = top_n_per_group(
        hourly_totals, group_keys, [F.abs("net_bytes").desc(), "user_name"], TOP_EDITORS
    )
    return ranked.select(*group_keys, "place", "user_name", "edits", "net_bytes")


def approx_active_editors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each channel's distinct editors per hour and over the trailing day.

    Writes one sketch per channel and hour to ``editor_sketches`` and computes the estimates from those alone.
    """
    sketches = (
        EDIT_EVENTS.read(spark, data_dir)
        .filter(F.col("user_name").isNotNull())
        .groupBy("channel", period_start("arrival_ts", HOUR_MS).alias("hour_start"))
        .agg(distinct_sketch(F.col("user_name")).alias("editors"))
    )
    return active_editors(
        write_table(
            sketches,
            f"{output or new_scratch_path(spark, 'active-editors')}/editor_sketches",
        )
    )


def active_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors from stored hourly sketches. Each contributes to its own hour and the next 23."""
    is_current_hour = F.col("hours_later") == 0
    return (
        sketches.withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_HOURS - 1)))
        )
        .groupBy(
            "channel",
            add_ms("hour_start", F.col("hours_later") * HOUR_MS).alias("hour_start"),
        )
        .agg(
            estimate_distinct_count(F.when(is_current_hour, F.col("editors"))).alias(
                "approx_hour_editors"
            ),
            estimate_distinct_count(F.col("editors")).alias("approx_day_editors"),
        )
        .filter(F.col("approx_hour_editors") > 0)
    )


def approx_edit_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the monitor's three-second totals, for setting alarm thresholds."""
    return (
        edit_net_bytes(spark, data_dir)
        .groupBy(utc_date("window_start").alias("report_date"))
        .agg(
            F.count("*").alias("window_count"),
            F.min("net_bytes").alias("min_bytes"),
            F.max("net_bytes").alias("max_bytes"),
            *approx_quantiles(
                F.col("net_bytes"),
                {"p01_bytes": 0.01, "p50_bytes": 0.5, "p99_bytes": 0.99},
            ),
        )
    )
