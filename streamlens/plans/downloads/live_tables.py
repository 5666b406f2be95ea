"""Current-state download tables, updated incrementally from the stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.functions.measures import is_failing, outcome_sums, sums
from streamlens.operators.access_log import readable_requests
from streamlens.operators.frequent import SUMMARY_SCHEMA, add_to_summary, frequent_keys
from streamlens.operators.windows import DOWNLOAD_WINDOW_MS, aggregate_tumbling_windows
from streamlens.plans.downloads.totals import read_download_stream
from streamlens.sources.sinks import write_table
from streamlens.sources.tables import ACCESS_LINES
from streamlens.sources.topics import Topic
from streamlens.streaming.batches import CarryoverTable
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, replay
from streamlens.streaming.upserts import UpsertedTable

STATUS_SCHEMA = (
    "package string, last_window_start timestamp, last_success bigint, last_failure bigint, failing_streak bigint,"
    " alarm_count bigint, last_success_ts timestamp, failing_windows bigint"
)
HEAVY_SCHEMA = "package string, approx_failure bigint, total_failure bigint"


def package_status_job(
    spark: SparkSession, source: str | Topic, output: str, checkpoint: str
) -> StreamJob:
    """Maintain the ``status`` table with each package's latest window, failing streak, alarm count and last success.

    Each micro-batch upserts only the packages whose windows it closed.
    """
    job = StreamJob(spark, output, checkpoint)
    status_table = UpsertedTable(job, "status", STATUS_SCHEMA, ["package"])
    downloads = read_download_stream(job, source)
    last_success_ts = F.max(F.when(F.col("success") == 1, F.col("row_time"))).alias(
        "last_success_ts"
    )
    windows = aggregate_tumbling_windows(
        downloads,
        ["package"],
        "row_time",
        DOWNLOAD_WINDOW_MS,
        *outcome_sums(),
        last_success_ts,
    )
    job.for_each_batch(
        "status",
        windows.drop("window_end"),
        partial(status_table.apply, merge=_merge_status),
    )
    return job


def stream_package_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and return the resulting package status table."""
    job = replay(
        spark,
        package_status_job,
        ReplaySpec(ACCESS_LINES, data_dir, deliveries=3),
        output,
    )
    return job.read("status").drop("failing_windows")


def _merge_status(stored: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge newly closed windows into the stored package status.

    Each stored row is treated as an extra window that carries the accumulated streak and failing window count.
    """
    window_cols = ["window_start", "success", "failure"]
    existing = stored.drop("alarm_count").withColumnsRenamed(
        {f"last_{name}": name for name in window_cols}
    )
    updates = windows.withColumns(
        dict.fromkeys(["failing_streak", "failing_windows"], is_failing().cast("long"))
    )
    start = F.col("window_start")
    last_healthy_start = F.max(F.when(~is_failing(), start)).over(
        Window.partitionBy("package")
    )
    return (
        existing.unionByName(updates)
        .withColumn(
            "failing_streak",
            F.when(start <= last_healthy_start, 0).otherwise(F.col("failing_streak")),
        )
        .groupBy("package")
        .agg(
            *(F.max_by(name, start).alias(f"last_{name}") for name in window_cols),
            *sums("failing_streak", "failing_windows"),
            F.max("last_success_ts").alias("last_success_ts"),
        )
        .withColumn("alarm_count", F.greatest(F.col("failing_windows") - 1, F.lit(0)))
    )


def heavy_packages_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    share: float = 0.005,
    counters: int = 2_000,
) -> StreamJob:
    """Maintain ``heavy_packages``, the heavy hitters that account for roughly ``share`` or more of all failures.

    State between micro-batches is bounded to ``counters`` packages, regardless of key cardinality.
    """
    job = StreamJob(spark, output, checkpoint)
    summary_table = CarryoverTable(job, "summary", StructType.fromDDL(SUMMARY_SCHEMA))
    report_schema = StructType.fromDDL(HEAVY_SCHEMA)

    def process_batch(failures: DataFrame, batch_id: int) -> None:
        summary_table.hand_on(
            batch_id,
            add_to_summary(
                summary_table.received_by(batch_id), failures, "package", counters
            ),
        )
        heavy_hitters = frequent_keys(
            summary_table.received_by(batch_id + 1), share, counters
        )
        write_table(
            heavy_hitters.toDF(*report_schema.names),
            job.path("heavy_packages"),
            replace=True,
        )

    failures = (
        readable_requests(ACCESS_LINES.stream(spark, source))
        .filter(F.col("failure") == 1)
        .select("package")
    )
    job.declare_table("heavy_packages", report_schema)
    job.add("heavy_packages", failures.writeStream.foreachBatch(process_batch))
    return job


def approx_heavy_packages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs as a stream and estimate the packages with the most failures, using bounded state."""
    replay_spec = ReplaySpec(ACCESS_LINES, data_dir, deliveries=3)
    return replay(spark, heavy_packages_job, replay_spec, output, end_input=False).read(
        "heavy_packages"
    )
