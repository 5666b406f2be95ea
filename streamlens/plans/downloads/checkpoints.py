"""Inspect a stopped download monitor's state to see what would be lost by deleting its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.functions.measures import outcome_sums
from streamlens.functions.times import from_stream_time
from streamlens.plans.downloads.monitor import download_monitor_job
from streamlens.sources.sinks import create_empty_df
from streamlens.sources.tables import ACCESS_LINES
from streamlens.streaming.keyed import read_pending_openings
from streamlens.streaming.replay import ReplaySpec, replay, resolve_unused_output
from streamlens.streaming.saved_state import read_saved_state

WINDOW_SCHEMA = "package string, window_start timestamp, success bigint, failure bigint"


def held_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """List the windows in a stopped download monitor's checkpointed state, without reprocessing any input.

    ``kind`` is 'open' for a window that has not been emitted yet, and 'waiting' for a package's latest failing
    window, which would pair with the next one to raise an alarm. The job can still resume afterwards.
    """
    schema = StructType.fromDDL(WINDOW_SCHEMA)
    open_windows = _read_open_windows(spark, checkpoint, schema).withColumn(
        "kind", F.lit("open")
    )
    pending_windows = read_pending_openings(
        spark, checkpoint, "alarm_pairs", schema
    ).withColumn("kind", F.lit("waiting"))
    return open_windows.unionByName(pending_windows).select(
        "package", "window_start", "kind", "success", "failure"
    )


def monitor_checkpoint_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored logs through the download monitor, stop it without flushing, and list the windows in state."""
    output = resolve_unused_output(spark, output)
    replay_spec = ReplaySpec(ACCESS_LINES, data_dir, deliveries=2)
    job = replay(
        spark,
        download_monitor_job,
        replay_spec,
        output,
        end_input=False,
        checkpoint=f"{output}/checkpoint",
    )
    return held_windows(spark, job.checkpoint)


def _read_open_windows(
    spark: SparkSession, checkpoint: str, schema: StructType
) -> DataFrame:
    """Read the totals of open windows from the state store.

    The state contains individual lines if the monitor deduplicates records, and per-chunk sums otherwise.
    """
    state = read_saved_state(spark, checkpoint, "windows")
    if state is None:
        return create_empty_df(spark, schema)
    if "seq" in state.schema["key"].dataType.names:
        partial_counts = state.select("key.*")
    else:
        chunk_buffer = F.col("value").cast(
            "struct<success: bigint, failure: bigint, times: binary>"
        )
        partial_counts = state.withColumn("value", chunk_buffer).select(
            "key.*", "value.*"
        )
    return partial_counts.groupBy(
        "package", from_stream_time("window.start").alias("window_start")
    ).agg(*outcome_sums())
