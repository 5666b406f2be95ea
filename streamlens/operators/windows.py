"""Keyed tumbling window aggregations for batch and streaming DataFrames.

Windows are epoch-aligned, with an inclusive start and an exclusive end. Streaming input must be watermarked
with ``StreamJob.watermark``. Each window is emitted once, after the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.measures import (
    edit_count,
    is_failing,
    net_bytes,
    outcome_sums,
)
from streamlens.functions.midpoint import (
    chunk_number,
    summarize_chunk,
    first_and_midpoint,
    pack_time,
)
from streamlens.functions.times import (
    SECOND_MS,
    STREAM_TIME,
    period_start,
    add_ms,
    from_stream_time,
    stream_window,
)

# Window lengths for downloads and for edits.
DOWNLOAD_WINDOW_MS = 10 * SECOND_MS
EDIT_WINDOW_MS = 3 * SECOND_MS


def aggregate_tumbling_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    length_ms: int,
    *aggregates: Column,
) -> DataFrame:
    """Return the keys, ``window_start``, ``window_end`` and aggregates for each key and non-empty window."""
    return _with_bounds(
        df.groupBy(*keys, _window(df, time_col, length_ms)).agg(*aggregates),
        keys,
        length_ms,
    )


def download_sums(
    downloads: DataFrame,
    time_col: str = "arrival_ts",
    length_ms: int = DOWNLOAD_WINDOW_MS,
) -> DataFrame:
    """Sum ``success`` and ``failure`` per package and window."""
    return aggregate_tumbling_windows(
        downloads, ["package"], time_col, length_ms, *outcome_sums()
    )


def download_totals(
    downloads: DataFrame,
    time_col: str = "arrival_ts",
    length_ms: int = DOWNLOAD_WINDOW_MS,
) -> DataFrame:
    """Return ``download_sums`` plus ``failing`` and the two timestamps that label a window in the published feeds.

    With a window's timestamps in ``seq`` order, ``first_ms`` is the first one. ``midpoint_ms`` starts at that
    value and is averaged with each subsequent timestamp. This fold is order-dependent, so it runs as a
    two-stage aggregation in which no group collects more than one chunk of a hot package's lines.
    """
    chunks = downloads.groupBy(
        "package",
        _window(downloads, time_col, length_ms),
        chunk_number(F.col("seq")).alias("chunk"),
    ).agg(
        *outcome_sums(),
        F.collect_list(
            pack_time(F.col("seq"), F.unix_millis(time_col), length_ms)
        ).alias("times"),
    )
    windows = (
        chunks.withColumn(
            "summary", summarize_chunk(F.col("chunk"), F.col("times"), length_ms)
        )
        .groupBy("package", "window")
        .agg(*outcome_sums(), F.collect_list("summary").alias("summaries"))
    )
    first_ms, midpoint_ms = first_and_midpoint(
        F.col("summaries"), F.unix_millis("window_start"), length_ms
    )
    return (
        _with_bounds(windows, ["package"], length_ms)
        .withColumns(
            {"failing": is_failing(), "first_ms": first_ms, "midpoint_ms": midpoint_ms}
        )
        .drop("summaries")
    )


def edit_totals(
    edits: DataFrame, time_col: str = "arrival_ts", length_ms: int = EDIT_WINDOW_MS
) -> DataFrame:
    """Compute ``edits`` and signed ``net_bytes`` per user and window, including zero and negative totals."""
    return aggregate_tumbling_windows(
        edits, ["user_name"], time_col, length_ms, edit_count(), net_bytes()
    )


def deduplicate_within_windows(
    df: DataFrame, time_col: str, length_ms: int
) -> DataFrame:
    """Drop exact duplicates from a watermarked stream, keeping each row in state only until its window closes.

    The output includes the ``window`` column, which the aggregations above group by. Unlike ``dropDuplicates``,
    this accepts a row for as long as its window is open, and combines duplicates before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (time_col, STREAM_TIME)]
    return (
        df.groupBy(
            _window(df, time_col, length_ms),
            F.unix_micros(time_col).alias("_time_us"),
            *other_cols,
        )
        .count()
        .select("window", F.timestamp_micros("_time_us").alias(time_col), *other_cols)
    )


def _window(df: DataFrame, time_col: str, length_ms: int) -> Column:
    if "window" in df.columns:
        return F.col("window")
    # Streams need Spark's built-in window for the watermark to close it; in batch, grouping by a timestamp is faster.
    if df.isStreaming:
        return stream_window(length_ms)
    return period_start(time_col, length_ms).alias("window")


def _with_bounds(windows: DataFrame, keys: Sequence[str], length_ms: int) -> DataFrame:
    start = from_stream_time("window.start") if windows.isStreaming else F.col("window")
    value_cols = [name for name in windows.columns if name not in (*keys, "window")]
    bounded = windows.select(
        *keys,
        start.alias("window_start"),
        add_ms(start, length_ms).alias("window_end"),
        *value_cols,
    )
    return (
        bounded
        if windows.isStreaming
        else bounded.filter(F.col("window_start").isNotNull())
    )
