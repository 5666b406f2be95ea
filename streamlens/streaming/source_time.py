"""Streaming window aggregation on sender-supplied event times, which can have arbitrary values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from streamlens.operators.windows import (
    deduplicate_within_windows,
    aggregate_tumbling_windows,
)
from streamlens.streaming.job import StreamJob


def aggregate_event_time_windows(
    job: StreamJob,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Sequence[Column],
    *,
    length_ms: int,
    delay_ms: int,
    distinct: bool = False,
) -> DataFrame:
    """Return the keys, ``window_start`` and ``aggregates`` of each closed window, dropping rows with a null timestamp.

    With ``distinct``, exact duplicates count once, and deduplication state is kept only until the window closes.
    """
    watermarked_df = job.watermark(df, time_col, delay_ms)
    if distinct:
        watermarked_df = deduplicate_within_windows(watermarked_df, time_col, length_ms)
    return aggregate_tumbling_windows(
        watermarked_df, keys, time_col, length_ms, *aggregates
    ).drop("window_end")
