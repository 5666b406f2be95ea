"""Detect inactive senders in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from streamlens.functions.times import MINUTE_MS, STREAM_OFFSET_MS
from streamlens.operators.windows import aggregate_tumbling_windows
from streamlens.streaming.keyed import with_timer_watermark


def signs_of_life(df: DataFrame, key: str, time_col: str, timeout_ms: int) -> DataFrame:
    """Aggregate a watermarked stream to each sender's first and last timestamp per window of at most ``timeout_ms``."""
    bounds = F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    return aggregate_tumbling_windows(
        df, [key], time_col, min(timeout_ms, MINUTE_MS), *bounds
    ).select(key, "first_ts", "last_ts")


def detect_inactivity(activity_df: DataFrame, key: str, timeout_ms: int) -> DataFrame:
    """Emit ``(key, last_seen_ts, resumed_ts)`` alerts for gaps longer than ``timeout_ms`` in a ``signs_of_life`` stream.

    An alert with a null ``resumed_ts`` is emitted once other senders advance the watermark past the timeout.
    It is emitted again with ``resumed_ts`` set when the sender resumes. Rows with a null key only advance the watermark.
    """

    def get_deadline_ms(last_us: int) -> int:
        return last_us // 1000 + timeout_ms + 1 + STREAM_OFFSET_MS

    def build_alerts(sender: tuple, gaps: list[tuple]) -> pd.DataFrame:
        rows = [(*sender, *gap) for gap in gaps]
        return pd.DataFrame(rows, columns=[key, "last_us", "resumed_us"], dtype=object)

    class InactivityProcessor(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle, self.last_seen = handle, handle.getValueState(
                "last_seen", "last_us bigint"
            )

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            (last_us,), gaps = self.last_seen.get() or (None,), []
            if last_us is not None:
                self.handle.deleteTimer(get_deadline_ms(last_us))
            intervals = (
                interval
                for pdf in rows
                for interval in zip(pdf["first_us"].tolist(), pdf["last_us"].tolist())
            )
            for start_us, end_us in sorted(intervals):
                if last_us is not None and start_us - last_us > timeout_ms * 1000:
                    gaps.append((last_us, start_us))
                last_us = end_us
            self.last_seen.update((last_us,))
            self.handle.registerTimer(get_deadline_ms(last_us))
            yield build_alerts(key, gaps)

        def handleExpiredTimer(
            self, key, timerValues, expiredTimerInfo
        ) -> Iterator[pd.DataFrame]:
            yield build_alerts(key, [(self.last_seen.get()[0], None)])

    bounds_us = F.unix_micros("first_ts").alias("first_us"), F.unix_micros(
        "last_ts"
    ).alias("last_us")
    by_sender = (
        with_timer_watermark(activity_df, F.col("last_ts"))
        .select(key, *bounds_us)
        .groupBy(key)
    )
    schema = f"{key} {dict(activity_df.dtypes)[key]}, last_us bigint, resumed_us bigint"
    alerts_df = by_sender.transformWithStateInPandas(
        InactivityProcessor(), schema, "append", "EventTime"
    )
    return alerts_df.dropna(subset=[key]).select(
        key,
        F.timestamp_micros("last_us").alias("last_seen_ts"),
        F.timestamp_micros("resumed_us").alias("resumed_ts"),
    )
