"""Alarms computed from per-package download totals.

The input has one row per package and window. A package has at most 8,640 ten-second windows a day
regardless of its download volume, so these operators can safely partition by package.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.measures import (
    failure_rate,
    is_failing,
    outcome_sums,
    truncated_rate,
)
from streamlens.functions.times import MINUTE_MS, ms_between
from streamlens.operators.recurrence import pair_matching_windows


def failure_alarms(
    totals: DataFrame,
    strict: bool = False,
    within_ms: int | None = None,
    keys: Sequence[str] = ("package",),
    shards: int | None = None,
) -> DataFrame:
    """Return one alarm for each pair of successive failing windows per key, in batch or streaming mode.

    Each alarm has both window starts, the combined counts and their ``failure_rate``. If ``totals`` has
    ``midpoint_ms``, the first window's value is returned as ``time_ms``. See ``pair_matching_windows``
    for the parameters.
    """
    midpoint_cols = ["midpoint_ms"] if "midpoint_ms" in totals.columns else []
    windows = totals.select(*keys, "window_start", "success", "failure", *midpoint_cols)
    return (
        pair_matching_windows(windows, is_failing(), keys, strict, within_ms, shards)
        .select(
            *keys,
            F.col("first.window_start").alias("first_start"),
            F.col("second.window_start").alias("second_start"),
            *(F.col("first")[name].alias("time_ms") for name in midpoint_cols),
            *(
                (F.col("first")[name] + F.col("second")[name]).alias(name)
                for name in ("success", "failure")
            ),
        )
        .withColumns(
            {
                "failure_rate": failure_rate(),
                "failure_rate_trunc": truncated_rate(failure_rate()),
            }
        )
    )


def incident_windows(
    totals: DataFrame, max_gap_ms: int = MINUTE_MS, min_windows: int = 2
) -> DataFrame:
    """Return the windows that belong to an incident, with the incident's ``start_ts`` and ``recovered_ts``.

    An incident is a run of consecutive failing windows for a package, with starts at most
    ``max_gap_ms`` apart. The recovery time is the start of the package's next non-failing window.
    """
    asc_window = Window.partitionBy("package").orderBy("window_start")
    desc_window = Window.partitionBy("package").orderBy(F.desc("window_start"))
    start = F.col("window_start")
    previous_failing_start = F.lag(F.when(is_failing(), start)).over(asc_window)
    continues_run = F.coalesce(
        ms_between(previous_failing_start, start) <= max_gap_ms, F.lit(False)
    )
    return (
        totals.withColumn("_opening", F.when(~continues_run, start))
        .withColumn("start_ts", F.max("_opening").over(asc_window))
        .withColumn(
            "recovered_ts", F.min(F.when(~is_failing(), start)).over(desc_window)
        )
        .filter(is_failing())
        .withColumn(
            "_length", F.count("*").over(Window.partitionBy("package", "start_ts"))
        )
        .filter(F.col("_length") >= min_windows)
        .drop("_opening", "_length")
    )


def incidents(
    totals: DataFrame, max_gap_ms: int = MINUTE_MS, min_windows: int = 2
) -> DataFrame:
    """Aggregate ``incident_windows`` to one row per incident, with its time range, counts and recovery time."""
    return (
        incident_windows(totals, max_gap_ms, min_windows)
        .groupBy("package", "start_ts")
        .agg(
            F.max("window_end").alias("end_ts"),
            F.count("*").alias("window_count"),
            *outcome_sums(),
            F.max("recovered_ts").alias("recovered_ts"),
        )
    )


def drift_alarms(
    totals: DataFrame, failure_weight: int = 3, threshold: int = 30
) -> DataFrame:
    """Emit an alarm when a package's cumulative score (Page's CUSUM test) reaches ``threshold``.

    Each window adds ``failure_weight * failure - success``. The score is floored at 0 and resets to 0
    after an alarm. The reset cannot be expressed as a window aggregate, so the sorted windows are
    scanned sequentially, one Arrow batch at a time. Only windows that increase the score can trigger
    an alarm, so the rest are filtered out and their decreases are passed to the scan as a running sum.
    """

    def detect_drift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = alarm_count = applied_decrease = 0
        for batch in batches:
            alarm_indices, scores, alarm_numbers = [], [], []
            steps = zip(
                *(
                    batch[name].to_numpy().tolist()
                    for name in ("rise", "risen", "fallen")
                )
            )
            for row_index, (increase, total_increase, total_decrease) in enumerate(
                steps
            ):
                if increase == total_increase:
                    score = alarm_count = applied_decrease = 0
                score = max(score - (total_decrease - applied_decrease), 0) + increase
                applied_decrease = total_decrease
                if score >= threshold:
                    alarm_count += 1
                    alarm_indices.append(row_index)
                    scores.append(score)
                    alarm_numbers.append(alarm_count)
                    score = 0
            alarms = batch.select(["package", "window_start"]).take(
                pa.array(alarm_indices, pa.int64())
            )
            yield alarms.append_column(
                "drift_score", pa.array(scores, pa.int64())
            ).append_column("alarm_number", pa.array(alarm_numbers, pa.int64()))

    delta = F.col("failure") * failure_weight - F.col("success")
    window_spec = Window.partitionBy("package").orderBy("window_start")
    increase = F.greatest(delta, F.lit(0))
    decrease = F.greatest(-delta, F.lit(0))
    running_sums = F.sum(increase).over(window_spec).alias("risen"), F.sum(
        decrease
    ).over(window_spec).alias("fallen")
    increases = totals.select(
        "package", "window_start", increase.alias("rise"), *running_sums
    ).filter(F.col("rise") > 0)
    sorted_df = increases.sortWithinPartitions("package", "window_start")
    return sorted_df.mapInArrow(
        detect_drift,
        "package string, window_start timestamp, drift_score bigint, alarm_number bigint",
    )
