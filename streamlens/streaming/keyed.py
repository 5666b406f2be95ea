"""Two-step pattern matching across micro-batches, with one state entry per key for the pending first step."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from streamlens.functions.times import STREAM_OFFSET_MS, STREAM_TIME, stream_time
from streamlens.sources.sinks import create_empty_df
from streamlens.streaming.saved_state import read_saved_state

STEP_SCHEMA = "place bigint, key string, closing string, opening string"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timeZone": "UTC",
}


def step_columns(
    key: Column, position: Column, closing: Column, opening: Column
) -> list[Column]:
    """Build the input columns for ``pair_consecutive_steps``. Structs are JSON-encoded so the state fits any schema."""
    structs = {"key": key, "closing": closing, "opening": opening}
    return [
        position.cast("bigint").alias("place"),
        *(
            F.to_json(structs[name], _LOSSLESS_JSON_OPTIONS).alias(name)
            for name in structs
        ),
    ]


def pair_consecutive_steps(
    steps_df: DataFrame,
    schema: StructType,
    num_shards: int | None,
    within_ms: int | None = None,
) -> DataFrame:
    """Pair each step's ``opening`` with the ``closing`` of the next step for its key, as ``first`` and ``second``.

    Either or both may be null. Steps are ordered by ``place``, which must not decrease across micro-batches,
    and redelivered steps have no effect. With ``within_ms``, ``place`` is in epoch milliseconds, and a
    pending opening expires once the watermark is that far past it.

    Steps within a batch are paired with a shift, so only the first and last step of each key access state, and
    keys absent from the batch cost nothing. Each state group requires a call into Python, so hash
    high-cardinality keys into ``num_shards`` groups. That number must not change across restarts.
    """

    class StepPairProcessor(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.waiting = handle.getMapState(
                "waiting", "key string", "place bigint, opening string"
            )
            # Index keys by timer so that expiry does not need a full state scan.
            self.due = handle.getMapState("due", "timer_ms bigint", "places string")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            batch_pdf = (
                pd.concat(rows)
                .drop_duplicates(["key", "place"])
                .sort_values(["key", "place"])
            )
            keys, positions, openings = (
                batch_pdf[name].to_numpy() for name in ("key", "place", "opening")
            )
            first_indices, last_indices = (
                (~batch_pdf["key"].duplicated(keep)).to_numpy().nonzero()[0]
                for keep in ("first", "last")
            )
            prev_openings = batch_pdf["opening"].shift().to_numpy(object, copy=True)
            pending_positions = {}
            for first_idx, last_idx in zip(first_indices, last_indices):
                stored = self.waiting.getValue((keys[first_idx],))
                prev_openings[first_idx] = (
                    stored[1] if stored and stored[0] < positions[first_idx] else None
                )
                if openings[last_idx]:
                    pending_positions[keys[last_idx]] = int(positions[last_idx])
                    self.waiting.updateValue(
                        (keys[last_idx],),
                        (int(positions[last_idx]), openings[last_idx]),
                    )
                elif stored:
                    self.waiting.removeKey((keys[last_idx],))
            self.schedule(pending_positions)
            yield pd.DataFrame(
                {"first": prev_openings, "second": batch_pdf["closing"].to_numpy()}
            ).dropna()

        def handleExpiredTimer(
            self, key, timerValues, expiredTimerInfo
        ) -> Iterator[pd.DataFrame]:
            timer_key = (expiredTimerInfo.getExpiryTimeInMs(),)
            positions = json.loads(self.due.getValue(timer_key)[0])
            self.due.removeKey(timer_key)
            expiry_cutoff_ms = (
                timerValues.getCurrentWatermarkInMs() - STREAM_OFFSET_MS - within_ms
            )
            for step_key in [
                step_key
                for step_key, position in positions.items()
                if position <= expiry_cutoff_ms
            ]:
                stored = self.waiting.getValue((step_key,))
                if positions.pop(step_key) == (stored and stored[0]):
                    self.waiting.removeKey((step_key,))
            self.schedule(positions)
            yield from ()

        def schedule(self, positions: dict[str, int]) -> None:
            if positions and within_ms is not None:
                timer_ms = min(positions.values()) + within_ms + STREAM_OFFSET_MS
                scheduled = self.due.getValue((timer_ms,))
                self.due.updateValue(
                    (timer_ms,),
                    (
                        json.dumps(
                            (json.loads(scheduled[0]) if scheduled else {}) | positions
                        ),
                    ),
                )
                if not scheduled:
                    self.handle.registerTimer(timer_ms)

    sharded_df = steps_df.withColumn(
        "shard",
        (
            F.pmod(F.xxhash64("key"), F.lit(num_shards))
            if num_shards
            else F.xxhash64("key")
        ),
    )
    if within_ms is not None:
        sharded_df = with_timer_watermark(sharded_df, F.timestamp_millis("place"))
    output_schema = "first string, second string"
    time_mode = "None" if within_ms is None else "EventTime"
    pairs_df = sharded_df.groupBy("shard").transformWithStateInPandas(
        StepPairProcessor(), output_schema, "append", time_mode
    )
    return pairs_df.select(
        *(
            F.from_json(side, schema, _LOSSLESS_JSON_OPTIONS).alias(side)
            for side in pairs_df.columns
        )
    )


def read_pending_openings(
    spark: SparkSession, checkpoint: str, name: str, schema: StructType
) -> DataFrame:
    """Read pending openings from a stopped job's checkpoint. Output ``name`` must use ``pair_consecutive_steps``."""
    state_df = read_saved_state(spark, checkpoint, name, stateVarName="waiting")
    if state_df is None:
        return create_empty_df(spark, schema)
    return state_df.select(
        F.from_json("user_map_value.opening", schema, _LOSSLESS_JSON_OPTIONS).alias(
            "opening"
        )
    ).select("opening.*")


def with_timer_watermark(df: DataFrame, event_time: Column) -> DataFrame:
    """Add a watermark on a non-decreasing ``event_time`` to drive timers, which are offset by ``STREAM_OFFSET_MS``."""
    # Drop the watermark column because its shifted timestamps are out of range for pandas.
    return (
        df.withColumn(STREAM_TIME, stream_time(event_time))
        .withWatermark(STREAM_TIME, "0 seconds")
        .drop(STREAM_TIME)
    )


def extract_pair_keys(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key fields from the ``first`` and ``second`` structs to leading top-level columns."""
    event_cols = (
        F.col(side).dropFields(*keys).alias(side) for side in ("first", "second")
    )
    return pairs_df.select(
        *(F.col("first")[key].alias(key) for key in keys), *event_cols
    )
