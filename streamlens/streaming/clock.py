"""Windows based on processing time rather than event time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.functions.times import floor_to


def with_processing_time(df: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Set ``time_col`` to the processing time. A retried micro-batch keeps its original timestamp."""
    return df.withColumn(time_col, F.current_timestamp())


def sum_processing_time_windows(
    df: DataFrame, key: str, window_ms: int, delay_ms: int, num_shards: int
) -> DataFrame:
    """Sum all other columns per string ``key`` and processing-time window. They must be non-null ``bigint``.

    Watermarks advance only when data arrives, so these windows close on state timeouts instead. Each is
    emitted once, with its ``emitted_ts``, ``delay_ms`` after it ends, even if the input is idle.

    Rows are pre-aggregated before the shuffle to avoid skew from hot keys. Each window's keys are hashed
    into ``num_shards`` state groups with one timeout each; do not change that number across restarts.
    """
    value_columns = [name for name in df.columns if name != key]
    arrow_schema = pa.schema(
        {key: pa.string(), **dict.fromkeys(value_columns, pa.int64())}
    )

    def sum_by_key(table: pa.Table) -> pa.Table:
        # Aggregate in Arrow because pandas groups together strings that differ only after a NUL character.
        sums = table.group_by([key], use_threads=False).aggregate(
            [(name, "sum") for name in value_columns]
        )
        return sums.rename_columns(
            {f"{name}_sum": name for name in value_columns}
        ).select(arrow_schema.names)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_by_key(pa.table(batch)).to_batches()

    def update_window_state(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        start_ms = int(group_key[0])
        now_ms = state.getCurrentProcessingTimeMs()
        sums = (
            pa.table(list(state.get), schema=arrow_schema)
            if state.exists
            else arrow_schema.empty_table()
        )
        if state.hasTimedOut:
            state.remove()
            yield sums.to_pandas().assign(start_ms=start_ms, emitted_ms=now_ms)
            return
        for pdf in pdfs:
            sums = sum_by_key(
                pa.concat_tables([sums, pa.table(pdf, schema=arrow_schema)])
            )
        state.update(tuple(sums.to_pydict().values()))
        state.setTimeoutDuration(max(start_ms + window_ms + delay_ms - now_ms, 1))

    fields = {key: "string", **dict.fromkeys(value_columns, "bigint")}
    sums_schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    start_ms = F.col("start_ms")
    return (
        df.mapInArrow(pre_aggregate, sums_schema)
        .withColumn(
            "start_ms", floor_to(F.unix_millis(F.current_timestamp()), window_ms)
        )
        .withColumn("shard", F.pmod(F.xxhash64(key), F.lit(num_shards)))
        .groupBy("start_ms", "shard")
        .applyInPandasWithState(
            update_window_state,
            f"{sums_schema}, start_ms bigint, emitted_ms bigint",
            ", ".join(
                f"{name} array<{data_type}>" for name, data_type in fields.items()
            ),
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        .select(
            key,
            F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + window_ms).alias("window_end"),
            *value_columns,
            F.timestamp_millis("emitted_ms").alias("emitted_ts"),
        )
    )


def await_idle(query: StreamingQuery) -> None:
    """Wait until a query with processing-time timeouts has read all available input and emitted every window.

    ``processAllAvailable`` would block forever, because such a query never stops triggering micro-batches.
    """
    wait_start = datetime.now().astimezone()
    while not query.awaitTermination(0.05):
        progress = query.lastProgress
        if progress and datetime.fromisoformat(progress.timestamp) > wait_start:
            if not any(operator.numRowsTotal for operator in progress.stateOperators):
                return
    raise RuntimeError("the query was stopped with windows still open")
