"""Detect a recurring condition across a key's time windows, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.times import ms_between
from streamlens.streaming.keyed import (
    pair_consecutive_steps,
    step_columns,
    extract_pair_keys,
)


def pair_matching_windows(
    windows: DataFrame,
    condition: Column,
    keys: Sequence[str],
    strict: bool = False,
    within_ms: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Pair each window matching ``condition`` with the key's next matching window, as ``first`` and ``second``.

    Pairs can overlap. Non-matching windows between the two are skipped, or break the pair if ``strict``.
    ``within_ms`` limits the gap between the two window starts and lets a streaming query evict old state.

    ``windows`` has one row per key and ``window_start``, so even a hot key's row count is bounded by the
    number of time windows. Streaming input must arrive in time order across micro-batches, as it does
    from a table written by a windowed aggregation. The state is one pending window per key; see
    ``pair_consecutive_steps`` for ``shards``.
    """
    is_match = F.coalesce(condition, F.lit(False))
    candidates = windows if strict else windows.filter(condition)
    if windows.isStreaming:
        pairs = _pair_windows_streaming(candidates, is_match, keys, within_ms, shards)
    else:
        pairs = _pair_windows_batch(candidates, is_match, keys)
    if within_ms is None:
        return pairs
    return pairs.filter(
        ms_between("first.window_start", "second.window_start") <= within_ms
    )


def _pair_windows_batch(
    windows: DataFrame, is_match: Column, keys: Sequence[str]
) -> DataFrame:
    values = F.struct(*(name for name in windows.columns if name not in keys))
    window_spec = Window.partitionBy(*keys).orderBy("window_start")
    return (
        windows.select(*keys, "window_start", F.when(is_match, values).alias("first"))
        .select(*keys, "first", F.lead("first").over(window_spec).alias("second"))
        .dropna(subset=["first", "second"])
    )


def _pair_windows_streaming(
    windows: DataFrame,
    is_match: Column,
    keys: Sequence[str],
    within_ms: int | None,
    shards: int | None,
) -> DataFrame:
    window = F.when(is_match, F.struct("*"))
    steps = windows.select(
        step_columns(
            F.struct(*keys),
            F.unix_millis("window_start"),
            closing=window,
            opening=window,
        )
    )
    return extract_pair_keys(
        pair_consecutive_steps(steps, windows.schema, shards, within_ms), keys
    )
