"""Skew-tolerant joins for group aggregates. Unlike window functions, they can split a group across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, with ``aggregated_df``, which is grouped by the same keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate's output is already partitioned by the join keys. A single-row generator hides that
    partitioning, forcing another shuffle so hot keys can be split. A small ``aggregated_df`` is still broadcast.
    """
    return df.join(
        aggregated_df.select(F.inline(F.array(F.struct("*")))), list(keys), how
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row. The input is read twice, and its keys must not be null."""
    return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys)
