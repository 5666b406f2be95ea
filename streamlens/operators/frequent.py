"""Track the most frequent keys (heavy hitters) of an unbounded stream in a fixed-size summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "key string, count bigint"


def add_to_summary(
    summary: DataFrame, df: DataFrame, key_col: str, num_counters: int
) -> DataFrame:
    """Merge the keys of ``df``, which must not be null, into a Misra-Gries summary of ``num_counters`` keys.

    Counts are underestimated by at most ``total / (num_counters + 1)``, regardless of how the input is
    batched (Agarwal et al., "Mergeable Summaries"). An extra row with a null key stores the exact total.
    """
    increments = df.select(
        F.explode(F.array(F.col(key_col), F.lit(None))).alias("key"),
        F.lit(1).alias("count"),
    )
    counts = (
        summary.unionByName(increments)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )

    # Take the total row, the retained keys and the first evicted key, whose count is subtracted from every key.
    ranking = [F.desc("count"), F.asc_nulls_first("key")]
    rank_window = Window.orderBy(*ranking).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.when(
        F.col("key").isNotNull(),
        F.nth_value("count", num_counters + 2).over(rank_window),
    )
    return (
        counts.orderBy(*ranking)
        .limit(num_counters + 2)
        .withColumn("count", F.col("count") - F.coalesce(decrement, F.lit(0)))
        .filter(F.col("count") > 0)
    )


def frequent_keys(summary: DataFrame, min_share: float, num_counters: int) -> DataFrame:
    """Return every key that may reach ``min_share`` of all rows, with its estimated ``count`` and the ``total``."""
    total = summary.filter(F.col("key").isNull()).select("count").scalar()
    key_counts = summary.filter(F.col("key").isNotNull()).withColumn("total", total)
    return key_counts.filter(
        F.col("count") >= F.col("total") * (min_share - 1 / num_counters)
    )
