"""Download health and edit volume metrics, computed from the standard column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def outcome_sums() -> list[Column]:
    return sums("success", "failure")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_failing() -> Column:
    """Return whether failed downloads outnumber successful ones. A tie does not count as failing."""
    return F.col("success") < F.col("failure")


def failure_rate() -> Column:
    """Return the fraction of downloads that failed, or 0 if there were no downloads."""
    return F.coalesce(
        F.try_divide("failure", F.col("success") + F.col("failure")), F.lit(0.0)
    )


def truncated_rate(rate: Column) -> Column:
    """Truncate a rate to match integer division: 1 if every download failed, otherwise 0."""
    return F.floor(rate)


def byte_change() -> Column:
    """Return an edit's size change as a 64-bit integer, treating null as 0."""
    return coalesce_zero("byte_diff").cast("long")


def net_bytes() -> Column:
    return F.sum(byte_change()).alias("net_bytes")


def edit_count() -> Column:
    return F.count("*").alias("edits")
