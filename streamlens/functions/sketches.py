"""Bounded-size sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts up to 2**13 are exact, and larger ones have a standard error of 1.1%. A sketch uses at most 64 KiB.
DISTINCT_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def distinct_sketch(text: Column) -> Column:
    """Build a theta sketch of a group's non-null strings. Order and duplicates do not affect the result."""
    # Hash the values first because sketches ignore empty strings.
    return F.theta_sketch_agg(
        F.when(text.isNotNull(), F.xxhash64(text)), DISTINCT_SKETCH_BITS
    )


def estimate_distinct_count(sketches: Column) -> Column:
    """Estimate the distinct count from the union of a group's sketches."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, DISTINCT_SKETCH_BITS))


def approx_quantiles(
    values: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named quantile per probability, all from a single sketch. Each is a value present in the group."""
    estimates = F.percentile_approx(
        values, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
