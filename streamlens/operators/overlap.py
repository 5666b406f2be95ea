"""Exact set similarity join that avoids comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.times import integer_divide
from streamlens.operators.joins import skew_join, with_group_aggregates
from streamlens.storage import materialize

MIN_SHARED = 2
# Sets up to this size are joined on two-element signatures, at most 496 per set.
SMALL_SET = 32
# Signatures that occur in more sets than this are salted to spread the join across tasks.
SETS_PER_BLOCK = 1_000


def jaccard_self_join(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return pairs ``(one, other)`` with at least two shared elements and Jaccard similarity >= ``min_jaccard``.

    ``sets`` has a unique ``name`` and an array of distinct ``elements``. Identical sets would all match
    each other, so callers should deduplicate them first.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    With elements sorted by ascending frequency, similar sets must have overlapping prefixes, so only
    prefix elements are used as join keys. Sharing one very common element never produces a
    candidate pair. Each candidate is then verified against the full sets.
    """
    sorted_sets = materialize(_sort_elements_by_frequency(sets))
    sets_by_side = {
        side: sorted_sets.toDF(side, f"{side}_elements") for side in ("one", "other")
    }
    total_size = F.size("one_elements") + F.size("other_elements")
    overlap = F.size(F.array_intersect("one_elements", "other_elements"))
    return (
        _find_candidate_pairs(sorted_sets, min_jaccard)
        .join(sets_by_side["one"], "one")
        .join(sets_by_side["other"], "other")
        .filter(meets_overlap_threshold(overlap, total_size, min_jaccard))
        .select("one", "other")
    )


def meets_overlap_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Return whether ``overlap`` shared elements are enough to match two sets whose sizes sum to ``total_size``."""
    return overlap >= _min_overlap(total_size, min_jaccard / (1 + min_jaccard))


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    elements = sets.select("name", F.explode("elements").alias("element"))
    elements_with_counts = with_group_aggregates(
        elements, ["element"], F.count("*").alias("holders")
    )
    sorted_elements = F.sort_array(F.collect_list(F.struct("holders", "element")))
    return elements_with_counts.groupBy("name").agg(
        sorted_elements["element"].alias("elements")
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    rounded_up = integer_divide(
        size * ratio.numerator + ratio.denominator - 1, ratio.denominator
    )
    return F.greatest(rounded_up.cast("int"), F.lit(MIN_SHARED))


def _signatures(sorted_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Generate each set's prefix signatures, with an upper bound on the overlap for positional filtering.

    Two small sets match on their first two shared elements. A pair with a large set matches on the first only.
    """
    size = F.col("size")
    first = F.col("first")
    second = F.col("second")
    prefix_end = size - _min_overlap(size, min_jaccard)
    can_match_large = size * min_jaccard.denominator > SMALL_SET * min_jaccard.numerator
    # A single-element signature uses the same position twice.
    second_positions = F.sequence(
        F.when(can_match_large, first).otherwise(first + 1),
        F.when(size <= SMALL_SET, prefix_end + 1).otherwise(first),
    )
    return (
        sorted_sets.withColumn("size", F.size("elements"))
        .filter(size >= MIN_SHARED)
        .withColumn("first", F.explode(F.sequence(F.lit(0), prefix_end)))
        .withColumn("second", F.explode(second_positions))
        .select(
            "name",
            "size",
            F.get("elements", first).alias("first_element"),
            F.get("elements", second).alias("second_element"),
            (size - second + (second > first).cast("int")).alias("room"),
            ((second > first) | (size > SMALL_SET)).alias("seeks"),
        )
    )


def _find_candidate_pairs(sorted_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find candidate pairs by joining each set to the smaller sets that share one of its signatures."""
    signature_cols = ["first_element", "second_element"]
    signatures = _signatures(sorted_sets, min_jaccard)
    block_counts = (
        signatures.groupBy(*signature_cols)
        .agg(F.count("*").alias("holders"), F.bool_or("seeks").alias("is_sought"))
        .filter((F.col("holders") > 1) & F.col("is_sought"))
        .select(
            *signature_cols, F.ceil(F.col("holders") / SETS_PER_BLOCK).alias("blocks")
        )
    )
    postings = skew_join(signatures, block_counts, signature_cols).withColumn(
        "set", F.struct("size", "name", "room")
    )
    salt = F.pmod(F.xxhash64("name"), F.col("blocks")).alias("block")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    probe_df = postings.filter("seeks").select(
        *signature_cols, salt, F.col("set").alias("larger")
    )
    index_df = postings.select(
        *signature_cols, all_salts, F.col("set").alias("smaller")
    )
    total_size = F.col("larger.size") + F.col("smaller.size")
    return (
        probe_df.join(index_df, [*signature_cols, "block"])
        .filter(
            (F.col("smaller") < F.col("larger"))
            & (F.col("smaller.name") != F.col("larger.name"))
        )
        .filter(
            meets_overlap_threshold(
                F.least("smaller.room", "larger.room"), total_size, min_jaccard
            )
        )
        .select(F.col("smaller.name").alias("one"), F.col("larger.name").alias("other"))
        .distinct()
    )
