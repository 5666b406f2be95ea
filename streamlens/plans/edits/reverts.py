"""Revert and edit war detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.times import ms_between
from streamlens.operators.components import connected_components
from streamlens.operators.joins import skew_join
from streamlens.operators.patterns import pair_consecutive_events
from streamlens.sources.tables import EDIT_EVENTS
from streamlens.storage import materialize


def edit_revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive edits to a page where a different user exactly reverses the first edit's byte change."""
    edits = (
        EDIT_EVENTS.read(spark, data_dir)
        .select("channel", "title", "edit_ts", "seq", "user_name", "byte_diff")
        .filter("channel IS NOT NULL AND title IS NOT NULL AND edit_ts IS NOT NULL")
    )
    first_byte_diff = F.col("first.byte_diff").cast("long")
    return (
        pair_consecutive_events(
            edits, order=["edit_ts", "seq"], keys=["channel", "title"], distinct=True
        )
        .filter(
            (first_byte_diff != 0) & (F.col("second.byte_diff") == -first_byte_diff)
        )
        .filter(F.col("first.user_name") != F.col("second.user_name"))
        .select(
            F.col("first.seq").alias("first_seq"),
            F.col("second.seq").alias("second_seq"),
            "channel",
            "title",
            F.col("first.user_name").alias("reverted_user"),
            F.col("second.user_name").alias("reverting_user"),
            "first.byte_diff",
            ms_between("first.edit_ts", "second.edit_ts").alias("wait_ms"),
        )
    )


def edit_war_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the users in each edit war by finding connected components in the graph of mutual reverts.

    An edge requires reverts in both directions, but ``group_reverts`` counts every revert within a group.
    """
    reverted = F.col("reverted_user")
    reverting = F.col("reverting_user")
    user_pairs = materialize(
        edit_revert_pairs(spark, data_dir)
        .groupBy(
            F.least(reverted, reverting).alias("one"),
            F.greatest(reverted, reverting).alias("other"),
        )
        .agg(
            F.count("*").alias("reverts"),
            F.count_if(reverting < reverted).alias("by_one"),
        )
    )
    edges = user_pairs.filter(
        (F.col("by_one") > 0) & (F.col("by_one") < F.col("reverts"))
    )
    members = connected_components(edges, "one", "other").toDF("user_name", "group_key")

    endpoints = edges.select(F.explode(F.array("one", "other")).alias("user_name"))
    opponent_counts = endpoints.groupBy("user_name").agg(
        F.count("*").alias("opponents")
    )
    group_sizes = members.groupBy("group_key").agg(F.count("*").alias("group_size"))
    group_reverts = (
        user_pairs.join(members.toDF("one", "group_key"), "one")
        .join(members.toDF("other", "group_key"), ["other", "group_key"])
        .groupBy("group_key")
        .agg(F.sum("reverts").alias("group_reverts"))
    )
    users = skew_join(
        members.join(opponent_counts, "user_name"),
        group_sizes.join(group_reverts, "group_key"),
        ["group_key"],
    )
    return users.select(
        "user_name", "group_key", "group_size", "opponents", "group_reverts"
    )
