"""Batch pattern matching over stored events. Token events are ordered by arrival time, then by ``seq``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import match_label
from streamlens.functions.times import SECOND_MS, ms_between, add_ms
from streamlens.operators.ordering import (
    SLICE_COLUMN,
    with_preceding_max,
    with_following_min,
)
from streamlens.operators.patterns import match_response_within, followed_by
from streamlens.plans.ingest.events import token_event_table
from streamlens.plans.sequences.monitor import SEQUENCE_DELAY_MS
from streamlens.sources.tables import USER_EVENTS
from streamlens.storage import materialize

EVENT_ORDER = ["ts", "seq"]
RESPONSE_DEADLINE_MS = 5 * SECOND_MS


def adjacent_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each 'a' event immediately followed by a 'b' event across all events, with no partition key."""
    events = _read_events(spark, data_dir, F.col("event_value").alias("value"))
    return _match_a_then_b(events).select(*_pair_columns("seq", "ts", "value"))


def adjacent_sequence_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and label each 'a' event immediately followed by a 'b' event, per producer."""
    return _match_a_then_b(
        _read_events(spark, data_dir, "producer_id", "event_value"), "producer_id"
    ).select(
        *_pair_columns("seq"),
        "producer_id",
        F.col("second.ts").alias("match_ts"),
        match_label(F.col("first.event_value"), F.col("second.event_value")).alias(
            "match_label"
        ),
    )


def sequence_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match one or more 'a' events immediately followed by a 'b' event, and label the match with all their values.

    Each run is keyed by its terminating event. Values are concatenated per slice first, so the final
    aggregation of a long run collects only partial labels, not individual events.
    """
    terminator = F.when(~F.col("is_a"), F.struct(*EVENT_ORDER, "is_b", "event_value"))
    events = with_following_min(
        _read_events(spark, data_dir, "event_value"), "ending", terminator, EVENT_ORDER
    )
    run_events = F.sort_array(
        F.collect_list(
            F.struct(*EVENT_ORDER, F.col("event_value").cast("string").alias("text"))
        )
    )
    partial_label = F.struct(
        SLICE_COLUMN,
        run_events[0]["seq"].alias("first_seq"),
        F.array_join(run_events["text"], "").alias("text"),
    )
    return (
        events.filter(F.col("is_a") & F.col("ending.is_b"))
        .groupBy(SLICE_COLUMN, "ending")
        .agg(F.count("*").alias("length"), partial_label.alias("piece"))
        .groupBy("ending")
        .agg(
            F.sum("length").alias("run_length"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
        .select(
            F.col("ending.seq").alias("second_seq"),
            F.col("pieces")[0]["first_seq"].alias("first_seq"),
            "run_length",
            F.col("ending.ts").alias("match_ts"),
            match_label(
                F.array_join("pieces.text", ""), F.col("ending.event_value")
            ).alias("match_label"),
        )
    )


def sequence_within_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'a' event, check whether its producer sent a 'b' within five seconds, ignoring events in between."""
    events = _read_events(spark, data_dir, "producer_id")
    requests = match_response_within(
        events,
        F.col("is_a"),
        F.col("is_b"),
        EVENT_ORDER,
        RESPONSE_DEADLINE_MS,
        ["producer_id"],
    )
    return requests.select(
        F.col("seq").alias("first_seq"),
        "producer_id",
        F.col("answer.seq").alias("second_seq"),
        ms_between("ts", "answer.ts").alias("wait_ms"),
        F.col("answer").isNull().alias("timed_out"),
    )


def sequence_late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify matches as kept, lost or spurious when events more than one second late are dropped."""
    events_with_max_ts = with_preceding_max(
        _read_events(spark, data_dir), "newest_ts", F.col("ts"), ["seq"]
    )
    is_late = F.coalesce(
        add_ms("ts", SEQUENCE_DELAY_MS) < F.col("newest_ts"), F.lit(False)
    )
    events = materialize(
        events_with_max_ts.withColumn("is_late", is_late).drop(
            "newest_ts", SLICE_COLUMN
        )
    )

    baseline_matches = _match_a_then_b(events).select(
        *_pair_columns("seq"), F.lit(True).alias("is_real")
    )
    on_time_matches = _match_a_then_b(events.filter(~F.col("is_late"))).select(
        *_pair_columns("seq"), F.lit(False).alias("is_real")
    )
    match_status = (
        F.when(F.count("*") == 2, "kept")
        .when(F.bool_or("is_real"), "lost")
        .otherwise("spurious")
    )
    return (
        baseline_matches.unionByName(on_time_matches)
        .groupBy("first_seq", "second_seq")
        .agg(match_status.alias("verdict"))
    )


def event_view_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each view immediately followed by a click in the user events table, per user and ignoring duplicates."""
    events = USER_EVENTS.read(spark, data_dir).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    is_view, is_click = (
        F.col("event_type") == event_type for event_type in ("view", "click")
    )
    pairs = followed_by(
        events,
        is_view,
        is_click,
        ["ts", "event_id", "event_type"],
        ["user_id"],
        distinct=True,
    )
    return pairs.select("user_id", *_pair_columns("event_id", "ts"))


def _read_events(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return token_event_table(spark, data_dir).select(
        *EVENT_ORDER, "is_a", "is_b", *columns
    )


def _match_a_then_b(events: DataFrame, *keys: str) -> DataFrame:
    return followed_by(events, F.col("is_a"), F.col("is_b"), EVENT_ORDER, keys)


def _pair_columns(*names: str) -> list[Column]:
    """Return the given fields of both events in a match, aliased as ``first_<name>`` and ``second_<name>``."""
    return [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("first", "second")
        for name in names
    ]
