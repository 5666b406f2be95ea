"""Transition statistics for consecutive event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.measures import sums
from streamlens.functions.times import ms_between
from streamlens.operators.joins import with_group_aggregates
from streamlens.operators.ordering import with_next_row
from streamlens.operators.patterns import pair_consecutive_events
from streamlens.plans.ingest.events import token_event_table
from streamlens.plans.sequences.matches import EVENT_ORDER
from streamlens.sources.sinks import write_table
from streamlens.storage import materialize, new_scratch_path

TRANSITION_COLUMNS = ["first_type", "second_type"]


def token_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive event types over the full history, to find patterns worth monitoring."""
    events = token_event_table(spark, data_dir).select(*EVENT_ORDER, "event_type")
    gap_ms = ms_between("first.ts", "second.ts")
    counts = materialize(
        pair_consecutive_events(events, EVENT_ORDER)
        .groupBy(
            F.col("first.event_type").alias("first_type"),
            F.col("second.event_type").alias("second_type"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.avg(gap_ms).alias("mean_gap_ms"),
            F.max(gap_ms).alias("max_gap_ms"),
        )
    )
    share = F.col("pairs") / F.col("departures")
    return _with_departures(counts).select(
        *TRANSITION_COLUMNS,
        "pairs",
        share.alias("pair_share"),
        "mean_gap_ms",
        "max_gap_ms",
    )


def producer_sequence_surprise(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an event-type transition model and score each producer's sequences by surprisal, in bits.

    The model is a Markov chain with add-one smoothing. Writes ``transition_chances`` with the probability
    of each observed transition and of an unseen transition from the same type.
    """
    events = token_event_table(spark, data_dir).filter(F.col("producer_id").isNotNull())
    # Keep each producer's last event (null second_type), since its type may not occur anywhere else.
    transitions = materialize(
        with_next_row(
            events.select("producer_id", *EVENT_ORDER, "event_type"),
            EVENT_ORDER,
            ["producer_id"],
        )
        .groupBy(
            "producer_id",
            F.col("event_type").alias("first_type"),
            F.col("next.event_type").alias("second_type"),
        )
        .agg(F.count("*").alias("pairs"))
    )
    smoothed_total = (
        F.col("departures") + transitions.agg(F.count_distinct("first_type")).scalar()
    )
    counts = _with_departures(
        transitions.filter(F.col("second_type").isNotNull())
        .groupBy(*TRANSITION_COLUMNS)
        .agg(*sums("pairs"))
    )
    probabilities = write_table(
        counts.select(
            *TRANSITION_COLUMNS,
            ((F.col("pairs") + 1) / smoothed_total).alias("chance"),
            (1 / smoothed_total).alias("unseen_chance"),
        ),
        f"{output or new_scratch_path(spark, 'surprise')}/transition_chances",
    )
    surprisal = F.log2(1 / F.col("chance"))
    return (
        transitions.join(probabilities, TRANSITION_COLUMNS)
        .groupBy("producer_id")
        .agg(
            F.sum("pairs").alias("transitions"),
            (F.sum(surprisal * F.col("pairs")) / F.sum("pairs")).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )


def _with_departures(counts: DataFrame) -> DataFrame:
    """Add ``departures``, the total number of transitions from each ``first_type``."""
    return with_group_aggregates(
        counts, ["first_type"], F.sum("pairs").alias("departures")
    )
