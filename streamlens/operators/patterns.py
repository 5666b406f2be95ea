"""Batch matching of two-event patterns. A match is a row with the keys and two structs, ``first`` and ``second``.

See ``streamlens.operators.ordering`` for ``order`` and ``keys``, and ``streamlens.streaming.ordered`` for streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.times import add_ms
from streamlens.operators.ordering import with_following_min, with_next_row


def pair_consecutive_events(
    events: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Pair each event with the next event for the same key, or in the whole table if there are no keys."""
    return (
        with_next_row(events, order, keys, distinct)
        .filter(F.col("next").isNotNull())
        .select(
            *keys,
            _non_key_struct(events, keys).alias("first"),
            F.col("next").alias("second"),
        )
    )


def followed_by(
    events: DataFrame,
    first_condition: Column,
    second_condition: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Match each event satisfying ``first_condition`` that is directly followed by one satisfying ``second_condition``.

    Any intervening event breaks the match. There is no time limit.
    """
    return followed_by_with_pending(
        events, first_condition, second_condition, order, keys, distinct
    ).filter(F.col("second").isNotNull())


def followed_by_with_pending(
    events: DataFrame,
    first_condition: Column,
    second_condition: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Return the ``followed_by`` matches plus partial matches (null ``second``) that a later event could complete."""
    flagged_events = events.withColumns(
        {"_opens": first_condition, "_closes": second_condition}
    )
    next_event = F.col("next")
    next_values = F.struct(
        *(next_event[name].alias(name) for name in events.columns if name not in keys)
    )
    return (
        with_next_row(flagged_events, order, keys, distinct)
        .filter(F.col("_opens") & (next_event.isNull() | next_event["_closes"]))
        .select(
            *keys,
            _non_key_struct(events, keys).alias("first"),
            F.when(next_event.isNotNull(), next_values).alias("second"),
        )
    )


def match_response_within(
    events: DataFrame,
    is_trigger: Column,
    is_response: Column,
    order: Sequence[str],
    within_ms: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the events that satisfy ``is_trigger``, each with its response within ``within_ms`` as ``answer``.

    ``answer`` holds the ``order`` columns of the key's next event that satisfies ``is_response``, or null
    if none occurs in time. Other events are skipped, so several triggers may share one response.
    The first ``order`` column must be the event time.
    """
    response, time_col = F.col("answer"), order[0]
    return (
        with_following_min(
            events.filter(is_trigger | is_response),
            "answer",
            F.when(is_response, F.struct(*order)),
            order,
            keys,
        )
        .filter(is_trigger)
        .select(
            *events.columns,
            F.when(response[time_col] <= add_ms(time_col, within_ms), response).alias(
                "answer"
            ),
        )
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))
