"""Compare the slice-partitioned ordering operators with plain Python on data skewed to one key and timestamp."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamlens.operators.ordering import (
    SLICE_COLUMN,
    with_preceding_max,
    with_following_min,
    with_next_row,
)
from streamlens.plans.sequences.matches import (
    adjacent_sequence_keyed,
    sequence_run_labels,
    sequence_within_deadline,
)
from streamlens.sources.tables import TOKEN_LINES
from tests.support import make_df, collect_rows, sort_key, store

EVENTS_SCHEMA = "key string, ts timestamp, seq bigint, value bigint"
ORDER = ["ts", "seq"]


def generate_skewed_events(count):
    rng = random.Random(count)
    return [
        (
            rng.choice(["hot", "hot", None, f"é{rng.randrange(300)}"]),
            rng.choice([5_000, rng.randrange(-5_000, 10_000)]),
            seq,
            rng.randrange(1_000) if rng.random() < 0.03 else None,
        )
        for seq in rng.sample(range(10**12), count)
    ]


def group_ordered_events(events, keys):
    def group_key(event):
        return sort_key(event[: len(keys)])

    return [
        list(group)
        for _, group in groupby(
            sorted(events, key=lambda event: (group_key(event), event[1:3])), group_key
        )
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("count", [1, 3_000])
def test_next_row(spark, keys, count):
    events = generate_skewed_events(count)
    seqs = [
        [event[2] for event in sequence]
        for sequence in group_ordered_events(events, keys)
    ]
    expected = sorted(
        pair for sequence in seqs for pair in zip(sequence, [*sequence[1:], None])
    )
    with_duplicates = events + events[::3] + events[:1] * count
    assert (
        collect_rows(
            with_next_row(make_df(spark, EVENTS_SCHEMA, events), ORDER, keys),
            "seq",
            "next.seq",
        )
        == expected
    )
    deduplicated_df = with_next_row(
        make_df(spark, EVENTS_SCHEMA, with_duplicates), ORDER, keys, distinct=True
    )
    assert collect_rows(deduplicated_df, "seq", "next.seq") == expected


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_max_and_following_min(spark, keys):
    events = generate_skewed_events(2_000)
    expected_max = []
    expected_min = []
    for sequence in group_ordered_events(events, keys):
        non_null_values = [
            (i, event[3]) for i, event in enumerate(sequence) if event[3] is not None
        ]
        for row_index, event in enumerate(sequence):
            expected_max.append(
                (
                    event[2],
                    max(
                        (value for i, value in non_null_values if i < row_index),
                        default=None,
                    ),
                )
            )
            expected_min.append(
                (
                    event[2],
                    min(
                        (value for i, value in non_null_values if i > row_index),
                        default=None,
                    ),
                )
            )
    df = make_df(spark, EVENTS_SCHEMA, events)
    assert collect_rows(
        with_preceding_max(df, "found", F.col("value"), ORDER, keys), "seq", "found"
    ) == sorted(expected_max)
    assert collect_rows(
        with_following_min(df, "found", F.col("value"), ORDER, keys), "seq", "found"
    ) == sorted(expected_min)


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", "timestamp_millis(0) AS ts", "id AS seq"
    )
    slice_sizes_df = (
        with_preceding_max(df, "found", F.col("seq"), ORDER, ["key"])
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000 / 20


def test_only_directly_adjacent_events_match(spark, tmp_path):
    cases = {
        ("a 1", "b 2"): ["a1b2"],
        ("a 3", "a 4", "b 5", "b 6"): ["a4b5"],
        ("a 6", "c 0", "b 7"): [],
        ("a 8", "oops", "b 9"): [],
        ("A 1", "b 2"): [],
        ("a -1", "b 010", "a 2", "b 3", "a 4"): ["a-1b10", "a2b3"],
    }
    lines = [
        (step * 10 + producer, 0, producer, line)
        for producer, case in enumerate(cases)
        for step, line in enumerate(case)
    ]
    matches_df = adjacent_sequence_keyed(spark, store(tmp_path, TOKEN_LINES, lines))
    expected = [
        (producer, label)
        for producer, labels in enumerate(cases.values())
        for label in labels
    ]
    assert collect_rows(matches_df, "producer_id", "match_label") == expected


def test_run_spanning_all_slices_preserves_value_order(spark, tmp_path):
    lines = [(seq, seq // 7, None, f"a {seq}") for seq in range(5_000)] + [
        (5_000, 9_999, None, "b -1")
    ]
    label = f"a{''.join(map(str, range(5_000)))}b-1"
    assert collect_rows(
        sequence_run_labels(spark, store(tmp_path, TOKEN_LINES, lines))
    ) == [(5_000, 0, 5_000, 9_999, label)]


def test_deadline_is_inclusive(spark, tmp_path):
    lines = [
        (1, 0, 7, "a 1"),
        (2, 1, 7, "a 1"),
        (3, 9, 8, "b 1"),
        (4, 5_001, 7, "b 1"),
        (5, 5_001, 7, "a 1"),
    ]
    assert collect_rows(
        sequence_within_deadline(spark, store(tmp_path, TOKEN_LINES, lines))
    ) == [
        (1, 7, None, None, True),
        (2, 7, 4, 5_000, False),
        (5, 7, None, None, True),
    ]
