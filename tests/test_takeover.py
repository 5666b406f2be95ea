"""Tests for sequence monitoring that starts from a consumer group's committed offsets."""

import time

import pytest

from streamlens.plans.equivalent_sql import equivalent_sql
from streamlens.plans.sequences.takeover import (
    sequence_topic_takeover,
    topic_sequence_job,
)
from streamlens.sources.tables import GROUP_COMMITS, TOPIC_RECORDS
from streamlens.sources.topics import Topic
from streamlens.streaming.batches import CarryoverTable
from tests.support import (
    assert_same_table,
    read_sorted_lines,
    collect_rows,
    run_sql,
    store,
)


def test_matches_equal_reference_sql_and_have_processing_timestamps(spark, odd_data):
    started_ms = int(time.time() * 1000)
    matches = sequence_topic_takeover(spark, odd_data)
    assert_same_table(
        matches.drop("match_ts").toArrow(),
        run_sql(odd_data, equivalent_sql("backlog_matches")),
    )
    timestamps = [
        match_ts
        for *_, match_ts in collect_rows(
            matches, "first_partition", "first_offset", "match_ts"
        )
    ]
    assert (
        timestamps == sorted(timestamps)
        and started_ms <= timestamps[0] < timestamps[-1] <= time.time() * 1000
    )


def test_matches_span_partitions_and_skip_those_without_committed_offset(
    spark, tmp_path
):
    lines_by_partition = {
        0: {1: b"a 0", 2: b"b 0", 3: b"a 1", 4: None, 5: b"b 1", 2**60: b"a 2"},
        1: {1: b"c 0"},
        2: {7: b"b 3", 8: b"A 4", 9: b"b 4", 10: b"a 5"},
    }
    records = [
        ("t", partition, offset, None, None, line)
        for partition, lines in lines_by_partition.items()
        for offset, line in lines.items()
    ]
    store(tmp_path, TOPIC_RECORDS, records * 2)
    data_dir = store(
        tmp_path,
        GROUP_COMMITS,
        [(1, 0, "g", "t", 0, 2), (2, 0, "g", "t", 2, 7), (3, 0, "h", "t", 1, 1)],
    )
    matches = sequence_topic_takeover(
        spark, data_dir, f"{tmp_path}/out", group="g", topic="t"
    )
    assert collect_rows(matches.drop("match_ts")) == [(0, 2**60, 2, 7, "a2b3")]
    assert read_sorted_lines(spark, f"{tmp_path}/out/labels") == ["a2b3"]


def test_redelivery_and_batch_retry_do_not_change_matches(spark, folders, monkeypatch):
    job = topic_sequence_job(
        spark, Topic(folders.source, "t"), folders.output, folders.checkpoint
    )
    first_batch = [
        ("t", 0, offset, 10**14, None, line)
        for offset, line in enumerate([b"a 1", b"b 2", b"a 3"])
    ]
    folders.deliver(TOPIC_RECORDS, first_batch)
    job.catch_up()

    def raise_disk_error(*_):
        raise OSError("the disk is gone")

    folders.deliver(TOPIC_RECORDS, [*first_batch[:2], ("t", 0, 3, 0, None, b"b 4")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is gone"
    ):
        patch.setattr(CarryoverTable, "hand_on", raise_disk_error)
        job.catch_up()
    job.catch_up()
    assert read_sorted_lines(spark, job.path("labels")) == ["a1b2", "a3b4"]
