"""Verify that micro-batch I/O scales with batch size, not with the amount of previously processed data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamlens.operators.alarms import failure_alarms
from streamlens.plans.sequences.monitor import keyed_sequence_job, sequence_monitor_job
from streamlens.plans.topics.lines import relay_job
from streamlens.session import partitions_for, scoped_settings
from streamlens.sources.tables import TOKEN_LINES, TOPIC_RECORDS, Table
from streamlens.sources.topics import Topic
from streamlens.storage import SharedPath
from streamlens.streaming import appends, replay, upserts
from streamlens.streaming.job import StreamJob
from streamlens.streaming.versions import get_latest_version
from tests.support import make_df, collect_rows, store

WINDOWS = Table(
    "windows", "package string, window_start timestamp, success bigint, failure bigint"
)


def list_files(directory, pattern="*.parquet"):
    return set(Path(directory).rglob(pattern))


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_alarm_state_writes_do_not_grow_with_idle_keys(spark, folders):
    def measure_changelog_bytes(window_start, packages):
        existing_files = list_files(folders.checkpoint, "*.changelog")
        folders.deliver(
            WINDOWS, [(package, window_start, 0, 1) for package in packages]
        )
        job = StreamJob(spark, folders.output, folders.checkpoint)
        job.write_table(
            "alarms", failure_alarms(WINDOWS.stream(spark, folders.source), shards=16)
        )
        job.catch_up()
        return sum(
            file.stat().st_size
            for file in list_files(folders.checkpoint, "*.changelog") - existing_files
        )

    active_packages = [f"busy-{i}" for i in range(500)]
    baseline_bytes = measure_changelog_bytes(10_000, active_packages)
    measure_changelog_bytes(20_000, [f"idle-{i}" for i in range(20_000)])
    assert 0 < measure_changelog_bytes(30_000, active_packages) < 1.2 * baseline_bytes
    assert spark.read.parquet(f"{folders.output}/alarms").count() == 500


@pytest.fixture
def counters(spark, folders):
    """Provide a function that increments per-key counters with an upsert and returns the updated table."""
    job = StreamJob(spark, folders.output, folders.checkpoint)
    table = upserts.UpsertedTable(job, "counters", "key bigint, total bigint", ["key"])

    def merge_totals(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total"))
        )

    def increment(keys, batch_id):
        table.apply(
            make_df(spark, "key bigint, total bigint", [(key, 1) for key in keys]),
            batch_id,
            merge_totals,
        )
        return job.read("counters")

    return increment


def test_upsert_writes_only_changed_rows_and_compacts_small_segments(
    counters, folders, monkeypatch
):
    monkeypatch.setattr(upserts, "MERGED_AT_ONCE", 3)
    counters(range(5_000), 0)
    existing_files = list_files(folders.output)
    for batch_id in (1, 2, 2, 3, 4, 5, 5):
        counters_df = counters([7], batch_id)
    assert count_parquet_rows(list_files(folders.output) - existing_files) == 7
    assert len({Path(file).parent for file in counters_df.inputFiles()}) == 2
    assert collect_rows(counters_df) == [
        (key, 6 if key == 7 else 1) for key in range(5_000)
    ]


def test_upsert_is_atomic_for_readers(counters, monkeypatch):
    def fail_commit(*_):
        raise OSError("lost before the version was named")

    snapshot_df = counters([1, 2], 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "write_once", fail_commit)
        counters([2, 3], 1)
    assert collect_rows(counters([], 1)) == [(1, 1), (2, 1)]
    assert collect_rows(counters([2, 3], 1)) == [(1, 1), (2, 2), (3, 1)]
    assert collect_rows(snapshot_df) == [(1, 1), (2, 1)]


def test_deduplication_scans_only_parts_with_overlapping_offsets(
    spark, folders, monkeypatch
):
    scanned_part_counts = []
    original_write_table = appends.write_table

    def spy_write_table(df, *args, **kwargs):
        scanned_part_counts.append(len({Path(file).parent for file in df.inputFiles()}))
        return original_write_table(df, *args, **kwargs)

    def append(batch_id, offsets):
        rows = [
            (partition << 48 | offset * 10**9,)
            for partition in range(3)
            for offset in offsets
        ]
        return table.append(make_df(spark, "seq bigint", rows), batch_id).count()

    for name, value in {
        "write_table": spy_write_table,
        "MAX_RANGES": 2,
        "SPANS_PER_LENGTH": 3,
    }.items():
        monkeypatch.setattr(appends, name, value)
    job = StreamJob(spark, folders.output, folders.checkpoint)
    table = appends.AppendOnceTable(
        job, "lines", make_df(spark, "seq bigint", []).schema, ["seq"]
    )
    assert [append(i, range(5 * i, 5 * i + 6)) for i in range(20)] == [18] + [15] * 19
    assert scanned_part_counts == [0] + [1] * 19
    assert [
        append(20, [0, 33, 101]),
        append(20, [0, 33, 101]),
        append(21, range(102)),
    ] == [3, 3, 0]
    assert [
        span["length"]
        for span in get_latest_version(spark, job.path("lines"))[1]["spans"]
    ] == [8, 4, 4, 2, 2, 1, 1]
    assert job.read("lines").count() == 3 * 102


def make_token_record(offset, time_ms, key, line):
    return "tokens", 0, offset, time_ms, key, line.encode()


@pytest.fixture
def keyed_step(spark, folders):
    def process_records(*records):
        folders.deliver(TOPIC_RECORDS, records)
        job = keyed_sequence_job(
            spark, Topic(folders.source, "tokens"), folders.output, folders.checkpoint
        )
        job.partitions = 2
        job.catch_up()
        return collect_rows(job.read("matches"), "record_key", "match_label")

    return process_records


def test_pending_events_for_other_keys_are_not_rewritten(keyed_step, folders):
    keyed_step(
        *(make_token_record(key, 1_000, b"%d" % key, "a 1") for key in range(2_000)),
        make_token_record(2_000, 10_000, b"7", "b 2"),
    )
    existing_files = list_files(folders.checkpoint)
    assert keyed_step(make_token_record(2_001, 20_000, b"8", "c 0")) == [(b"7", "a1b2")]
    assert count_parquet_rows(list_files(folders.checkpoint) - existing_files) == 1


def test_retried_batch_produces_no_false_matches(keyed_step, monkeypatch):
    original_for_each_batch = StreamJob.for_each_batch

    def failing_for_each_batch(job, name, df, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            assert batch_df.isEmpty(), "lost before the batch was committed"

        original_for_each_batch(job, name, df, handle_and_fail)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "for_each_batch", failing_for_each_batch)
        keyed_step(
            make_token_record(0, 1_000, None, "b 1"),
            make_token_record(1, 2_000, None, "a 2"),
            make_token_record(2, 9_000, None, "b 3"),
        )
    assert keyed_step() == []
    assert keyed_step(make_token_record(3, 20_000, None, "c 0")) == [(None, "a2b3")]


def test_batch_without_finalized_events_does_not_rewrite_carryover_state(
    spark, folders
):
    files_after_batch = []
    for events in (
        [(1, 1_000, 1, "a 1"), (2, 5_000, 1, "b 2")],
        [(3, 5_001, 1, "c 3")],
    ):
        folders.deliver(TOKEN_LINES, events)
        sequence_monitor_job(spark, *folders.locations).catch_up()
        files_after_batch.append(list_files(f"{folders.checkpoint}/carry"))
    assert (
        files_after_batch[0] == files_after_batch[1]
        and count_parquet_rows(files_after_batch[0]) == 1
    )


@pytest.mark.parametrize("deliveries", [2, 5])
def test_replay_restarts_once_regardless_of_delivery_count(
    spark, tmp_path, monkeypatch, deliveries
):
    start_calls = []
    original_started = StreamJob._started
    monkeypatch.setattr(
        StreamJob,
        "_started",
        lambda *args, **kwargs: start_calls.append(kwargs)
        or original_started(*args, **kwargs),
    )
    data_dir = store(
        tmp_path,
        TOPIC_RECORDS,
        [make_token_record(offset, offset, None, "a 1") for offset in range(50)],
    )
    replay_spec = replay.ReplaySpec(
        TOPIC_RECORDS, data_dir, order="record_ts", topic="tokens"
    )
    with scoped_settings(spark, {replay.DELIVERIES_KEY: str(deliveries)}):
        job = replay.replay(
            spark, relay_job, replay_spec, end_input=False, restart=True
        )
    assert len(start_calls) == 2
    assert job.topic("tokens_copy").published(spark).count() == 50


def test_partition_count_scales_with_row_count(spark):
    assert [
        partitions_for(spark, row_count) for row_count in (0, 10**6, 10**12)
    ] == [2, 8, 100_000]
