"""Tests for topics, sinks and working directories. All records, including invalid bytes, are synthetic test data."""

import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streamlens.plans.downloads.monitor import download_log_time_backfill, read_feeds
from streamlens.plans.downloads.reports import (
    package_availability_daily,
    roll_up_totals_feed,
)
from streamlens.plans.edits.volume import edit_volume_backfill
from streamlens.plans.ingest.access_logs import archive_increment
from streamlens.plans.ingest.bad_lines import bad_line_quarantine
from streamlens.plans.topics.lines import topic_lines_job
from streamlens.plans.topics.offsets import resume_from_group_offsets
from streamlens.sources.sinks import DELIMITED_OPTIONS, read_delimited
from streamlens.sources.tables import (
    ACCESS_LINES,
    EDIT_EVENTS,
    GROUP_COMMITS,
    TOKEN_LINES,
    TOPIC_RECORDS,
)
from streamlens.sources.topics import Topic, from_kafka, records_to_lines, to_kafka
from streamlens.storage import broadcast_if_small, shared_root
from tests.support import make_df, make_log_line, collect_rows, store

DAY_MS = 86_400_000


def test_kafka_options():
    topic = Topic(
        "kafka://one.example:9092,two.example:9092",
        "access",
        group="monitor",
        start={0: 5, 3: 2**40},
    )
    options = topic.kafka_source_options()
    assert json.loads(options.pop("startingOffsets")) == {
        "access": {"0": 5, "3": 2**40}
    }
    brokers = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert options == {**brokers, "subscribe": "access", "groupIdPrefix": "monitor"}
    assert topic.kafka_sink_options() == {**brokers, "topic": "access"}
    rate_limited = Topic(
        "kafka://one.example:9092",
        "t",
        start="latest",
        options={"maxOffsetsPerTrigger": "9"},
    )
    assert rate_limited.kafka_source_options().items() >= {
        ("startingOffsets", "latest"),
        ("maxOffsetsPerTrigger", "9"),
    }
    with pytest.raises(ValueError):
        Topic("folder", "t", start="newest")


def test_converts_records_from_and_to_kafka(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka(
        make_df(spark, schema, [(b"k", b"caf\xc3\xa9 \xff", "t", 2, 7, 1_000)])
    )
    assert records_df.dtypes == make_df(spark, TOPIC_RECORDS.schema, []).dtypes
    assert collect_rows(
        records_to_lines(records_df), "seq", "arrival_ts", "raw_line"
    ) == [(2 * 2**48 + 7, 1_000, "café \ufffd")]
    messages_df = records_df.select("topic", "record_key", "payload")
    assert collect_rows(to_kafka(messages_df)) == [(b"k", b"caf\xc3\xa9 \xff", [])]
    assert to_kafka(
        records_df.select(*messages_df.columns, "record_offset")
    ).first().headers == [("record_offset", b"7")]


def record(partition, offset, time_ms=0, topic="access"):
    return topic, partition, offset, time_ms, None, b"same payload"


@pytest.mark.parametrize(
    "start, skipped", [("earliest", 0), ("latest", 2), ({0: 2}, 1)]
)
def test_subscription_respects_starting_offsets_and_deduplicates(
    spark, folders, start, skipped
):
    def catch_up():
        job = topic_lines_job(
            spark,
            Topic(folders.source, "access", start=start),
            folders.output,
            folders.checkpoint,
        )
        job.catch_up()
        return job.read("lines")

    folders.deliver(
        TOPIC_RECORDS, [record(0, 1), record(0, 2, None), record(0, 9, topic="other")]
    )
    catch_up()
    folders.deliver(
        TOPIC_RECORDS,
        [
            record(0, 1),
            record(0, 2, None),
            record(0, 3, 9 * DAY_MS),
            *[record(1, 0)] * 2,
        ],
    )
    lines_df = catch_up()
    assert (
        collect_rows(lines_df, "partition_id", "record_offset")
        == [(0, 1), (0, 2), (0, 3), (1, 0)][skipped:]
    )
    assert lines_df.filter(F.col("arrival_ts").isNull()).isEmpty()


def test_job_resumes_from_consumer_group_offsets(spark, folders):
    records = [record(partition, offset) for partition in range(3) for offset in (5, 6)]
    commits = [
        (1, 0, "monitor", "access", 0, 6),
        (2, 0, "monitor", "access", 1, 2),
        (3, 0, "other", "access", 2, 5),
    ]
    source = resume_from_group_offsets(
        Topic(folders.source, "access", group="monitor"),
        make_df(spark, TOPIC_RECORDS.schema, records),
        make_df(spark, GROUP_COMMITS.schema, commits),
    )
    folders.deliver(TOPIC_RECORDS, [*records, record(2, 7)])
    job = topic_lines_job(spark, source, folders.output, folders.checkpoint)
    job.catch_up()
    assert collect_rows(job.read("lines"), "partition_id", "record_offset") == [
        (0, 6),
        (2, 7),
    ]


def test_delimited_file_round_trips_special_characters(spark, tmp_path):
    fragments = [
        "",
        "a",
        "|",
        '"',
        "\\",
        " ",
        "\t",
        "\r",
        "\n",
        "\0",
        "#",
        "\\N",
        "雾",
        "\ufeff",
    ]
    rows = list(
        enumerate(sorted({"".join(parts) for parts in product(fragments, repeat=3)}))
    )
    schema = "id bigint, text string, last bigint"
    path = str(tmp_path / "export")
    make_df(spark, schema, [(*row, 0) for row in rows]).write.options(
        **DELIMITED_OPTIONS
    ).csv(path)
    assert collect_rows(read_delimited(spark, path, schema), "id", "text") == rows


def test_archive_deduplicates_overlapping_increments(spark, tmp_path):
    lines = [
        (seq, seq * DAY_MS // 4, "host", "broken" if seq % 3 == 0 else make_log_line())
        for seq in range(10)
    ]
    for increment in (lines[::2], lines[:7], lines[5:], lines[5:]):
        archive_increment(make_df(spark, ACCESS_LINES.schema, increment), str(tmp_path))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/kind=requests"), "seq") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/kind=quarantine")
    assert collect_rows(quarantine_df, "seq", "raw_line") == [
        (seq, "broken") for seq in (0, 3, 6, 9)
    ]
    assert (tmp_path / "kind=requests" / "arrival_date=1970-01-02").is_dir()


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    def run(name, times):
        store(
            tmp_path / name,
            ACCESS_LINES,
            [(time_ms, time_ms, None, make_log_line()) for time_ms in times],
        )
        edits = [
            {"seq": time_ms, "arrival_ts": 0, "edit_ts": time_ms, "byte_diff": 1}
            for time_ms in times
        ]
        data_dir = store(
            tmp_path / name, EDIT_EVENTS, [*edits, {"seq": -1, "arrival_ts": 0}]
        )
        return (
            collect_rows(
                package_availability_daily(spark, data_dir, f"{tmp_path}/report"),
                "success",
            ),
            collect_rows(
                edit_volume_backfill(spark, data_dir, f"{tmp_path}/edits"), "net_bytes"
            ),
        )

    run("first", [0, DAY_MS])
    assert run("second", [DAY_MS, DAY_MS + 1]) == ([(1,), (2,)], [(1,), (2,)])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/edits/quarantine"), "seq") == [
        (-1,)
    ]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    for package in ("earlier", "later"):
        times = ["01/Jan/1970:00:00:01 GMT", "01/Jan/1970:00:00:31 GMT", "never"]
        lines = [
            (seq, 0, None, make_log_line(package, 500, time))
            for seq, time in enumerate(times)
        ]
        download_log_time_backfill(
            spark, store(tmp_path / package, ACCESS_LINES, lines), f"{tmp_path}/out"
        )
    assert collect_rows(
        read_feeds(spark, f"{tmp_path}/out"), "feed", "package", "time_ms"
    ) == [
        ("alarms", "later", 1_000),
        *(
            (feed, "later", time_ms)
            for feed in ("totals_first", "totals_midpoint")
            for time_ms in (1_000, 31_000)
        ),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "seq", "reason"
    ) == [(2, "bad_time")]


def test_quarantine_counts_every_line(spark, tmp_path):
    store(
        tmp_path,
        ACCESS_LINES,
        [(1, 0, None, make_log_line("Illegal_MSG")), (2, 0, None, None)],
    )
    data_dir = store(
        tmp_path,
        TOKEN_LINES,
        [(1, 0, None, "error 1"), (2, 0, None, "a x"), (3, 0, None, "a y")],
    )
    bad_line_quarantine(spark, data_dir, f"{tmp_path}/out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/line_counts")) == [
        ("access", "malformed", 1),
        ("access", "ok", 1),
        ("tokens", "invalid", 2),
        ("tokens", "ok", 1),
    ]
    assert Path(f"{tmp_path}/out/quarantine/feed=tokens/reason=bad_value").is_dir()


def test_rollup_deduplicates_feed_lines(spark, tmp_path):
    (tmp_path / "feed.json").write_text(
        '{"time":1,"package":"","success":1,"failure":2}\n' * 2
    )
    rollups_df = roll_up_totals_feed(
        spark, f"{tmp_path}/feed.json", f"{tmp_path}/rollups"
    )
    assert collect_rows(rollups_df.filter("grain = 'day'")) == [
        ("day", 0, None, 1, 2, 1, 1),
        ("day", 0, "", 1, 2, 1, 1),
    ]


def test_shared_root_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_broadcast_hint_applies_only_to_small_tables(spark, capsys):
    for max_rows, should_broadcast in [(10, True), (9, False)]:
        broadcast_if_small(spark.range(10), max_rows).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == should_broadcast
