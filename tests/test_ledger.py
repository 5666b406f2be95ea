"""Tests for balances computed from published edit totals. All user names are synthetic."""

import json

from pyspark.sql import functions as F

from streamlens.plans.edits.ledger import edit_balance_ledger, edit_balances_job
from streamlens.plans.edits.monitor import WINDOW_HEADER
from streamlens.sources.tables import EDIT_FEED_LINES, Table
from streamlens.sources.topics import Topic, to_kafka, with_headers
from tests.support import make_df, collect_rows, store

PUBLISHED = Table(
    "published", f"topic string, record_key binary, payload binary, {WINDOW_HEADER}"
)
NAMES = [
    "a,1)",
    "(a",
    "a ",
    "A",
    "two\nlines\r",
    "名前",
    "null",
    *(f"nul\0{i}" for i in range(100)),
]


def test_user_names_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    edits = [
        (name, diff) for diff in (2**31 - 1, 2**31 - 1, -5) for name in NAMES
    ] + [("even", 4), ("even", -4)]
    lines = [json.dumps({"user": name, "byteDiff": diff}) for name, diff in edits] + [
        "no edit"
    ]
    data_dir = store(
        tmp_path / "data",
        EDIT_FEED_LINES,
        [(seq, -seq, line) for seq, line in enumerate(lines)],
    )
    target = Topic(f"{tmp_path}/broker", "totals")
    balances_df = edit_balance_ledger(spark, data_dir, f"{tmp_path}/out", target=target)
    assert dict(collect_rows(balances_df)) == dict.fromkeys(NAMES, 2**32 - 7) | {
        "even": 0
    }
    assert set(collect_rows(target.published(spark), "topic", "record_key")) == {
        ("totals", None)
    }
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "raw_line"
    ) == [("no edit",)]


def test_totals_are_deduplicated_regardless_of_arrival_order(spark, folders, tmp_path):
    def consume(*records):
        folders.deliver(PUBLISHED, [("source", None, *record) for record in records])
        job = edit_balances_job(
            spark, Topic(str(tmp_path), "source"), folders.output, folders.checkpoint
        )
        job.catch_up()
        return job

    job = consume(
        (b"(u,5)", 6_000), (b"(u,5)", 6_000), (b"(u,5)", 9_000), (b"(v,-1)", 9_000)
    )
    assert collect_rows(job.read("balances")) == [("u", 10), ("v", -1)]
    job = consume(
        (b"(u,5)", 6_000),
        (b"(u,5)", 3_000),
        (b"(w,0)", 6_000),
        (b"(u,x)", 0),
        (b"(u,1)", None),
        (None, 0),
    )
    assert collect_rows(job.read("balances")) == [("u", 15), ("v", -1), ("w", 0)]
    assert collect_rows(job.read("unreadable_records")) == [
        (None, 0),
        (b"(u,1)", None),
        (b"(u,x)", 0),
    ]


def test_headers_round_trip_through_kafka_messages(spark):
    records_df = make_df(
        spark,
        PUBLISHED.schema,
        [("t", None, b"(u,1)", -3_000), ("t", None, b"(u,2)", None)],
    )
    messages_df = to_kafka(records_df).withColumn("topic", F.lit("t"))
    assert collect_rows(with_headers(messages_df, WINDOW_HEADER)) == collect_rows(
        records_df
    )
    assert collect_rows(with_headers(messages_df, "absent int"), "absent") == [
        (None,),
        (None,),
    ]
