"""Running byte balance per user, derived solely from the published edit totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.formats import parse_tuple
from streamlens.functions.measures import byte_change, sums
from streamlens.functions.text import decode_utf8
from streamlens.operators.windows import EDIT_WINDOW_MS
from streamlens.plans.edits.monitor import EDIT_DELAY_MS, WINDOW_HEADER, publish_totals
from streamlens.plans.ingest.events import read_edit_feed
from streamlens.sources.tables import EDIT_FEED_LINES
from streamlens.sources.topics import Topic
from streamlens.streaming.appends import AppendOnceTable
from streamlens.streaming.batches import create_batch_table_writer
from streamlens.streaming.clock import await_idle, sum_processing_time_windows
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, feed, resolve_unused_output
from streamlens.streaming.upserts import UpsertedTable

BALANCE_SCHEMA = "user_name string, net_bytes bigint"


def edit_ledger_job(
    spark: SparkSession,
    source: str | Topic,
    output: str,
    checkpoint: str,
    *,
    target: Topic | None = None,
) -> StreamJob:
    """Publish the JSON edit feed's processing-time window totals, and maintain ``balances`` from that topic.

    Invalid lines go to ``quarantine``. See ``edit_balances_job`` for the consumer stage. Runs until stopped.
    """
    job = StreamJob(spark, output, checkpoint, has_timers=True)
    target = target or job.topic("edit_totals")
    edits = read_edit_feed(job, source).select(
        "user_name", byte_change().alias("net_bytes")
    )
    publish_totals(
        job,
        sum_processing_time_windows(
            edits, "user_name", EDIT_WINDOW_MS, EDIT_DELAY_MS, job.shards()
        ),
        target,
    )
    job.next_stage()
    _maintain_balances(job, target)
    return job


def edit_balances_job(
    spark: SparkSession, source: Topic, output: str, checkpoint: str
) -> StreamJob:
    """Consume edit totals from a topic and maintain each user's sum in the ``balances`` table.

    Totals are deduplicated by user and window, regardless of redelivery order or delay. The ``entries``
    table stores the totals that were counted. Invalid records go to ``unreadable_records``.
    """
    job = StreamJob(spark, output, checkpoint)
    _maintain_balances(job, source)
    return job


def edit_balance_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    target: Topic | None = None,
) -> DataFrame:
    """Publish the stored edit feed's processing-time totals, wait until idle, and return each user's balance."""
    with feed(
        spark, ReplaySpec(EDIT_FEED_LINES, data_dir, order="seq", deliveries=2)
    ) as edit_feed:
        job = edit_ledger_job(
            spark,
            edit_feed.source,
            resolve_unused_output(spark, output),
            edit_feed.checkpoint,
            target=target,
        )
        job.partitions = edit_feed.partitions
        with job.running(interval_ms=500) as (
            parser_query,
            quarantine_query,
            publisher_query,
            consumer_query,
        ):
            for _ in edit_feed.deliveries():
                parser_query.processAllAvailable()
            quarantine_query.processAllAvailable()
            await_idle(publisher_query)
            # Idle publisher batches write empty files to a file-backed topic, so the consumer would never catch up.
            publisher_query.stop()
            consumer_query.processAllAvailable()
    return job.read("balances")


def _maintain_balances(job: StreamJob, topic: Topic) -> None:
    user_name, net_bytes = parse_tuple(decode_utf8(F.col("payload")))
    records = topic.follow(job.spark, WINDOW_HEADER).withColumns(
        {"user_name": user_name, "net_bytes": net_bytes}
    )
    is_valid = F.col("net_bytes").isNotNull() & F.col("window_start_ms").isNotNull()

    def select_valid_totals(df: DataFrame) -> DataFrame:
        # Use the window start as ``seq`` so a batch checks for duplicates only among the entries of its own windows.
        return df.filter(is_valid).select(
            F.col("window_start_ms").alias("seq"), "user_name", "net_bytes"
        )

    entries_table = AppendOnceTable(
        job, "entries", select_valid_totals(records).schema, ["seq", "user_name"]
    )
    balances_table = UpsertedTable(job, "balances", BALANCE_SCHEMA, ["user_name"])
    write_invalid_records = create_batch_table_writer(
        job, "unreadable_records", f"payload binary, {WINDOW_HEADER}"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_count, invalid_count = batch_df.agg(
            F.count_if(is_valid), F.count_if(~is_valid)
        ).first()
        if invalid_count:
            write_invalid_records(batch_df.filter(~is_valid), batch_id)
        if valid_count:
            balances_table.apply(
                entries_table.append(select_valid_totals(batch_df), batch_id),
                batch_id,
                _add_to_balances,
            )

    job.for_each_batch("balances", records, upsert_batch)


def _add_to_balances(stored: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        stored.unionByName(entries.drop("seq"))
        .groupBy("user_name")
        .agg(*sums("net_bytes"))
    )
