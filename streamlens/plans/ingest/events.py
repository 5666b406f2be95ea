"""Parse token lines and the JSON edit feed into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.edit_feed import parse_edit_feed
from streamlens.operators.tokens import parse_token_lines
from streamlens.session import run_concurrently
from streamlens.sources.tables import EDIT_FEED_LINES, TOKEN_LINES
from streamlens.sources.topics import Topic
from streamlens.streaming.batches import create_batch_table_writer
from streamlens.streaming.job import StreamJob
from streamlens.streaming.replay import ReplaySpec, replay

EDIT_COLUMNS = [
    "seq",
    "arrival_ts",
    "parse_status",
    "user_name",
    "byte_diff",
    "edit_ts",
    "channel",
    "title",
    "is_bot",
]


def token_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each token line into a typed event, flagging invalid lines in ``parse_status``."""
    events = parse_token_lines(TOKEN_LINES.read(spark, data_dir)).withColumnRenamed(
        "arrival_ts", "ts"
    )
    return events.select(
        "seq",
        "producer_id",
        "ts",
        "event_type",
        "event_value",
        "parse_status",
        "is_a",
        "is_b",
    )


def read_edit_feed(job: StreamJob, source: str | Topic) -> DataFrame:
    """Return the valid edits in a stream of JSON lines, and write invalid lines unchanged to ``quarantine``.

    Lines are parsed once into the ``parsed_lines`` staging table, which feeds both outputs.
    """
    lines = job.through_table("parsed_lines", _parse_edit_feed(job, source))
    job.write_table("quarantine", _filter_invalid_lines(lines))
    return _filter_valid_lines(lines)


def edit_feed_job(
    spark: SparkSession, source: str | Topic, output: str, checkpoint: str
) -> StreamJob:
    """Append the JSON edit feed to the typed ``edits`` table, routing invalid lines to ``quarantine``."""
    job = StreamJob(spark, output, checkpoint)
    lines = _parse_edit_feed(job, source)
    write_edits = create_batch_table_writer(
        job, "edits", _filter_valid_lines(lines).schema.toDDL()
    )
    write_quarantine = create_batch_table_writer(
        job, "quarantine", _filter_invalid_lines(lines).schema.toDDL()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        writes = partial(write_edits, _filter_valid_lines(batch), batch_id), partial(
            write_quarantine, _filter_invalid_lines(batch), batch_id
        )
        run_concurrently(batch.sparkSession, *writes)

    job.for_each_batch("edits", lines, process_batch)
    return job


def edit_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the stored edit feed and return both valid and quarantined rows with their parse status."""
    job = replay(
        spark,
        edit_feed_job,
        ReplaySpec(EDIT_FEED_LINES, data_dir),
        output,
        end_input=False,
    )
    return job.read("edits").unionByName(
        job.read("quarantine").drop("raw_line"), allowMissingColumns=True
    )


def _parse_edit_feed(job: StreamJob, source: str | Topic) -> DataFrame:
    lines = parse_edit_feed(job.read_lines(source, EDIT_FEED_LINES))
    return lines.select(
        *EDIT_COLUMNS,
        F.when(F.col("parse_status") != "ok", F.col("raw_line")).alias("raw_line"),
    )


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("parse_status") == "ok").select(*EDIT_COLUMNS)


def _filter_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("parse_status") != "ok").select(
        "seq", "arrival_ts", "parse_status", "raw_line"
    )
