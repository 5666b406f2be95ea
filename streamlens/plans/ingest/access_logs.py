"""Parse raw access logs into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.functions.times import ms_between, utc_date
from streamlens.operators.access_log import parse_access_lines, with_log_time
from streamlens.sources.sinks import append_new_rows, read_table
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import new_scratch_path

REQUEST_SCHEMA = (
    "seq bigint, arrival_ts timestamp, arrival_date date, edge_host string, client string, http_method string,"
    " request_path string, package string, status_code int, body_bytes bigint, referrer string, agent string"
)


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package, outcome flags and parse status of each access-log line."""
    return parse_access_lines(ACCESS_LINES.read(spark, data_dir)).select(
        "seq",
        F.col("arrival_ts").alias("ts"),
        "package",
        "success",
        "failure",
        "parse_status",
    )


def log_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time and ingestion lag of each access-log line."""
    return with_log_time(parse_access_lines(ACCESS_LINES.read(spark, data_dir))).select(
        "seq", "time_text", "log_ts", ms_between("log_ts", "arrival_ts").alias("lag_ms")
    )


def archive_increment(lines: DataFrame, output: str) -> None:
    """Add access-log lines to the table ``<output>/kind=requests`` or, if bad, to ``<output>/kind=quarantine``.

    Both are divided by date and written in one pass. Only bad lines keep their ``raw_line``.
    A line whose ``seq`` is already there is skipped, so increments may overlap or be loaded again.
    """
    lines_with_date = lines.withColumn("arrival_date", utc_date("arrival_ts"))
    min_seq, max_seq, min_date, max_date = lines_with_date.agg(
        F.min("seq"), F.max("seq"), F.min("arrival_date"), F.max("arrival_date")
    ).first()
    if min_seq is None:
        return
    overlap_filter = F.col("seq").between(min_seq, max_seq) & F.col(
        "arrival_date"
    ).between(min_date, max_date)

    is_valid = F.col("reason").isNull()
    rows = parse_access_lines(lines_with_date).select(
        F.when(is_valid, "requests").otherwise("quarantine").alias("kind"),
        *StructType.fromDDL(REQUEST_SCHEMA).names,
        "parse_status",
        "reason",
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
    )
    append_new_rows(rows, output, ["seq"], overlap_filter, ["kind", "arrival_date"])


def access_request_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stored access logs into a date-partitioned request table for later investigation.

    The logs are loaded in two increments, split by ``seq``. The second is then reloaded to simulate
    a scheduler retry, which must leave the table unchanged.
    """
    output = output or new_scratch_path(spark, "request-archive")
    lines = ACCESS_LINES.read(spark, data_dir)
    min_seq, max_seq = lines.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is not None:
        is_first_half = F.col("seq") <= (min_seq + max_seq) // 2
        for increment_filter in (is_first_half, ~is_first_half, ~is_first_half):
            archive_increment(lines.filter(increment_filter), output)
    return read_table(
        spark, f"{output}/kind=requests", StructType.fromDDL(REQUEST_SCHEMA)
    )
