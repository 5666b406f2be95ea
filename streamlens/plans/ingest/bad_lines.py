"""Quarantine and analyze lines that fail to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.access_log import parse_access_lines
from streamlens.operators.templates import learn_templates
from streamlens.operators.tokens import parse_token_lines
from streamlens.sources.sinks import write_table
from streamlens.sources.tables import ACCESS_LINES, TOKEN_LINES
from streamlens.storage import materialize, new_scratch_path


def bad_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid access-log and token lines with their failure reason, so they can be fixed and replayed.

    Writes ``quarantine``, partitioned by feed and reason, and ``line_counts`` per feed and parse status.
    """
    output = output or new_scratch_path(spark, "bad-lines")
    access_lines = ACCESS_LINES.read(spark, data_dir).withColumn(
        "feed", F.lit("access")
    )
    token_lines = TOKEN_LINES.read(spark, data_dir).withColumn("feed", F.lit("tokens"))
    columns = ["feed", "seq", "arrival_ts", "parse_status", "reason", "raw_line"]
    lines = (
        parse_access_lines(access_lines)
        .select(*columns)
        .unionByName(parse_token_lines(token_lines).select(*columns))
    )
    quarantine = write_table(
        lines.filter(F.col("reason").isNotNull()),
        f"{output}/quarantine",
        ["feed", "reason"],
    )

    # Count valid lines as total minus quarantined to avoid reading the raw text a second time.
    ok_status = F.lit("ok").alias("parse_status")
    count_deltas = (
        access_lines.select("feed")
        .union(token_lines.select("feed"))
        .select("feed", ok_status, F.lit(1).alias("lines"))
        .union(quarantine.select("feed", ok_status, F.lit(-1)))
        .union(quarantine.select("feed", "parse_status", F.lit(1)))
    )
    write_table(
        count_deltas.groupBy("feed", "parse_status").agg(F.sum("lines").alias("lines")),
        f"{output}/line_counts",
    )
    return quarantine


def bad_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from invalid access-log lines to show which formats are worth supporting.

    Each invalid line is counted under exactly one reason and template. ``line_share`` is the template's
    fraction of all invalid lines, and the two examples are its first and last line by ``seq``.
    """
    invalid_lines = parse_access_lines(ACCESS_LINES.read(spark, data_dir)).filter(
        F.col("reason").isNotNull()
    )
    templates = materialize(learn_templates(invalid_lines, "reason"))
    return templates.select(
        "reason",
        "template",
        F.col("lines").alias("line_count"),
        (F.col("lines") / templates.agg(F.sum("lines")).scalar()).alias("line_share"),
        F.col("first.seq").alias("first_seq"),
        F.col("first.raw_line").alias("first_example"),
        F.col("last.seq").alias("last_seq"),
        F.col("last.raw_line").alias("last_example"),
    )
