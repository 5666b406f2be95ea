"""Parse token lines, such as ``a 17``, into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import parse_strict_int

# Event type assigned to lines that fail to parse.
BAD_LINE_TYPE = "error"


def parse_token_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into ``event_type``, ``event_value``, ``parse_status`` and ``reason``.

    Unparseable lines are kept as ``BAD_LINE_TYPE`` events with value 0, so the events around them are not
    treated as consecutive. ``is_a`` and ``is_b`` flag the two event types that the sequence jobs match on.
    """
    tokens = F.col("_pieces")
    value = F.col("_value")
    reason = F.col("reason")
    parse_error = (
        F.when(F.col("raw_line").isNull(), "null_line")
        .when(F.size(tokens) != 2, "piece_count")
        .when(value.isNull(), "bad_value")
    )
    is_valid = reason.isNull()
    return (
        lines.withColumn("_pieces", F.split(F.rtrim("raw_line"), " ", 3))
        .withColumn("_value", parse_strict_int(F.get(tokens, 1)))
        .withColumn("reason", parse_error)
        .select(
            *lines.columns,
            F.when(is_valid, "ok")
            .when(reason == "bad_value", "invalid")
            .otherwise("malformed")
            .alias("parse_status"),
            reason,
            F.when(is_valid, F.get(tokens, 0))
            .otherwise(BAD_LINE_TYPE)
            .alias("event_type"),
            F.when(is_valid, value).otherwise(0).alias("event_value"),
        )
        .withColumns(
            {"is_a": F.col("event_type") == "a", "is_b": F.col("event_type") == "b"}
        )
    )
