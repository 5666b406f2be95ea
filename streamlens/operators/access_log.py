"""Parse raw access-log lines into typed download requests.

Lines have the following format and are split into segments on double quotes::

    client - - [29/Feb/2024:15:40:05 +0800] "GET /dl/app-3.9.1.apk HTTP/1.1" 200 512 "referrer" "agent"

Parsing uses only column expressions, so it works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import (
    strip_trailing,
    first_field,
    second_field,
    parse_strict_int,
    trim_blanks,
)
from streamlens.functions.times import parse_log_time
from streamlens.operators.columns import with_computed_once

# The package name assigned to unparseable lines, and the only HTTP status that counts as a success.
BAD_LINE_PACKAGE = "Illegal_MSG"
SUCCESS_STATUS = 200


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add its fields as columns. Bad lines are flagged, never dropped.

    ``parse_status`` is 'ok', 'malformed' (does not match the log format) or 'invalid' (matches the format
    but has an unparseable field), and ``reason`` gives the first parse error. A bad line has the package
    ``BAD_LINE_PACKAGE`` and counts as neither a ``success`` nor a ``failure``. Valid lines also have
    ``client``, ``time_text``, ``http_method``, ``request_path``, ``status_code``, ``body_bytes``,
    ``referrer`` and ``agent``.
    """
    return (
        lines.withColumn("_segments", F.split("raw_line", '"', 4))
        .withColumns(_segments())
        .transform(with_computed_once, **_fields_to_validate())
        .transform(with_computed_once, reason=_first_parse_error())
        .select(*lines.columns, *_output_columns())
    )


def readable_requests(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those whose ``parse_status`` is 'ok'."""
    return parse_access_lines(lines).filter(F.col("reason").isNull())


def with_log_time(requests: DataFrame) -> DataFrame:
    """Add ``log_ts``, the event time of each parsed line, or null if it cannot be parsed.

    There is no fallback to processing time: during a replay, one such row would advance the watermark and
    make all remaining rows late.
    """
    return with_computed_once(requests, log_ts=_log_time())


def timed_requests(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those with a non-null ``log_ts``."""
    return with_log_time(parse_access_lines(lines)).filter(F.col("log_ts").isNotNull())


# Cache the column expressions, since building them takes many JVM calls.
@cache
def _segments() -> dict[str, Column]:
    origin, request, response, trailer = (F.get("_segments", i) for i in range(4))
    return {
        "_origin": trim_blanks(origin),
        "_request": trim_blanks(request),
        "_response": trim_blanks(response),
        "_trailer": F.coalesce(trailer, F.lit("")),
    }


@cache
def _fields_to_validate() -> dict[str, Column]:
    return {
        "_bracketed": second_field(F.col("_origin"), "["),
        "request_path": second_field(F.col("_request"), " "),
        "status_code": parse_strict_int(first_field("_response", " ")),
    }


@cache
def _first_parse_error() -> Column:
    path = F.col("request_path")
    return (
        F.when(F.col("raw_line").isNull(), "null_line")
        .when(~F.col("_trailer").rlike('[^"]'), "few_segments")
        .when(F.coalesce("_bracketed", F.lit("")) == "", "no_time")
        .when(path.isNull(), "no_path")
        .when((path != "") & (strip_trailing(path, "/") == ""), "no_package")
        .when(F.col("status_code").isNull(), "bad_status")
    )


@cache
def _output_columns() -> list[Column]:
    reason, path, raw_time, trailer = map(
        F.col, ["reason", "request_path", "_bracketed", "_trailer"]
    )
    is_valid = reason.isNull()
    is_malformed = reason.isin("null_line", "few_segments")
    is_success = F.col("status_code") == SUCCESS_STATUS
    body_bytes = second_field(F.col("_response"), " ")
    return [
        F.when(is_valid, "ok")
        .when(is_malformed, "malformed")
        .otherwise("invalid")
        .alias("parse_status"),
        reason,
        F.when(is_valid, F.substring_index(strip_trailing(path, "/"), "/", -1))
        .otherwise(BAD_LINE_PACKAGE)
        .alias("package"),
        (is_valid & is_success).cast("long").alias("success"),
        (is_valid & ~is_success).cast("long").alias("failure"),
        first_field("_origin", " ").alias("client"),
        F.when(is_valid, F.substring(raw_time, 1, F.length(raw_time) - 1)).alias(
            "time_text"
        ),
        first_field("_request", " ").alias("http_method"),
        path,
        F.col("status_code"),
        F.when(body_bytes.rlike(r"\A[0-9]{1,18}\z"), body_bytes.try_cast("long")).alias(
            "body_bytes"
        ),
        first_field(trailer, '"').alias("referrer"),
        F.get(F.split(strip_trailing(trailer, '"'), '"', 4), 2).alias("agent"),
    ]


@cache
def _log_time() -> Column:
    return parse_log_time(F.col("time_text"))
