"""Time arithmetic on epoch milliseconds, so that no result depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark's watermark starts at the epoch and treats any earlier row as late. Streams therefore use a
# copy of the event time in this column, shifted forward by a whole number of weeks (about 38,000 years).
STREAM_TIME = "stream_time"
STREAM_OFFSET_MS = 2_000_000 * 7 * DAY_MS

# Month abbreviations and the access log timestamp format, such as 29/Feb/2024:12:30:00 +0800.
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
LOG_TIME_PATTERN = (
    r"\A\d\d/[A-Za-z]{3}/(?!0000)\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r" (?:GMT|UTC|[+-](?:(?:0\d|1[0-7])[0-5]\d|1800))\z"
)


def floor_to(number: Column, step: Column | int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact 64-bit integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def period_start(time: Column | str, length_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned period that contains ``time``."""
    return F.timestamp_millis(floor_to(F.unix_millis(time), length_ms))


def add_ms(time: Column | str, delta_ms: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(delta_ms).cast("long") * 1000)


def stream_time(time: Column | str) -> Column:
    return F.timestamp_micros(
        F.try_add(F.unix_micros(time), F.lit(STREAM_OFFSET_MS * 1000))
    )


def from_stream_time(shifted_time: Column | str) -> Column:
    """Convert a timestamp shifted by ``stream_time`` back to event time."""
    return add_ms(shifted_time, -STREAM_OFFSET_MS)


def stream_window(
    length_ms: int, slide_ms: int | None = None, over: str = STREAM_TIME
) -> Column:
    """Build a Spark time window on stream time, offset so that it is epoch-aligned in the original event time."""
    slide_ms = slide_ms or length_ms
    return F.window(
        over,
        *(
            f"{ms} milliseconds"
            for ms in (length_ms, slide_ms, STREAM_OFFSET_MS % slide_ms)
        ),
    )


def ms_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        integer_divide(floor_to(F.unix_millis(time), DAY_MS), DAY_MS).cast("int")
    )


def parse_log_time(text: Column) -> Column:
    """Parse an access log timestamp, returning null if it is malformed or the date does not exist.

    The format is fixed-width, so fields are extracted by position. This is stricter than a datetime
    pattern and avoids the cost of an exception for each invalid value.
    """
    ascii_bytes = text.cast("binary")

    def read_str(position: int, length: int = 2) -> Column:
        return F.substring(ascii_bytes, position, length).cast("string")

    def read_int(position: int) -> Column:
        return read_str(position).try_cast("int")

    month = F.find_in_set(F.lower(read_str(4, 3)), F.lit(MONTHS))
    date = F.concat_ws("-", read_str(8, 4), month.cast("string"), read_str(1)).try_cast(
        "date"
    )
    local_seconds = (
        F.unix_date(date).cast("long") * 86_400
        + read_int(13) * 3_600
        + read_int(16) * 60
        + read_int(19)
    )
    offset = read_int(23) * 3_600 + read_int(25) * 60
    offset_seconds = (
        F.when(text.contains("+"), offset)
        .when(text.contains("-"), -offset)
        .otherwise(0)
    )
    return F.when(
        text.rlike(LOG_TIME_PATTERN),
        F.timestamp_seconds(local_seconds - offset_seconds),
    )
