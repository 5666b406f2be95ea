"""Text serialization formats for the results that the monitors publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemas of the published JSON objects.
TOTALS_JSON_SCHEMA = "time bigint, package string, success bigint, failure bigint"
ALARM_JSON_SCHEMA = "time bigint, package string, failureRate double"


def totals_json(time_ms: Column) -> Column:
    """A window's totals, such as ``{"time":1000,"package":"p","success":1,"failure":2}``."""
    return F.to_json(F.struct(time_ms.alias("time"), "package", "success", "failure"))


def alarm_json(truncate_rate: bool = False) -> Column:
    """An alarm, such as ``{"time":5250,"package":"p","failureRate":0.8}``.

    ``truncate_rate`` serves consumers that expect only 0 or 1.
    """
    rate = F.col("failure_rate_trunc" if truncate_rate else "failure_rate")
    return F.to_json(
        F.struct(F.col("time_ms").alias("time"), "package", rate.alias("failureRate"))
    )


def format_tuple(*columns: str) -> Column:
    """Format columns as a tuple string such as ``(Lumo,-7)``, unescaped, with ``null`` for missing values."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in columns]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))


def parse_tuple(text: Column) -> tuple[Column, Column]:
    """Parse ``(Lumo,-7)`` into a name and number, splitting at the last comma. Malformed input gives a null number."""
    name, number = (
        F.regexp_extract(text, r"(?s)\A\((.*),(-?\d+)\)\z", group) for group in (1, 2)
    )
    return name, number.try_cast("long")


def match_label(first_value: Column, second_value: Column) -> Column:
    """Build the label for an 'a' event followed by a 'b' event, such as ``a-1b10``."""
    return F.concat(
        F.lit("a"), first_value.cast("string"), F.lit("b"), second_value.cast("string")
    )
