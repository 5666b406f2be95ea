"""Strict parsing helpers for raw text. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_blanks(text: Column) -> Column:
    """Remove spaces and control characters from both ends.

    ``trim`` removes only spaces but is much faster, so the regex is a fallback for values that still need trimming.
    """
    trimmed = F.trim(text)
    last_byte = F.substring(trimmed.cast("binary"), -1, 1)
    is_clean = (trimmed >= "!") & (last_byte >= F.lit(b"!"))
    return F.when(is_clean, trimmed).otherwise(
        F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)
    )


def strip_trailing(text: Column, separator: str) -> Column:
    """Remove trailing separators, checking for one first because most values have none."""
    return F.when(text.endswith(separator), F.rtrim(text, F.lit(separator))).otherwise(
        text
    )


def first_field(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, 1)


def second_field(text: Column, separator: str) -> Column:
    """Return the second delimited field, or null if there is no separator."""
    field = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    return F.when(text.contains(separator), field)


def parse_strict_int(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits, allowing no surrounding characters."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))
