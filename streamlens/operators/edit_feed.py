"""Parse the edit feed's JSON lines into typed edit records."""

from __future__ import annotations

import json
import re
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.columns import with_computed_once

# JSON fields to extract and their required types.
FIELD_TYPES = {
    "user": "STRING",
    "byteDiff": "BIGINT",
    "timestamp": "BIGINT",
    "channel": "STRING",
    "title": "STRING",
    "bot": "BOOLEAN",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_OF_YEAR_9999_MS = 253_402_300_799_999
# Spark's JSON parser caps number length and nesting depth at this value. Shorter lines cannot exceed either cap.
PARSER_LIMIT = 1_000
NESTED_OBJECT = r"[:,\[]\s*\{"


def parse_edit_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into edit columns and a ``parse_status``.

    A line is 'malformed' unless it is exactly one JSON object, and 'invalid' unless that object has a
    non-empty user and a 32-bit byte difference. Only 'ok' rows populate ``user_name``, ``byte_diff``,
    ``edit_ts``, ``channel``, ``title`` and ``is_bot``; the last four are null if missing or invalid.
    """
    user = F.col("_user")
    byte_diff = F.col("_byteDiff").try_cast("int")
    time_ms = F.col("_timestamp")
    status = F.when(
        F.col("_is_object"),
        F.when((user != "") & byte_diff.isNotNull(), "ok").otherwise("invalid"),
    )
    fields = {
        "user_name": user,
        "byte_diff": byte_diff,
        "edit_ts": F.when(
            time_ms.between(0, END_OF_YEAR_9999_MS), F.timestamp_millis(time_ms)
        ),
        "channel": F.col("_channel"),
        "title": F.col("_title"),
        "is_bot": F.col("_bot"),
    }
    return (
        _with_json_fields(lines)
        .withColumn("parse_status", status.otherwise("malformed"))
        .withColumns(
            {
                name: F.when(F.col("parse_status") == "ok", value)
                for name, value in fields.items()
            }
        )
        .select(*lines.columns, "parse_status", *fields)
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    """Add ``_is_object`` and a ``_<field>`` column per field, which is null unless the type matches.

    ``from_json`` alone is too permissive. It ignores content after the first value, so the line is
    parsed as ``[<line>, <sentinel>]``. The sentinel, an object containing the line's hash, is the second
    element only if the line was a single value. ``from_json`` also skips malformed fields, which
    ``json_array_length`` rejects, and coerces any value in a string field, so fields are read as variants.
    """
    line_hash = F.xxhash64("_line").cast("string")
    wrapped = F.concat(
        F.lit("["), "_line", F.lit(',{"_seal":"'), line_hash, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in FIELD_TYPES)
    objects = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", STRICT_JSON_OPTIONS
    )

    edit = F.get("_objects", 0)
    is_object = (
        (F.json_array_length(wrapped) == 2)
        & edit.isNotNull()
        & (F.get("_objects", 1)["_seal"] == line_hash)
    )
    fields = {
        f"_{name}": F.when(
            F.schema_of_variant(edit[name]) == json_type, edit[name].try_cast(json_type)
        )
        for name, json_type in FIELD_TYPES.items()
    }
    lines = lines.withColumn("_line", _normalize_json_line(F.col("raw_line")))
    return with_computed_once(
        with_computed_once(lines, _objects=objects), _is_object=is_object, **fields
    )


def _normalize_json_line(line: Column) -> Column:
    """Rewrite lines that Spark could misparse as flat JSON objects, or null if they are not valid objects.

    This Python fallback only applies to long lines and lines with a nested object, where a duplicate
    key would cause a parse error. All other lines are returned unchanged.
    """

    def flatten_json(text: str) -> str | None:
        def parse_tokens(tokens: list[str]) -> object:
            # Truncate very long integers, which no extracted field can use. ``int`` rejects NaN and Infinity.
            return json.loads(
                "".join(tokens),
                parse_int=lambda digits: int(digits[:30]),
                parse_constant=int,
            )

        try:
            # Validate and discard nested values as they close, to support unlimited nesting depth.
            stack = [[]]
            for token in re.findall(r'(?s)"(?:[^"\\]|\\.)*+"?|[^"\[\]{}]+|.', text):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 2:
                    parse_tokens(stack.pop())
                    stack[-1].append("[]")
            edit = parse_tokens(list(chain(*stack))) if len(stack) == 2 else None
        except ValueError:
            return None
        if not isinstance(edit, dict):
            return None
        return json.dumps(
            {
                name: edit[name]
                for name in FIELD_TYPES
                if isinstance(edit.get(name), str | int)
            }
        )

    def flatten_batch(lines: pa.Array) -> pa.Array:
        non_null_mask = lines.is_valid()
        texts = [
            flatten_json(text.decode(errors="replace"))
            for text in lines.filter(non_null_mask).to_pylist()
        ]
        return pc.replace_with_mask(
            pa.nulls(len(lines), pa.string()),
            non_null_mask,
            pa.array(texts, pa.string()),
        )

    needs_fallback = (F.octet_length(line) > PARSER_LIMIT) | line.rlike(NESTED_OBJECT)
    flattened = F.arrow_udf(flatten_batch, "string")(
        F.when(needs_fallback, line.cast("binary"))
    )
    return F.when(needs_fallback, flattened).otherwise(line)
