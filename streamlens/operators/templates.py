"""Mine recurring templates from unstructured log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.joins import skew_join
from streamlens.storage import materialize

WILDCARD = "<*>"
# Patterns for variable values common to all logs, masked in this order.
MASKS = {
    "<ctl>": r"[\x00-\x1f]+",
    "<time>": (
        r"\d{1,2}/\w{3}/\d{4}(?::\d\d){3}(?: (?:[+-]\d{4}|[A-Z]{3}))?"
        r"|\d{4}[-/]\d\d[-/]\d\d[T ]\d\d:\d\d:\d\d[\d.]*Z?"
    ),
    "<ip>": r"\b\d{1,3}(?:\.\d{1,3}){3}\b|\b(?:[0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}\b",
    "<url>": r'\b[a-z]{2,10}://[^ "]*',
    "<path>": r'(?<=[ "])/++[^ "]+',
    "<num>": r"(?<![\w.])\d[\d.]*+(?!\w)",
}


def learn_templates(
    lines: DataFrame, group_col: str, min_lines: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Cluster lines (``seq``, ``raw_line``) into templates, separately for each value of ``group_col``.

    Known variable patterns are masked, then lines with the same token count are compared. A token is
    kept in the template if it occurs at that position in at least ``min_lines`` and ``min_share`` of those
    lines, or in all of them; otherwise it becomes a wildcard. This follows Vaarandi, "A Data Clustering
    Algorithm for Mining Patterns from Event Logs".

    Each output row has the ``template``, its number of ``lines``, and its ``first`` and ``last`` line by ``seq``.
    """
    example = F.struct("seq", "raw_line")
    masked_lines = materialize(
        lines.groupBy(group_col, _mask_variables(F.col("raw_line")).alias("shape"))
        .agg(
            F.count("*").alias("lines"),
            F.min(example).alias("first"),
            F.max(example).alias("last"),
        )
        .withColumns({"shape_id": F.col("first.seq"), "shape": F.split("shape", " ")})
        .withColumn("length", F.size("shape"))
    )
    tokens = masked_lines.select(
        group_col,
        "length",
        "shape_id",
        "lines",
        F.posexplode("shape").alias("position", "word"),
    )
    token_keys = [group_col, "length", "position", "word"]
    line_counts = masked_lines.groupBy(group_col, "length").agg(
        F.sum("lines").alias("peers")
    )
    constant_tokens = (
        skew_join(
            tokens.groupBy(*token_keys).agg(F.sum("lines").alias("support")),
            line_counts,
            [group_col, "length"],
        )
        .filter(
            F.col("support")
            >= F.least(
                "peers", F.greatest(F.lit(min_lines), F.col("peers") * min_share)
            )
        )
        .select(*token_keys, F.col("word").alias("constant"))
    )
    indexed_token = F.struct(
        "position", F.coalesce("constant", F.lit(WILDCARD)).alias("word")
    )
    template = F.array_join(F.sort_array(F.collect_list(indexed_token))["word"], " ")
    templates = (
        skew_join(tokens, constant_tokens, token_keys, "left")
        .groupBy("shape_id")
        .agg(F.regexp_replace(template, r"<\*> (?=<\*>)", "").alias("template"))
    )
    return (
        masked_lines.join(templates, "shape_id")
        .groupBy(group_col, "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _mask_variables(line: Column) -> Column:
    # Two consecutive quoted fields are the referrer and user agent, whose contents do not identify the log format.
    line = F.regexp_replace(line, r'"[^" ]*" "[^"]*', '"<referrer>" "<agent>')
    for mask, pattern in MASKS.items():
        line = F.regexp_replace(line, pattern, mask)
    return F.coalesce(F.regexp_replace(line, r"\A *\z", "<blank>"), F.lit("<null>"))
