"""Add expensive columns to a DataFrame without repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, so filtering on a
    parser's result would parse each line many times. A single-row generator acts as an optimization
    barrier while still supporting whole-stage code generation.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))
