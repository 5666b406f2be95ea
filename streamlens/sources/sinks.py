"""Writers and readers for Parquet tables and text output."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from streamlens.storage import SharedPath

# Pipe-delimited files without a header. Fields are quoted only when needed, and whitespace is preserved.
DELIMITED_OPTIONS = {
    "sep": "|",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Pipe writes up to this size (PIPE_BUF) are atomic, so lines from different workers do not interleave.
CONSOLE_BLOCK_BYTES = 4096


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in ``schema`` column order, or return an empty DataFrame if the path does not exist."""
    if not SharedPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name.replace('`', '``')}`" for name in schema.names))
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write a Parquet table and read it back. Fails if the table already exists, unless ``replace`` is set."""
    writer = rows.write.mode("overwrite" if replace else "error").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    writer = (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def append_new_rows(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    overlap_filter: Column,
    partition_by: Sequence[str] = (),
) -> None:
    """Append only rows whose keys are not already in the table, making the load idempotent.

    ``overlap_filter`` selects the existing rows that could match a new row. It is pushed down to the
    scan and usually matches nothing, in which case the anti join is skipped.
    """
    if SharedPath(rows.sparkSession, path).exists():
        existing_keys = (
            read_table(rows.sparkSession, path, rows.schema)
            .filter(overlap_filter)
            .select(*keys)
        )
        if not existing_keys.isEmpty():
            rows = rows.join(existing_keys, list(keys), "left_anti").select(
                *rows.columns
            )
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_lines(
    rows: DataFrame, line: Column, path: str, replace: bool = False
) -> None:
    """Write a directory of text files with one line per row."""
    rows.select(line).write.mode("overwrite" if replace else "error").text(path)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read pipe-delimited files. Null and empty strings are indistinguishable; both are read as empty strings."""
    # Only string columns can contain line breaks. Without them, multiLine is off and files stay splittable.
    has_string_columns = any(
        field.dataType == StringType() for field in StructType.fromDDL(schema)
    )
    return (
        spark.read.schema(schema)
        .options(**DELIMITED_OPTIONS, multiLine=has_string_columns, mode="FAILFAST")
        .csv(path)
        .fillna("")
    )


def print_lines(rows: DataFrame, line: Column) -> None:
    """Print one line per row to the stdout of the worker that processes it."""

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "\n".join([*batch.column(0).to_pylist(), ""]).encode()
            start = 0
            while start < len(text):
                end = (
                    max(
                        text.rfind(b"\n", start, start + CONSOLE_BLOCK_BYTES),
                        text.find(b"\n", start),
                    )
                    + 1
                )
                sys.stdout.buffer.write(text[start:end])
                sys.stdout.buffer.flush()
                start = end
        yield from ()

    rows.select(line).mapInArrow(print_batches, "line string").write.format(
        "noop"
    ).mode("append").save()
