"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from streamlens.llm.arrays import chunk_slices
from streamlens.llm.workspace import Workspace, ship_library

# monotonically_increasing_id() stores the row number in these low bits and the partition id in the upper bits.
ROW_NUMBER_BITS = 33


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(name, F.lit(""))


def text_digest(name: str = "text") -> Column:
    return F.unhex(F.sha2(text_or_empty(name), 256))


def row_digest() -> Column:
    """Return a SHA-256 digest over all columns, so identical rows have the same digest."""
    json_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return F.unhex(F.sha2(F.to_json(F.struct("*"), json_options), 256))


def deduplicate_texts(docs: DataFrame, work: Workspace) -> DataFrame:
    """Return each distinct ``text`` with its ``copies`` count, minimum ``doc_id``, ``digest`` and ``text_id``.

    Partial aggregation merges duplicates before the shuffle, so they cause no skew. Working on distinct
    texts also makes an operator robust to null or duplicate ids.
    """
    aggregates = (
        F.any_value(text_or_empty()).alias("text"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
    )
    texts = docs.groupBy(text_digest().alias("digest")).agg(*aggregates)
    return work.store_bucketed(
        texts.withColumn("text_id", F.monotonically_increasing_id()), "digest"
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a narrow DataFrame to the output of ``deduplicate_texts`` on ``text_id`` without shuffling the text."""
    return df.join(texts.select("text_id", "digest"), "text_id").join(
        texts.drop("text_id"), "digest"
    )


def pack_docs(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct to avoid name collisions with the added ``columns``."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_docs(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``doc`` struct and append ``result_cols``, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def join_by_text_digest(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Pack the documents and left join them to ``annotations_df`` on the text ``digest``."""
    return pack_docs(docs, digest=text_digest()).join(annotations_df, "digest", "left")


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Apply ``compute`` to ``inputs`` in chunks and add the resulting columns. The first input must be the text."""
    ship_library(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_outputs = [
            compute(*(column[chunk_slice] for column in columns))
            for chunk_slice in chunk_slices(columns[0])
        ]
        results = [
            pa.concat_arrays([pa.array(chunk, field.type) for chunk in field_chunks])
            for field, field_chunks in zip(arrow_fields, zip(*chunk_outputs))
        ]
        return pa.StructArray.from_arrays(results, fields=arrow_fields)

    # Wrap the UDF in a generator so it is evaluated once per row, even if multiple filters use its result.
    return df.drop(*fields.names).select(
        "*", F.inline(F.array(F.arrow_udf(compute_in_chunks, fields)(*inputs)))
    )


def map_sorted_partitions(
    df: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    key: str,
    *sort_cols: str,
) -> DataFrame:
    """Repartition by ``key``, sort each partition by ``key`` and ``sort_cols``, and stream it through ``function``."""
    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(function, schema)
    )


def with_global_position(
    df: DataFrame, order: Sequence[str | Column], work: Workspace
) -> tuple[DataFrame, int]:
    """Sort and materialize the rows, returning them with a zero-based ``position`` column, plus the row count.

    Each range partition of the sort numbers its own rows, so only one count per partition is collected.
    """
    sorted_df = work.store(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", ROW_NUMBER_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return (
        sorted_df.withColumn(
            "position", partition_offset + F.col("position") % (1 << ROW_NUMBER_BITS)
        ),
        offsets[-1],
    )
