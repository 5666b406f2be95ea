"""Skew-tolerant window operations for event sequences that are too large for one task.

A window partitioned by ``keys`` sends each key to a single task, or the whole table if there are no
keys. These operators instead range-partition rows by ``keys`` and then ``order`` into slices of roughly
equal size, so a hot key or a burst of equal timestamps can span many slices. Slice boundaries come
from a small sample and affect only the distribution of work, never the result.

``keys`` and ``order`` may be integer, timestamp, string or binary columns. Nulls compare equal and
sort first. Together these columns must uniquely identify a row, and the input must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from streamlens.session import partitions_for, shuffle_partitions

SLICE_COLUMN = "_slice"
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 8
# Slice boundaries are serialized with every task, so very large clusters use fewer slices per partition.
MANY_SLICES = 32_768

_IS_BOUNDARY_COLUMN = "_is_cut"


def with_next_row(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add ``next``, a struct of the non-key columns of the key's next row, or null for its last row.

    Each slice boundary is an actual row. Replicating that row to the previous slice lets every row
    find its successor in a single shuffle. If ``distinct`` is set, rows are deduplicated first.
    """
    source_slice = F.col("_home")
    target_slices = F.when(
        F.col(_IS_BOUNDARY_COLUMN), F.array(source_slice, source_slice - 1)
    ).otherwise(F.array(source_slice))
    sliced_df, num_partitions = _with_slices(df, [*keys, *order], distinct)
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        sliced_df.withColumnRenamed(SLICE_COLUMN, "_home")
        .withColumn(SLICE_COLUMN, F.explode(target_slices))
        .repartitionById(num_partitions, F.col(SLICE_COLUMN))
        .withColumn(
            "next",
            F.lead(values).over(
                Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order)
            ),
        )
        .filter(F.col(SLICE_COLUMN) == source_slice)
        .select(*df.columns, "next")
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the maximum non-null ``value`` over the key's preceding rows, and ``SLICE_COLUMN``.

    If the rows are known to be evenly distributed, pass ``slices`` to skip boundary sampling. It must be
    a low-cardinality integer, such as a day number, that is non-decreasing in sort order.
    """
    return _with_running_extreme(
        df, output_col, value, order, keys, forwards=True, slices=slices
    )


def with_following_min(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the minimum non-null ``value`` over the key's following rows, and ``SLICE_COLUMN``.

    Pass ``when(condition, struct(*order, ...))`` as the value to find the next row that matches a condition.
    """
    return _with_running_extreme(df, output_col, value, order, keys, forwards=False)


def _with_running_extreme(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str],
    forwards: bool,
    slices: Column | None = None,
) -> DataFrame:
    """Compute a running max or min per slice and combine it with the carry-over from previously scanned slices.

    Only one key can span a slice boundary, so the carry-over is one row per slice regardless of data size.
    """
    if slices is None:
        sliced_df, num_partitions = _with_slices(df, [*keys, *order])
    else:
        sliced_df = df.withColumn(SLICE_COLUMN, slices)
        num_partitions = shuffle_partitions(df.sparkSession)
    agg_fn, combine_fn, sort_fn = (
        (F.max, F.greatest, F.asc) if forwards else (F.min, F.least, F.desc)
    )
    frame = (Window.unboundedPreceding, -1)
    values_df = sliced_df.withColumn("_value", value)

    slice_extreme = agg_fn(
        F.when(F.col("_value").isNotNull(), F.struct(*keys, "_value"))
    )
    cross_slice_window = Window.orderBy(sort_fn(SLICE_COLUMN)).rowsBetween(*frame)
    extremes_df = values_df.groupBy(SLICE_COLUMN).agg(slice_extreme.alias("_edge"))
    carry_df = extremes_df.select(
        SLICE_COLUMN, agg_fn("_edge").over(cross_slice_window).alias("_carry")
    )

    same_key = F.lit(True)
    for key in keys:
        same_key &= F.col("_carry")[key].eqNullSafe(F.col(key))
    slice_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(*map(sort_fn, order))
        .rowsBetween(*frame)
    )
    return (
        values_df.repartitionById(num_partitions, F.col(SLICE_COLUMN))
        .withColumn("_inside", agg_fn("_value").over(slice_window))
        .join(F.broadcast(carry_df), SLICE_COLUMN, "left")
        .select(
            *df.columns,
            SLICE_COLUMN,
            combine_fn("_inside", F.when(same_key, F.col("_carry._value"))).alias(
                output_col
            ),
        )
    )


def _with_slices(
    df: DataFrame, columns: Sequence[str], distinct: bool = False
) -> tuple[DataFrame, int]:
    """Return the rows with slice IDs, and the number of partitions to distribute the slices over round-robin.

    A row's slice ID is the number of boundaries at or before it. Each binary search step determines one
    bit of the ID and receives only the boundaries it could probe, so the plan contains each boundary once.
    """
    row_count = df.count()
    num_partitions = partitions_for(df.sparkSession, row_count)
    num_slices = max(
        num_partitions, min(num_partitions * SLICES_PER_PARTITION, MANY_SLICES)
    )
    sort_key = _sort_key(df, columns).alias("_at")
    sample = df.select(sort_key).sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )
    boundaries = _sorted_keys_as_json(sample)[::SAMPLES_PER_SLICE]
    boundaries_type = ArrayType(sample.schema[0].dataType)

    initial_cols = F.lit(0).alias(SLICE_COLUMN), F.lit(False).alias(_IS_BOUNDARY_COLUMN)
    search_step = {
        SLICE_COLUMN: F.expr(f"2 * {SLICE_COLUMN} + if(_probe <= _at, 1, 0)"),
        _IS_BOUNDARY_COLUMN: F.expr(f"{_IS_BOUNDARY_COLUMN} OR _probe <=> _at"),
    }
    sliced_df = (df.distinct() if distinct else df).select("*", sort_key, *initial_cols)
    for bit in reversed(range(len(boundaries).bit_length())):
        probes = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            boundaries_type,
        )
        sliced_df = sliced_df.withColumn(
            "_probe", F.get(probes, SLICE_COLUMN)
        ).withColumns(search_step)
    return (
        sliced_df.select(*df.columns, SLICE_COLUMN, _IS_BOUNDARY_COLUMN),
        num_partitions,
    )


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct that preserves the sort order of ``columns`` and round-trips through JSON losslessly."""
    dtypes = dict(df.dtypes)
    encoders = {
        "timestamp": F.unix_micros,
        "string": lambda name: F.col(name).cast("binary"),
    }
    return F.struct(
        *(encoders.get(dtypes[name], F.col)(name).alias(name) for name in columns)
    )


def _sorted_keys_as_json(sample: DataFrame) -> list[str]:
    """Collect the distinct sort keys in order, as JSON. The sample scales with cluster size, not data size."""
    keys_by_json = dict(sample.select(F.to_json("_at"), "_at").collect())
    return sorted(
        keys_by_json,
        key=lambda key_json: [
            (value is not None, value) for value in keys_by_json[key_json]
        ],
    )
