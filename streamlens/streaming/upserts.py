"""Merge-on-read tables for streaming upserts, where only changed rows are written.

A table is a list of Parquet directories, called *segments*, in which a later row supersedes an earlier one
with the same key. Each micro-batch adds one segment and then commits the segment list to a new file under
``_versions``, so readers see each batch atomically. Nothing is overwritten or deleted; segments
that the latest version does not reference are no longer needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.sources.sinks import create_empty_df, read_table, write_table
from streamlens.streaming.job import StreamJob
from streamlens.streaming.versions import commit_version, get_latest_version

# Number of recent segments to compact, once the oldest of them has no more rows than the rest combined.
MERGED_AT_ONCE = 8


class UpsertedTable:
    """A job output table with one row per distinct value of ``keys``.

    Segments can be ``sorted_by`` a low-cardinality column that is determined by the keys, such as a date.
    This lets a batch skip row ranges that it cannot affect.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ):
        self._job = job
        self._path = job.path(name)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._order = [sorted_by] if sorted_by else []
        job.declare_table(name, self._schema, read_upserted)

    def apply(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Combine ``changes_df`` with the existing rows for its keys using ``merge``, and upsert. Idempotent per batch."""
        spark = self._job.spark
        batch_name = self._job.batch_name(batch_id)
        version_count, version = get_latest_version(spark, self._path)
        # Collect as strings because Python cannot represent every date that Spark can.
        affected_values = (
            changes_df.select(*(F.col(name).cast("string") for name in self._order))
            .distinct()
            .collect()
        )
        if not affected_values or version.get("batch") == batch_name:
            return
        segments = version.get("segments", [])
        existing_df = _read_segments(spark, self._path, self._schema, segments)
        for name in self._order:
            values = [
                F.lit(row[name]).cast(self._schema[name].dataType)
                for row in affected_values
            ]
            existing_df = existing_df.filter(F.col(name).isin(values))
        existing_df = _get_latest_records(
            existing_df.join(
                changes_df.select(*self._keys).distinct(), self._keys, "left_semi"
            ),
            self._keys,
        )
        segments.append(self._write(merge(existing_df, changes_df)))

        while len(recent_segments := segments[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE:
            if recent_segments[0]["rows"] > sum(
                segment["rows"] for segment in recent_segments[1:]
            ):
                break
            compacted_df = _get_latest_records(
                _read_segments(spark, self._path, self._schema, recent_segments),
                self._keys,
            )
            segments[-MERGED_AT_ONCE:] = [self._write(compacted_df)]
        commit_version(
            spark,
            self._path,
            version_count,
            batch=batch_name,
            keys=self._keys,
            segments=segments,
        )

    def _write(self, rows: DataFrame) -> dict:
        segment_dir = f"segment-{uuid.uuid4().hex}"
        rows = rows.select(*self._schema.names).sortWithinPartitions(
            *self._order, *self._keys
        )
        return {
            "folder": segment_dir,
            "rows": write_table(rows, f"{self._path}/{segment_dir}").count(),
        }


def read_upserted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version of an upserted table."""
    _, version = get_latest_version(spark, path)
    if not version:
        return create_empty_df(spark, schema)
    return _get_latest_records(
        _read_segments(spark, path, schema, version["segments"]), version["keys"]
    ).select(*schema.names)


def _read_segments(
    spark: SparkSession, path: str, schema: StructType, segments: list[dict]
) -> DataFrame:
    segment_dfs = [
        read_table(spark, f"{path}/{segment['folder']}", schema) for segment in segments
    ]
    segment_dfs = segment_dfs or [create_empty_df(spark, schema)]
    return reduce(
        DataFrame.union,
        (
            df.withColumn("_segment", F.lit(index))
            for index, df in enumerate(segment_dfs)
        ),
    )


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, "_segment")]
    return rows.groupBy(*keys).agg(
        *(F.max_by(name, "_segment").alias(name) for name in value_cols)
    )
