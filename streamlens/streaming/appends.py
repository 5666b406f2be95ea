"""Append-only streaming tables that deduplicate rows without a full table scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.sources.sinks import read_table, write_table
from streamlens.sources.topics import OFFSET_BITS
from streamlens.streaming.job import StreamJob
from streamlens.streaming.versions import commit_version, get_latest_version

# Maximum spans of equal length before compaction, and maximum ranges in one scan filter.
SPANS_PER_LENGTH, MAX_RANGES = 8, 64


class AppendOnceTable:
    """A job's Parquet output table, deduplicated by ``keys``. Rows with equal keys must have the same ``seq``.

    Each micro-batch writes one ``part``. The version metadata indexes *spans* of consecutive parts by their
    min/max ``seq`` per topic partition, and a batch scans only the spans that overlap its own ranges. Older
    spans are compacted into longer ones, so the index grows logarithmically with the number of batches.
    """

    def __init__(
        self, job: StreamJob, name: str, schema: StructType, keys: Sequence[str]
    ):
        self._job = job
        self._path = job.path(name)
        self._schema = schema
        self._keys = list(keys)
        job.declare_table(name, schema)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows not already in the table. A retried batch returns the same rows."""
        spark = self._job.spark
        batch_name = self._job.batch_name(batch_id)
        version_count, metadata = get_latest_version(spark, self._path)
        partition = F.shiftright("seq", OFFSET_BITS).cast("string")
        ranges = {
            partition_id: bounds
            for partition_id, *bounds in rows.groupBy(partition)
            .agg(F.min("seq"), F.max("seq"))
            .collect()
        }
        if metadata.get("batch") == batch_name:
            return read_table(spark, self._part(version_count - 1), self._schema)
        if not ranges:
            return rows

        spans = metadata.get("spans", [])
        part_paths = []
        overlaps = []
        for span in spans:
            if span_overlaps := _intersect_ranges(span["ranges"], ranges):
                part_paths += map(
                    self._part, range(span["first"], span["first"] + span["length"])
                )
                overlaps += span_overlaps
        if part_paths:
            existing_rows = (
                spark.read.schema(self._schema)
                .parquet(*part_paths)
                .filter(_seq_in_ranges(overlaps))
            )
            rows = rows.join(existing_rows.select(*self._keys), self._keys, "left_anti")
        appended_rows = write_table(
            rows.select(*self._schema.names).distinct(),
            self._part(version_count),
            replace=True,
        )
        spans = _compact_spans(
            [*spans, {"first": version_count, "length": 1, "ranges": ranges}]
        )
        commit_version(spark, self._path, version_count, batch=batch_name, spans=spans)
        return appended_rows

    def _part(self, part_id: int) -> str:
        return f"{self._path}/part={part_id}"


def _intersect_ranges(left: dict, right: dict) -> list[tuple[int, int]]:
    pairs = [
        (left[partition_id], right[partition_id])
        for partition_id in left.keys() & right.keys()
    ]
    intersections = [(max(a[0], b[0]), min(a[1], b[1])) for a, b in pairs]
    return [(lower, upper) for lower, upper in intersections if lower <= upper]


def _bounding_range(ranges: Sequence[Sequence[int]]) -> tuple[int, int]:
    return min(lower for lower, _ in ranges), max(upper for _, upper in ranges)


def _seq_in_ranges(ranges: list[tuple[int, int]]) -> Column:
    ranges, chunk_size = sorted(ranges), -(-len(ranges) // MAX_RANGES)
    merged_ranges = (
        _bounding_range(ranges[i : i + chunk_size])
        for i in range(0, len(ranges), chunk_size)
    )
    return reduce(or_, (F.col("seq").between(*bounds) for bounds in merged_ranges))


def _compact_spans(spans: list[dict]) -> list[dict]:
    """Merge the two oldest spans of any length that has more than ``SPANS_PER_LENGTH`` spans."""
    for i in reversed(range(len(spans) - SPANS_PER_LENGTH)):
        older, newer, *remaining = spans[i:]
        if (
            sum(span["length"] == older["length"] for span in remaining)
            > SPANS_PER_LENGTH - 2
        ):
            pair = older["ranges"], newer["ranges"]
            ranges = {
                partition_id: _bounding_range(
                    [bounds[partition_id] for bounds in pair if partition_id in bounds]
                )
                for partition_id in pair[0] | pair[1]
            }
            spans[i : i + 2] = [
                {
                    "first": older["first"],
                    "length": 2 * older["length"],
                    "ranges": ranges,
                }
            ]
    return spans
