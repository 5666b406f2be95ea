"""Idempotent writers for ``for_each_batch`` that make micro-batch retries safe."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from streamlens.sources.sinks import create_empty_df, read_table, write_lines
from streamlens.storage import SharedPath
from streamlens.streaming.job import StreamJob

# Called with a micro-batch's results and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]


def create_batch_table_writer(job: StreamJob, name: str, schema: str) -> BatchWriter:
    """Declare an output table on the job and return a writer that appends each micro-batch to it."""
    table_schema = StructType.fromDDL(schema)
    job.declare_table(name, table_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select(*table_schema.names).write.mode("overwrite").parquet(
            _batch_folder(job, name, batch_id)
        )

    return write_batch


def create_batch_text_writer(job: StreamJob, name: str, line: Column) -> BatchWriter:
    """Return a writer that appends each micro-batch to a text output of the job, one line per row."""
    return lambda batch_df, batch_id: write_lines(
        batch_df, line, _batch_folder(job, name, batch_id), replace=True
    )


def _batch_folder(job: StreamJob, name: str, batch_id: int) -> str:
    """Return the path of a micro-batch's output partition, which is overwritten on retry."""
    return f"{job.path(name)}/batch_id={batch_id}"


class CarryoverTable:
    """A small state table carried across micro-batches, stored with the job's checkpoint.

    Writes alternate between two directories, each marked with its batch ID, so a retried batch reads the
    same input state. A batch that does not change the state can skip the write.
    """

    def __init__(self, job: StreamJob, name: str, schema: StructType):
        self._spark = job.spark
        self._folders = [f"{job.checkpoint}/carry/{name}/{slot}" for slot in range(2)]
        self._schema = schema

    def received_by(self, batch_id: int) -> DataFrame:
        state_dir = self._last_written_before(batch_id)
        return (
            read_table(self._spark, state_dir, self._schema)
            if state_dir
            else create_empty_df(self._spark, self._schema)
        )

    def hand_on(self, batch_id: int, state_df: DataFrame) -> None:
        state_dir = self._folders[
            self._last_written_before(batch_id) == self._folders[0]
        ]
        state_df.select(*self._schema.names).write.mode("overwrite").parquet(state_dir)
        SharedPath(self._spark, f"{state_dir}/_batch").write_once(str(batch_id))

    def _last_written_before(self, batch_id: int) -> str | None:
        markers = {
            state_dir: SharedPath(self._spark, f"{state_dir}/_batch")
            for state_dir in self._folders
        }
        dirs_by_batch = {
            int(marker.read_text()): state_dir
            for state_dir, marker in markers.items()
            if marker.exists()
        }
        return dirs_by_batch.get(
            max(
                (
                    committed_id
                    for committed_id in dirs_by_batch
                    if committed_id < batch_id
                ),
                default=None,
            )
        )
