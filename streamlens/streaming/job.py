"""A group of related streaming queries that share an output directory and a checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from streamlens.functions.times import SECOND_MS, STREAM_TIME, stream_time
from streamlens.session import scoped_settings, shuffle_partitions
from streamlens.sources.sinks import DELIMITED_OPTIONS, print_lines, read_table
from streamlens.sources.tables import Table, create_file_stream_reader
from streamlens.sources.topics import Topic, records_to_lines
from streamlens.storage import SharedPath, cached
from streamlens.streaming.saved_state import query_checkpoint_path

TRIGGER_INTERVAL_MS = 5 * SECOND_MS
# Sentinel timestamp, later than any valid event time.
END_OF_TIME_MS = 10**15
SHARDS_PER_PARTITION = 16

TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Keep state on disk in RocksDB and checkpoint it incrementally, unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_KEY: "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On local disk, Hadoop already writes checksums, and the default file manager spawns shell commands for every rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob:
    """A set of streaming outputs, processed continuously with ``run`` or on demand with ``catch_up``.

    Both modes resume from the checkpoint: source offsets, open windows and partial matches survive
    a restart. Each output is written to ``<output>/<name>``. State is distributed across ``partitions``
    state stores, a number that Spark fixes on the first run. A job with processing-time timers
    (``has_timers``) can only run continuously, and tracks its state row count so callers can tell when it is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        has_timers: bool = False,
    ):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint
        self.partitions = shuffle_partitions(spark)
        self._has_timers = has_timers
        self._stages: list[list[DataStreamWriter]] = [[]]
        self._tables: dict[str, Callable[[], DataFrame]] = {}

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def topic(self, name: str) -> Topic:
        """Return a topic under ``<output>/topics``, for jobs with no other target configured."""
        return Topic(self.path("topics"), name)

    def read_lines(self, source: str | Topic, table: Table) -> DataFrame:
        """Stream ``seq``, ``arrival_ts`` and ``raw_line`` from a topic or a directory of ``table`` files."""
        if isinstance(source, Topic):
            return records_to_lines(source.stream(self.spark, self.checkpoint))
        return table.stream(self.spark, source)

    def watermark(
        self, df: DataFrame, time_col: str, delay_ms: int, show_end: bool = False
    ) -> DataFrame:
        """Add a watermark that trails ``time_col`` by ``delay_ms`` until ``end_input`` is called.

        The watermark is set on an added ``STREAM_TIME`` column to support timestamps before 1970. Rows with
        a null timestamp are dropped. Apply all other filters first, or Spark will also apply them to the
        end-of-input marker. With ``show_end``, the marker is emitted as a row with only its timestamp set.
        """
        marker_dir = f"{self.checkpoint}/end_of_input"
        SharedPath(self.spark, marker_dir).make_folder()
        end_time = F.timestamp_millis(F.col("value").cast("long"))
        marker_df = self.spark.readStream.text(marker_dir).select(
            end_time.alias(time_col)
        )
        # The first batch fixes the state schema, so make every column nullable up front for the marker's nulls.
        nullable_df = df.select(F.inline_outer(F.array(F.struct("*"))))
        combined_df = nullable_df.unionByName(
            marker_df, allowMissingColumns=True
        ).withColumn(STREAM_TIME, stream_time(time_col))
        is_before_end = F.col(STREAM_TIME) < stream_time(
            F.timestamp_millis(F.lit(END_OF_TIME_MS + show_end))
        )
        return combined_df.withWatermark(
            STREAM_TIME, f"{delay_ms} milliseconds"
        ).filter(is_before_end)

    def end_input(self) -> None:
        """Signal end of input so that the job finalizes all open windows and matches. This cannot be undone.

        A job with a micro-batch size limit must have caught up first.
        """
        # The first timestamp marks the end of input; the second advances any watermark past it.
        marker_file = SharedPath(self.spark, f"{self.checkpoint}/end_of_input/signal")
        marker_file.write_once(f"{END_OF_TIME_MS}\n{2 * END_OF_TIME_MS}\n")

    def shards(self) -> int:
        """Return the number of hash shards for stateful processing, persisted in the checkpoint on first use."""
        return int(self._settled("shards", str(SHARDS_PER_PARTITION * self.partitions)))

    def batch_name(self, batch_id: int) -> str:
        """Return a micro-batch identifier that is stable across retries and unique across checkpoints."""
        return f"{self._settled('name', uuid.uuid4().hex)}-{batch_id}"

    def add(self, name: str, writer: DataStreamWriter) -> None:
        self._stages[-1].append(
            writer.option(
                "checkpointLocation", query_checkpoint_path(self.checkpoint, name)
            )
        )

    def write_table(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a Parquet table with exactly-once semantics."""
        self.declare_table(name, df.schema)
        self._write_files(name, df.writeStream.format("parquet"))

    def write_lines(self, name: str, df: DataFrame, line: Column) -> None:
        """Append one line of text per row with exactly-once semantics."""
        self._write_files(
            name, df.select(line.alias("value")).writeStream.format("text")
        )

    def write_delimited(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to pipe-delimited files with exactly-once semantics."""
        self._write_files(
            name, df.writeStream.format("csv").options(**DELIMITED_OPTIONS)
        )

    def print_lines(self, df: DataFrame, line: Column) -> None:
        """Print one line per row, at least once. Avoids Spark's console sink, which collects rows to the driver."""
        self.add(
            "console",
            df.writeStream.foreachBatch(
                lambda batch_df, _: print_lines(batch_df, line)
            ),
        )

    def publish(self, topic: Topic, df: DataFrame, text: Column, *headers: str) -> None:
        self.add(f"topic-{topic.name}", topic.writer(df, text, *headers))

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Cache each micro-batch and pass it to ``process_batch``. After a failure, the same batch is replayed."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                process_batch(batch_df, batch_id)

        self.add(name, df.writeStream.foreachBatch(process_cached_batch))

    def through_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to an intermediate table and read it back as a stream for downstream outputs.

        Spark runs each output as a separate query. Materializing the table lets several outputs share
        one aggregation, and allows stateful pattern matching downstream of it.
        """
        self.write_table(name, df)
        self.next_stage()
        plain_schema = StructType.fromDDL(df.schema.simpleString())
        return (
            create_file_stream_reader(self.spark)
            .schema(plain_schema)
            .parquet(self.path(name))
        )

    def next_stage(self) -> None:
        """Begin a new stage, whose outputs catch up after the upstream outputs they read."""
        self._stages.append([])

    def declare_table(
        self,
        name: str,
        schema: StructType,
        reader: Callable[..., DataFrame] = read_table,
    ) -> None:
        self._tables[name] = partial(reader, self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        return self._tables[name]()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        if self._has_timers:
            raise ValueError(
                "a job that follows the wall clock is never caught up; run it continuously"
            )
        for stage in self._stages:
            with self._started(stage, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    @contextmanager
    def running(
        self, interval_ms: int = TRIGGER_INTERVAL_MS
    ) -> Iterator[list[StreamingQuery]]:
        """Start and yield the job's queries, upstream first, and stop them when the ``with`` block exits."""
        writers = [writer for stage in self._stages for writer in stage]
        with self._started(
            writers, processingTime=f"{interval_ms} milliseconds"
        ) as queries:
            yield queries

    def run(self, interval_ms: int = TRIGGER_INTERVAL_MS) -> None:
        """Run until interrupted. If one query fails, the others are stopped and its error is raised."""
        with self.running(interval_ms) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def _settled(self, name: str, initial_value: str) -> str:
        metadata_file = SharedPath(self.spark, f"{self.checkpoint}/{name}")
        metadata_file.write_once(initial_value)
        return metadata_file.read_text()

    def _write_files(self, name: str, writer: DataStreamWriter) -> None:
        SharedPath(self.spark, self.path(name)).make_folder()
        self.add(name, writer.option("path", self.path(name)))

    @contextmanager
    def _started(
        self, writers: Sequence[DataStreamWriter], **trigger
    ) -> Iterator[list[StreamingQuery]]:
        is_local_master = self.spark.sparkContext.master.partition("[")[0] == "local"
        uses_local_disk = (
            is_local_master and SharedPath(self.spark, self.checkpoint).scheme == "file"
        )
        defaults = STATE_DEFAULTS | (LOCAL_DISK_DEFAULTS if uses_local_disk else {})
        settings = {
            "spark.sql.shuffle.partitions": str(self.partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        }
        if self._has_timers:
            settings[TRACK_STATE_ROWS_KEY] = "true"
        queries = []
        try:
            with scoped_settings(self.spark, settings, defaults):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()
