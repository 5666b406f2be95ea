"""Message topics, backed by a Kafka cluster or by a directory of records that emulates one."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from streamlens.functions.text import decode_utf8
from streamlens.sources.sinks import read_table
from streamlens.sources.tables import TOPIC_RECORDS, create_file_stream_reader
from streamlens.storage import SharedPath

KAFKA_SCHEME = "kafka://"
# A line's ``seq`` packs the offset into this many low bits and the partition ID into the high bits.
OFFSET_BITS = 48
POSITION_SCHEMA = "partition_id bigint, start_offset bigint"


@dataclass(frozen=True)
class Topic:
    """A topic at ``kafka://host:port[,host:port]`` or in a directory of Parquet records.

    ``start`` is 'earliest', 'latest', or the starting offset for each partition. It applies only to
    the first run; a restarted job resumes from its checkpoint. ``group`` is the consumer group ID prefix
    seen by the brokers. Kafka requires the ``spark-sql-kafka-0-10`` connector, which receives any
    extra ``options``, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    location: str
    name: str
    group: str | None = None
    start: str | Mapping[int, int] = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.start, str) and self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest', 'latest' or offsets by partition, not {self.start!r}"
            )

    @property
    def is_kafka(self) -> bool:
        return self.location.startswith(KAFKA_SCHEME)

    def kafka_source_options(self) -> dict[str, str]:
        starting_offsets = (
            self.start
            if isinstance(self.start, str)
            else json.dumps({self.name: dict(self.start)})
        )
        group_options = {"groupIdPrefix": self.group} if self.group else {}
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **group_options,
        }

    def kafka_sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the topic's records with the ``TOPIC_RECORDS`` schema."""
        if self.is_kafka:
            return from_kafka(
                spark.readStream.format("kafka")
                .options(**self.kafka_source_options())
                .load()
            )
        records = TOPIC_RECORDS.stream(spark, self.location).filter(
            F.col("topic") == self.name
        )
        if self.start == "earliest":
            return records
        positions = self._start_positions(spark, f"{checkpoint}/start_positions")
        return (
            records.join(positions, "partition_id", "left")
            .filter(
                F.col("start_offset").isNull()
                | (F.col("record_offset") >= F.col("start_offset"))
            )
            .select(*records.columns)
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch, ignoring ``start``."""
        if self.is_kafka:
            return from_kafka(
                spark.read.format("kafka")
                .options(**self._connection(), subscribe=self.name)
                .load()
            )
        records = spark.read.schema(TOPIC_RECORDS.schema).parquet(
            self.location, recursiveFileLookup=True
        )
        return records.filter(F.col("topic") == self.name)

    def writer(self, df: DataFrame, payload: Column, *headers: str) -> DataStreamWriter:
        """Return an at-least-once writer that publishes ``payload`` as one unkeyed record per row.

        ``headers`` names the columns to send as record headers.
        """
        records = df.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("record_key"),
            payload.cast("binary").alias("payload"),
            *headers,
        )
        if self.is_kafka:
            return (
                to_kafka(records)
                .writeStream.format("kafka")
                .options(**self.kafka_sink_options())
            )
        return records.writeStream.format("parquet").option("path", self._folder())

    def published(self, spark: SparkSession, *headers: str) -> DataFrame:
        """Read the records that ``writer`` published to a file-backed topic, with headers declared as 'name type'.

        These records have no offsets or timestamps, since there is no broker to assign them.
        """
        return read_table(spark, self._folder(), _published_schema(headers))

    def follow(self, spark: SparkSession, *headers: str) -> DataFrame:
        """Stream the ``published`` records. File-backed output has no offsets, so it is read from the beginning."""
        if self.is_kafka:
            reader = spark.readStream.format("kafka").options(
                **self.kafka_source_options(), includeHeaders=True
            )
            return with_headers(reader.load(), *headers)
        SharedPath(spark, self._folder()).make_folder()
        return (
            create_file_stream_reader(spark)
            .schema(_published_schema(headers))
            .parquet(self._folder())
        )

    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.location.removeprefix(KAFKA_SCHEME),
            **self.options,
        }

    def _folder(self) -> str:
        return f"{self.location}/{self.name}"

    def _start_positions(self, spark: SparkSession, path: str) -> DataFrame:
        """Resolve a file-backed topic's starting offsets once and persist them with the checkpoint."""
        success_marker = SharedPath(spark, f"{path}/_settled")
        if not success_marker.exists():
            if self.start == "latest":
                end_offset = (F.max("record_offset") + 1).alias("start_offset")
                positions = self.stored(spark).groupBy("partition_id").agg(end_offset)
            else:
                positions = spark.createDataFrame(
                    list(self.start.items()), POSITION_SCHEMA
                )
            positions.write.mode("overwrite").parquet(path)
            success_marker.write_once()
        return spark.read.schema(POSITION_SCHEMA).parquet(path)


def may_contain_duplicates(source: str | Topic) -> bool:
    """Return True for file-backed topics, which may hold refetched records. Spark reads each Kafka offset once."""
    return isinstance(source, Topic) and not source.is_kafka


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return messages.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to rows for Spark's Kafka sink, encoding any extra columns as headers."""
    header_columns = [
        name
        for name in records.columns
        if name not in ("topic", "record_key", "payload")
    ]
    headers = [
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in header_columns
    ]
    return records.select(
        F.col("record_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def with_headers(messages: DataFrame, *headers: str) -> DataFrame:
    """Invert ``to_kafka`` for headers declared as 'name type'. Missing or unparseable headers become null."""

    def extract_header(name: str, data_type: str) -> Column:
        last_match = F.try_element_at(
            F.filter("headers", lambda entry: entry["key"] == name), F.lit(-1)
        )
        return last_match["value"].cast("string").try_cast(data_type).alias(name)

    header_columns = (extract_header(*header_ddl.split()) for header_ddl in headers)
    return messages.select(
        "topic",
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        *header_columns,
    )


def records_to_lines(records: DataFrame) -> DataFrame:
    """Decode topic records into text lines.

    ``raw_line`` replaces the payload. ``arrival_ts`` is the record timestamp, falling back to processing
    time, and ``stamp_source`` indicates which was used. ``seq`` orders lines by partition, then offset.
    """
    return records.withColumns(
        {
            "seq": F.shiftleft("partition_id", OFFSET_BITS).bitwiseOR(
                F.col("record_offset")
            ),
            "arrival_ts": F.coalesce("record_ts", F.current_timestamp()),
            "stamp_source": F.when(F.col("record_ts").isNull(), "clock").otherwise(
                "record"
            ),
            "raw_line": decode_utf8(F.col("payload")),
        }
    ).drop("payload")


def _published_schema(headers: Sequence[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(["topic string", "record_key binary", "payload binary", *headers])
    )
