"""Input table definitions with explicit schemas for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from streamlens.storage import SharedPath

# Maps each streaming file source option to the session config key that sets it.
FOLDER_SETTINGS = {
    "maxBytesPerTrigger": "spark.streamlens.folder.maxBytesPerTrigger",
    "maxFileAge": "spark.streamlens.folder.maxFileAge",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "1000000d")


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored under a data directory as the file or directory ``<name>.parquet``."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def stream(self, spark: SparkSession, location: str) -> DataFrame:
        """Stream this table from the file or directory at ``location``, discovering files recursively."""
        if SharedPath(spark, location).is_file():
            # The streaming file source requires a directory or glob, so match the single file with a glob.
            parent_dir, separator, name = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{name}}}"
        options = {
            option: value
            for option, conf_key in FOLDER_SETTINGS.items()
            if (value := spark.conf.get(conf_key, None))
        }
        return (
            create_file_stream_reader(spark)
            .schema(self.schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(location)
        )


ACCESS_LINES = Table(
    "access_lines",
    "seq bigint, arrival_ts timestamp, edge_host string, raw_line string",
)
TOKEN_LINES = Table(
    "token_lines",
    "seq bigint, arrival_ts timestamp, producer_id bigint, raw_line string",
)
EDIT_FEED_LINES = Table(
    "edit_feed_lines", "seq bigint, arrival_ts timestamp, raw_line string"
)
EDIT_EVENTS = Table(
    "edit_events",
    "seq bigint, arrival_ts timestamp, edit_ts timestamp, channel string, title string, diff_url string,"
    " user_name string, byte_diff int, edit_summary string, is_minor boolean, is_new boolean,"
    " is_unpatrolled boolean, is_bot boolean, is_special boolean, is_talk boolean",
)
TOPIC_RECORDS = Table(
    "topic_records",
    "topic string, partition_id bigint, record_offset bigint, record_ts timestamp, record_key binary, payload binary",
)
GROUP_COMMITS = Table(
    "group_commits",
    "commit_id bigint, commit_ts timestamp, group_name string, topic string, partition_id bigint, next_offset bigint",
)
# Declaring ts as timestamp (not timestamp_ntz) reads values stored without a time zone as UTC.
USER_EVENTS = Table(
    "events", "event_id bigint, ts timestamp, user_id bigint, event_type string"
)
