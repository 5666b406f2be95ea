"""Replay historical data through a streaming job to backfill its outputs or test a change.

The data is split into consecutive time ranges, called deliveries, so that no row is late and the job
holds state for only one delivery at a time. The caller sets their number with the ``DELIVERIES_KEY``
setting; it is never derived from table size. A single delivery is read in place, without staging.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import shuffle_partitions
from streamlens.sources.tables import FOLDER_SETTINGS, Table
from streamlens.sources.topics import Topic
from streamlens.storage import SharedPath, new_scratch_path, scratch_folder
from streamlens.streaming.job import StreamJob

# Session config key for the minimum number of deliveries.
DELIVERIES_KEY = "spark.streamlens.replay.deliveries"
# Below this much data per delivery, a partition is not worth the startup cost of its state store.
MIN_BYTES_PER_PARTITION = 2 * 2**20
# File systems with atomic directory renames.
ATOMIC_SCHEMES = {"file", "hdfs", "viewfs"}

# Called with the session and the source, output and checkpoint locations.
JobDefinition = Callable[[SparkSession, "str | Topic", str, str], StreamJob]


@dataclass(frozen=True)
class ReplaySpec:
    """A table to replay and how to split it into deliveries.

    Deliveries are ranges of the ``order`` column, which ``derive`` can add first. There are at least
    ``deliveries`` ranges of roughly equal size. Alternatively, ``cuts`` takes the minimum and maximum
    values (in microseconds for timestamps) and returns the lower bound of each delivery after the first.
    A table of topic records is read as the topic named ``topic``.
    """

    table: Table
    data_dir: str
    order: str = "arrival_ts"
    deliveries: int = 1
    cuts: Callable[[int, int], Sequence[int]] | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None
    topic: str | None = None


@dataclass(frozen=True)
class Delivery:
    """A delivery's position in a replay. With multiple deliveries, exactly one has ``ends_first_half`` set."""

    ends_first_half: bool
    is_last: bool


class ReplayFeed:
    """The source location, checkpoint location and pending deliveries of a replay."""

    def __init__(self, spark: SparkSession, history: ReplaySpec, scratch_dir: str):
        self.checkpoint = f"{scratch_dir}/checkpoint"
        self._spark = spark
        self._staged = f"{scratch_dir}/staged"
        self._location = history.table.location(history.data_dir)
        self._count = 0

        size_bytes = SharedPath(spark, self._location).size_in_bytes()
        max_partitions = shuffle_partitions(spark)
        num_deliveries = max(
            history.deliveries, int(spark.conf.get(DELIVERIES_KEY, "1"))
        )
        if num_deliveries > 1 or history.cuts:
            self._count = _stage_deliveries(
                spark, history, num_deliveries, self._staged
            )
            self._location = f"{scratch_dir}/delivered"
            SharedPath(spark, self._location).make_folder()
        self.source = (
            Topic(self._location, history.topic) if history.topic else self._location
        )
        self.partitions = min(
            max_partitions,
            1 + math.ceil(size_bytes / max(self._count, 1) / MIN_BYTES_PER_PARTITION),
        )

    def deliveries(self) -> Iterator[Delivery]:
        """Move the next staged delivery into the source directory on each iteration."""
        staged_dirs = [
            SharedPath(self._spark, f"{self._staged}/delivery={index}")
            for index in range(self._count)
        ]
        existing_dirs = [directory for directory in staged_dirs if directory.exists()]
        for index, directory in enumerate(existing_dirs, start=1):
            directory.move_to(SharedPath(self._spark, f"{self._location}/{index}"))
            yield Delivery(
                index == len(existing_dirs) // 2, index == len(existing_dirs)
            )
        if not existing_dirs:
            yield Delivery(False, True)


@contextmanager
def feed(spark: SparkSession, history: ReplaySpec) -> Iterator[ReplayFeed]:
    if any(spark.conf.get(name, None) for name in FOLDER_SETTINGS.values()):
        raise ValueError(
            f"a replay reads each delivery whole; bound its batches with {DELIVERIES_KEY} instead"
        )
    with scratch_folder(spark) as scratch_dir:
        yield ReplayFeed(spark, history, scratch_dir)


def resolve_unused_output(spark: SparkSession, output: str | None) -> str:
    """Return a new or empty output path. With an earlier replay's output, Spark would skip batches as committed."""
    if output and not SharedPath(spark, output).is_unused():
        raise FileExistsError(
            f"a replay needs a new or empty output folder, and {output} is not"
        )
    return output or new_scratch_path(spark, "replay")


def replay(
    spark: SparkSession,
    define_job: JobDefinition,
    history: ReplaySpec,
    output: str | None = None,
    *,
    end_input: bool = True,
    restart: bool = False,
    checkpoint: str | None = None,
) -> StreamJob:
    """Run a job over ``history``, one complete delivery at a time, and return it so its outputs can be read.

    Without ``end_input``, anything the final watermark has not passed remains in state and is not written.
    With ``restart``, the job stops once, midway, and resumes from its checkpoint. On an object store,
    where a running job could see a partial delivery, each delivery is processed in a separate run. The
    checkpoint is retained only if ``checkpoint`` is provided.
    """
    with feed(spark, history) as replay_feed, ExitStack() as stack:
        job = define_job(
            spark,
            replay_feed.source,
            resolve_unused_output(spark, output),
            checkpoint or replay_feed.checkpoint,
        )
        job.partitions = replay_feed.partitions
        has_atomic_rename = (
            SharedPath(spark, replay_feed.checkpoint).scheme in ATOMIC_SCHEMES
        )
        queries = []
        for delivery in replay_feed.deliveries():
            if delivery.is_last and end_input:
                # Safe even if the job reads the marker first: late-row filtering lags the watermark by one batch.
                job.end_input()
            should_stop = (
                delivery.is_last
                or (restart and delivery.ends_first_half)
                or not has_atomic_rename
            )
            if not queries and should_stop:
                job.catch_up()
                continue
            queries = queries or stack.enter_context(job.running(interval_ms=0))
            for query in queries:
                query.processAllAvailable()
            if should_stop:
                stack.close()
                queries = []
    return job


def _stage_deliveries(
    spark: SparkSession, history: ReplaySpec, num_deliveries: int, staging_dir: str
) -> int:
    """Write a copy of the table partitioned by delivery, without a shuffle, and return the delivery count."""
    source_df = history.table.read(spark, history.data_dir)
    df = history.derive(source_df) if history.derive else source_df
    is_timestamp = dict(df.dtypes)[history.order] == "timestamp"
    sort_key = F.unix_micros(history.order) if is_timestamp else F.col(history.order)
    if history.cuts:
        min_value, max_value = df.agg(F.min(sort_key), F.max(sort_key)).first()
        boundaries = [] if min_value is None else history.cuts(min_value, max_value)
    else:
        quantiles = [index / num_deliveries for index in range(1, num_deliveries)]
        boundaries = (
            df.agg(
                F.percentile_approx(sort_key, quantiles, 100 * num_deliveries)
            ).first()[0]
            or []
        )

    def build_delivery_expr(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(
            sort_key >= boundaries[mid], build_delivery_expr(mid + 1, high)
        ).otherwise(build_delivery_expr(low, mid))

    staged_df = df.select(
        *source_df.columns, build_delivery_expr(0, len(boundaries)).alias("delivery")
    )
    staged_df.write.partitionBy("delivery").parquet(staging_dir)
    return len(boundaries) + 1
