"""Materialize each step of a job to shared storage, so that losing an executor costs only one retry."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import scoped_settings, shuffle_partitions
from streamlens.sources.sinks import write_table
from streamlens.storage import SharedPath, materialize, new_scratch_path, scratch_folder

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.parquet.compression.codec": "zstd",
}

_shipped_contexts = WeakSet()


class Workspace:
    """Manages the intermediate tables for a single operator run."""

    def __init__(self, spark: SparkSession, folder: str, exit_stack: ExitStack):
        self.spark = spark
        self._on_exit = exit_stack
        self._locations = (f"{folder}/{step}" for step in count())

    def store(
        self,
        df: DataFrame,
        location: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` to a table, which is deleted with the workspace unless ``location`` is given."""
        with scoped_settings(self.spark, STEP_SETTINGS):
            return write_table(df, location or next(self._locations), partition_by)

    def store_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Write the result of grouping by ``key`` as a bucketed table, so later joins on ``key`` do not reshuffle it."""
        table_name = f"streamlens_{uuid.uuid4().hex}"
        n_buckets = shuffle_partitions(self.spark)
        # Match the partition count to the bucket count so that each task writes one file.
        with scoped_settings(
            self.spark, STEP_SETTINGS | {"spark.sql.shuffle.partitions": str(n_buckets)}
        ):
            df.write.bucketBy(n_buckets, key).saveAsTable(
                table_name, "parquet", path=next(self._locations)
            )
        self._on_exit.callback(self.spark.sql, f"DROP TABLE {table_name}")
        return self.spark.table(table_name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that outlives the workspace."""
        with scoped_settings(self.spark, STEP_SETTINGS):
            return materialize(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace that is cleaned up when the ``with`` block exits."""
    ship_library(spark)
    with scratch_folder(spark) as folder, ExitStack() as exit_stack:
        yield Workspace(spark, folder, exit_stack)


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so that Python workers can import it.

    Does nothing when running from an archive, since the library was then already shipped with the job.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    SharedPath(spark, zip_path).write_once(buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)
