"""Working directories on shared cluster storage.

Intermediate data is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_ROWS = 200_000


class SharedPath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_unused(self) -> bool:
        return not self.exists() or len(self._files.listStatus(self._path)) == 0

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")

    def write_once(self, content: str | bytes = "") -> None:
        """Atomically create a small file. Does nothing if it already exists."""
        if self.exists():
            return
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent()}/_draft{self._path.getName()}"
        )
        with closing(self._files.create(temp_file._path)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()


def shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _create_temp_dir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="streamlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{shared_root(spark)}/streamlens/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory for a ``with`` block and delete it on exit."""
    location = new_scratch_path(spark, "scratch")
    scratch_dir = SharedPath(spark, location)
    scratch_dir.make_folder()
    try:
        yield location
    finally:
        scratch_dir._files.delete(scratch_dir._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that downstream branches do not recompute it."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows."""
    rows = materialize(rows)
    return rows.hint("broadcast") if rows.count() <= max_rows else rows
