"""A table's commit log: small numbered files under ``_versions`` that commit each micro-batch's output."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from streamlens.storage import SharedPath


def get_latest_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Return the version count and latest metadata. Versions are contiguous, so no directory listing is needed."""

    def is_missing(version: int) -> bool:
        return not _version_file(spark, path, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    count = bisect_left(range(upper_bound), True, key=is_missing)
    return count, (
        json.loads(_version_file(spark, path, count - 1).read_text()) if count else {}
    )


def commit_version(
    spark: SparkSession, path: str, version: int, **metadata: object
) -> None:
    _version_file(spark, path, version).write_once(json.dumps(metadata))


def _version_file(spark: SparkSession, path: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{path}/_versions/{version}")
