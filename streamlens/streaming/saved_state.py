"""Read-only access to a stopped job's checkpointed state, using one task per state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.storage import SharedPath


def query_checkpoint_path(checkpoint: str, name: str) -> str:
    """Return the checkpoint path of the query that writes the output ``name``."""
    return f"{checkpoint}/queries/{name}"


def read_saved_state(
    spark: SparkSession, checkpoint: str, name: str, **options: str
) -> DataFrame | None:
    """Read the last committed state of a query's first stateful operator, or return None if no batch has committed.

    ``options`` are passed to Spark's state reader. Raises ``FileNotFoundError`` if the checkpoint has no such query.
    """
    location = query_checkpoint_path(checkpoint, name)
    if not SharedPath(spark, location).exists():
        raise FileNotFoundError(
            f"{checkpoint} is not the checkpoint of a job that writes {name!r}"
        )
    if SharedPath(spark, f"{location}/commits").is_unused():
        return None
    # Spark assigns operator IDs starting from the sink, so the first operator has the highest ID.
    first_operator_id = (
        spark.read.format("state-metadata")
        .load(location)
        .agg(F.max("operatorId"))
        .first()[0]
    )
    return (
        spark.read.format("statestore")
        .options(operatorId=first_operator_id, **options)
        .load(location)
    )
