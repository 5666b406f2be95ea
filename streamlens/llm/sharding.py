"""Stratified sharding that preserves the corpus's source distribution in every shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.corpus import (
    with_global_position,
    pack_docs,
    row_digest,
    unpack_docs,
)
from streamlens.llm.workspace import workspace
from streamlens.storage import broadcast_if_small, new_scratch_path


def interleave_shards(
    docs: DataFrame, n_shards: int = 16, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in its shard) using proportional stratified interleaving.

    Rows are ranked within their ``source`` by a seeded hash. Dividing the rank by the source's row count
    spreads each source evenly between 0 and 1, so any contiguous range of rows sorted by that fraction has the
    corpus's source distribution. The sorted rows are split into shards whose row counts differ by at most one.
    Each source has its own phase offset; otherwise all small sources would land in the same shard. Both rankings
    are distributed sorts, so a large source spans many tasks. The result is written to ``output`` as a Parquet
    table partitioned by shard.

    Null sources form their own stratum. Every row gets its own slot, including duplicates and rows with a null
    id or text; ties are broken by row content. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    def seeded_hash(value: Column) -> Column:
        return F.md5(F.concat_ws(":", F.lit(seed), value))

    sort_key = seeded_hash(
        F.coalesce(F.col("doc_id").cast("string"), F.hex(row_digest()))
    )
    packed_docs = pack_docs(
        docs, stratum=F.struct("source"), draw=sort_key, tie=row_digest()
    )
    with workspace(docs.sparkSession) as ws:
        ranked, _ = with_global_position(
            packed_docs, ["stratum.source", "draw", "tie"], ws
        )
        strata = ranked.groupBy("stratum").agg(
            F.min("position").alias("first"), F.count("*").alias("members")
        )
        phase = (
            F.conv(
                F.substring(seeded_hash(F.col("stratum.source")), 1, 8), 16, 10
            ).cast("double")
            / 2**32
        )
        fraction = (F.col("position") - F.col("first") + F.col("phase")) / F.col(
            "members"
        )
        stratified = ranked.join(
            broadcast_if_small(strata.withColumn("phase", phase)), "stratum"
        )
        stratified = stratified.select(
            "doc", fraction.alias("fraction"), F.col("position").alias("tie")
        )
        interleaved, n_rows = with_global_position(stratified, ["fraction", "tie"], ws)

        sharded = interleaved.withColumn(
            "shard", F.expr(f"int(position * {n_shards} div {max(n_rows, 1)})")
        )
        slot = F.expr(f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
        sharded = unpack_docs(
            sharded.withColumn("slot", slot), "shard", "slot"
        ).sortWithinPartitions("shard", "slot")
        return ws.store(
            sharded, output or new_scratch_path(ws.spark, "shards"), ["shard"]
        )
