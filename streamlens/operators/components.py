"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.joins import skew_join
from streamlens.sources.sinks import write_table
from streamlens.storage import materialize, scratch_folder

# Maximum number of Arrow batches (10,000 edges each by default) that a task merges at once.
MAX_BUFFERED_BATCHES = 50


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per connected ``node`` with its ``component``, the smallest node reachable from it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", until every component is a star around its smallest node. Each iteration
    shortens long paths by a constant factor and never increases the edge count. A node's neighbours
    are only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    with scratch_folder(df.sparkSession) as scratch_dir:
        # Write tables instead of checkpointing, which would propagate growing size estimates from join to join.
        for iteration in count():
            edges = write_table(
                _merge_within_partitions(edges), f"{scratch_dir}/{iteration}"
            )
            if _is_star_forest(edges):
                break
            edges = _small_star(_large_star(edges))
        members = edges.select(
            F.explode(F.array("high", "low")).alias("node"),
            F.col("low").alias("component"),
        )
        return materialize(members.distinct())


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Merge each partition's edges into stars using union-find, which saves most iterations without a shuffle."""

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        while buffered_batches := list(islice(batches, MAX_BUFFERED_BATCHES)):
            for batch in buffered_batches:
                for endpoints in zip(
                    batch["high"].to_pylist(), batch["low"].to_pylist()
                ):
                    low, high = sorted(map(find_root, endpoints))
                    if low != high:
                        parents[high] = low
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, list(map(find_root, nodes))], schema=buffered_batches[0].schema
            )
            parents.clear()

    return edges.mapInArrow(build_stars, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = skew_join(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
