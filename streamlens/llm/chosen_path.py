"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join". Each repetition starts
with all sets in one bucket. A bucket samples k MinHash positions and sends sets that agree on them to the
same child, so two sets with similarity s collide with probability s**k. Splitting stops when a bucket is
small, or so homogeneous that it would barely shrink, and that leaf bucket is compared by brute force.
Repetitions are added until every set reaches the target recall.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of any one
set match each other. Pairs in such a *core* of an oversized bucket are counted without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise
from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm import arrays
from streamlens.llm.characters import word_shingles
from streamlens.llm.corpus import (
    deduplicate_texts,
    map_sorted_partitions,
    unpack_docs,
    join_by_text_digest,
    join_texts,
)
from streamlens.llm.workspace import Workspace, workspace
from streamlens.operators.components import connected_components
from streamlens.operators.joins import skew_join, with_group_aggregates
from streamlens.sources.sinks import create_empty_df

MIN_HASHES, TOKENS_PER_SPLIT = 128, 3
# Stop splitting a bucket once its average similarity reaches this fraction of the threshold.
ALIKE = 0.75
# Target weight of a comparison block, and the fixed overhead added to a text's byte length to get its weight.
BLOCK_WEIGHT, TEXT_WEIGHT = 1 << 20, 1 << 13
# Each text is replicated once per block, so beyond MANY_BLOCKS the blocks grow instead, up to MAX_BLOCK_WEIGHT.
MANY_BLOCKS, MAX_BLOCK_WEIGHT = 24, 1 << 23
# A bucket is oversized above CROWDED_BLOCKS blocks. Its centroid is the majority shingles of VOTERS sampled members.
CROWDED_BLOCKS, VOTERS = 4, 7
# Maximum number of shingles per incidence matrix multiplication.
MATRIX_COLUMNS = 4096

LINKS = "text_id bigint, root bigint, links bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    small_bucket: int = 48,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id`` and ``n_links`` columns.

    ``n_links`` counts the other rows with similarity of at least ``threshold``. ``class_id`` is the minimum
    ``doc_id`` in the row's connected component.

    Similarity is the exact Jaccard index of two texts' lowercased word shingle sets. ``recall`` is the
    probability of finding a pair exactly at the threshold; it is higher for more similar pairs. Pairs are
    counted within tasks and never materialized. Exact and very close duplicates take linear work regardless
    of their number. A group of texts with similarity near ``threshold`` takes quadratic work, distributed
    over as many tasks as needed.

    A text shorter than one shingle only matches texts with the same words. Null, empty and blank texts are
    treated as equal. Every row is returned, and duplicate rows link to each other. ``class_id`` is null if
    every id in the cluster is null. Empty input produces empty output.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, recall, small_bucket)
    return unpack_docs(join_by_text_digest(docs, clusters), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    small_bucket: int = 48,
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` from each cluster found by ``cluster_near_duplicates``."""
    representatives = _cluster_texts(
        docs, threshold, shingle_words, recall, small_bucket
    ).filter("is_first")
    candidates = join_by_text_digest(docs, representatives).filter(
        F.col("is_first") & F.col("doc.doc_id").eqNullSafe(F.col("class_id"))
    )
    return unpack_docs(candidates.dropDuplicates(["digest"]))


def _cluster_texts(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    recall: float,
    small_bucket: int,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with workspace(docs.sparkSession) as work:
        texts = deduplicate_texts(docs, work)
        schema = "text_id bigint, weight bigint, tokens array<int>, bits bigint"
        sketches = work.store(
            texts.select("text_id", "text").mapInArrow(
                partial(_compute_sketches, size=shingle_words), schema
            )
        )
        buckets = _merge_buckets(
            _build_leaf_buckets(sketches, threshold, recall, small_bucket, work), work
        )
        compare = partial(_compare_tiles, threshold=threshold, size=shingle_words)
        cores = _find_bucket_cores(buckets, texts, threshold, shingle_words, work)
        tile_links = map_sorted_partitions(
            _build_tiles(buckets, cores, texts), compare, LINKS, "tile"
        )
        links = work.store(
            tile_links.unionByName(cores.filter(F.col("links") > 0).drop("core"))
        )

        components = connected_components(links, "text_id", "root").withColumnRenamed(
            "node", "text_id"
        )
        link_counts = (
            links.groupBy("text_id")
            .agg(F.sum("links").alias("links"))
            .join(components, "text_id")
        )
        members = texts.join(link_counts, "text_id", "left").select(
            F.coalesce("component", "text_id").alias("component"),
            F.struct(
                F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"
            ).alias("member"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        clusters = with_group_aggregates(
            work.store(members), ["component"], F.min("member").alias("first")
        )
        is_first = (F.col("member.digest") == F.col("first.digest")).alias("is_first")
        return work.keep(
            clusters.select(
                "member.digest",
                F.col("first.doc_id").alias("class_id"),
                "n_links",
                is_first,
            )
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash signature, plus a 1-bit sketch of the first 64 hashes to estimate similarity."""
    multipliers = (
        arrays.mix64(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for chunk in arrays.iter_chunks(batches):
        shingles, offsets = word_shingles(chunk["text"], size)
        shingles = shingles.astype(np.uint32)
        signatures = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        yield pa.record_batch(
            {
                "text_id": chunk["text_id"],
                "weight": np.diff(arrays.flatten_bytes(chunk["text"])[1]) + TEXT_WEIGHT,
                "tokens": arrays.matrix_to_list_array(signatures.view(np.int32)),
                "bits": np.packbits(np.bitwise_count(signatures[:, :64]) & 1).view(
                    np.int64
                ),
            }
        )


def _build_leaf_buckets(
    sketches: DataFrame,
    threshold: float,
    recall: float,
    small_bucket: int,
    work: Workspace,
) -> DataFrame:
    """Return each text's leaf buckets as (text_id, weight, bucket), excluding singleton buckets.

    All repetitions in a batch run in parallel. Texts that were split so often that their miss probability
    is still too high get another batch. Only those texts take part, since pairs involving any other text
    already meet the target recall.
    """

    def log_miss_probability(depth: int) -> float:
        return log1p(-min(threshold ** (TOKENS_PER_SPLIT * depth), recall))

    leaves = []
    first_repetition = 0
    num_repetitions = ceil(log1p(-recall) / log_miss_probability(1)) + 2
    sketches = sketches.withColumn("log_miss", F.lit(0.0))
    while True:
        roots = sketches.withColumn(
            "node",
            F.explode(
                F.sequence(
                    F.lit(first_repetition),
                    F.lit(first_repetition + num_repetitions - 1),
                )
            ),
        )
        assignments, losses = _split_nodes(roots), []
        for depth in count(1):
            sizes = assignments.groupBy("node").agg(
                F.sum("weight").alias("total"), F.count("*").alias("size")
            )
            level = work.store(
                skew_join(assignments, sizes.filter(F.col("size") > 1), ["node"])
            )
            leaves.append(level.filter(F.col("size") <= small_bucket))
            large_buckets = level.filter(F.col("size") > small_bucket)
            if large_buckets.isEmpty():
                break
            large_buckets = work.store(
                with_group_aggregates(
                    large_buckets,
                    ["node"],
                    (_estimate_bucket_similarity() >= ALIKE * threshold).alias("alike"),
                )
            )
            leaves.append(large_buckets.filter("alike").drop("alike"))
            to_split = large_buckets.filter(~F.col("alike")).select("text_id", "node")
            if to_split.isEmpty():
                break
            losses.append(
                to_split.select(
                    "text_id",
                    F.lit(
                        log_miss_probability(depth + 1) - log_miss_probability(depth)
                    ).alias("loss"),
                )
            )
            assignments = work.store(_split_nodes(to_split.join(sketches, "text_id")))
        if not losses:
            break
        total_losses = (
            reduce(DataFrame.union, losses)
            .groupBy("text_id")
            .agg(F.sum("loss").alias("loss"))
        )
        sketches = sketches.join(total_losses, "text_id").withColumn(
            "log_miss",
            F.col("log_miss")
            + num_repetitions * log_miss_probability(1)
            + F.col("loss"),
        )
        sketches = work.store(
            sketches.filter(F.col("log_miss") > log1p(-recall)).drop("loss")
        )
        if sketches.isEmpty():
            break
        first_repetition = first_repetition + num_repetitions
        num_repetitions = 3 * num_repetitions
    bucket = F.struct("total", "size", "node").alias("bucket")
    return reduce(DataFrame.unionByName, leaves).select("text_id", "weight", bucket)


def _split_nodes(rows: DataFrame) -> DataFrame:
    """Assign each row to a child of its ``node`` by hashing the MinHash values that the node samples."""
    positions = [
        F.pmod(F.hash("node", F.lit(i)), F.lit(MIN_HASHES))
        for i in range(TOKENS_PER_SPLIT)
    ]
    child = F.xxhash64("node", *(F.get("tokens", position) for position in positions))
    return rows.select("text_id", "weight", "bits", child.alias("node"))


def _estimate_bucket_similarity() -> Column:
    """Estimate a bucket's average similarity from each sketch bit's bias. Unrelated sets agree on half the bits."""
    size = F.count("*")
    squared_biases = F.array(
        *(F.expr(f"pow(sum(2 * getbit(bits, {bit}) - 1), 2)") for bit in range(64))
    )
    return F.try_divide(
        F.aggregate(squared_biases, F.lit(0.0), lambda acc, x: acc + x) / 64 / size - 1,
        size - 1,
    )


def _merge_buckets(leaves: DataFrame, work: Workspace) -> DataFrame:
    """Merge overlapping leaf buckets and return each text's ``buckets``.

    If most members of a bucket have the same largest bucket, it is merged into that one. Repetitions produce
    largely the same buckets, so merging lets each group be compared about once without losing any pairs.
    """
    buckets_by_text = leaves.groupBy("text_id", "weight").agg(
        F.collect_list("bucket").alias("buckets")
    )
    largest_bucket = F.array_max("buckets").alias("home")
    bucket = F.explode("buckets").alias("bucket")
    memberships = work.store(
        buckets_by_text.select("text_id", "weight", largest_bucket, bucket)
    )
    merge_targets = (
        memberships.groupBy("bucket", "home")
        .count()
        .filter(2 * F.col("count") > F.col("bucket.size"))
    )
    reassigned = skew_join(
        memberships.drop("home"),
        merge_targets.select("bucket", "home"),
        ["bucket"],
        "left",
    ).groupBy("text_id", "weight")
    return work.store(
        reassigned.agg(F.collect_set(F.coalesce("home", "bucket")).alias("buckets"))
    )


def _find_bucket_cores(
    buckets: DataFrame, texts: DataFrame, threshold: float, size: int, work: Workspace
) -> DataFrame:
    """Return the texts in the ``core`` of their largest bucket, if it is oversized, with their in-core ``LINKS``."""
    largest_buckets = buckets.select("text_id", F.array_max("buckets").alias("home"))
    oversized = largest_buckets.filter(
        F.col("home.total") > CROWDED_BLOCKS * BLOCK_WEIGHT
    ).select("text_id", "home.node")
    if oversized.isEmpty():
        return create_empty_df(work.spark, StructType.fromDDL(f"{LINKS}, core bigint"))

    def compute_centroids(samples: pa.Array) -> pa.Array:
        centroids = []
        for sample in samples:
            shingles, counts = np.unique(
                np.concatenate(_distinct_shingles(sample.values, size)),
                return_counts=True,
            )
            centroids.append(shingles[2 * counts > len(sample)].tobytes())
        return pa.array(centroids, pa.binary())

    def is_in_core(member_texts: pa.Array, centroids: pa.Array) -> pa.Array:
        in_core = []
        for shingles, centroid in zip(
            _distinct_shingles(member_texts, size), centroids.to_pylist()
        ):
            centroid = np.frombuffer(centroid, np.uint64)
            overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
            in_core.append(
                2 * overlap
                > (1 + threshold) * (len(shingles) + len(centroid) - overlap)
            )
        return pa.array(in_core, pa.bool_())

    members = work.store(join_texts(oversized, texts))
    sample_rank = F.row_number().over(Window.partitionBy("node").orderBy("digest"))
    samples = (
        members.withColumn("turn", sample_rank)
        .filter(F.col("turn") <= VOTERS)
        .groupBy("node")
    )
    centroids = samples.agg(
        F.arrow_udf(compute_centroids, "binary")(F.collect_list("text")).alias("centre")
    )
    core = skew_join(members, centroids, ["node"]).filter(
        F.arrow_udf(is_in_core, "boolean")("text", "centre")
    )
    aggregates = F.min("text_id").alias("root"), F.sum("copies").alias("rows")
    core = with_group_aggregates(
        work.store(core.select("node", "text_id", "copies")), ["node"], *aggregates
    )
    return core.selectExpr("text_id", "root", "rows - copies AS links", "node AS core")


def _build_tiles(buckets: DataFrame, cores: DataFrame, texts: DataFrame) -> DataFrame:
    """Split buckets into comparison tiles of one or two blocks, skipping tiles of only core blocks.

    ``side`` distinguishes the two blocks of a tile.
    """
    node = F.col("node")
    in_core = F.col("core").eqNullSafe(F.col("node"))
    members = buckets.join(cores.select("text_id", "core"), "text_id", "left")
    members = members.withColumn("node", F.explode("buckets.node"))
    # Count each pair once: in its shared core if there is one, otherwise in the shared bucket with the lowest id.
    earlier_buckets = F.array_append(
        F.filter("buckets.node", lambda other_node: other_node < node),
        F.bitwise_not("core"),
    )
    members = members.withColumn("earlier", F.array_compact(earlier_buckets)).drop(
        "buckets"
    )

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.least(weight / BLOCK_WEIGHT, F.lit(MANY_BLOCKS)),
                weight / MAX_BLOCK_WEIGHT,
            )
        )

    block_counts = count_blocks(~in_core).alias("outer"), count_blocks(in_core).alias(
        "inner"
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    other_block = F.col("other")
    id_hash = F.xxhash64("text_id")
    members = join_texts(
        with_group_aggregates(members, ["node"], *block_counts).filter(num_outer > 0),
        texts,
    )
    block = F.when(in_core, num_outer + F.pmod(id_hash, num_inner)).otherwise(
        F.pmod(id_hash, num_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tile = F.xxhash64(node, F.least(block, other_block), F.greatest(block, other_block))
    side = F.sign(block - other_block).cast("int")
    members = members.withColumn("other", F.explode(other_blocks))
    return members.select(
        tile.alias("tile"), side.alias("side"), "earlier", "text_id", "copies", "text"
    )


def _distinct_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    shingle_sets = []
    for chunk_slice in arrays.chunk_slices(texts):
        shingles, offsets = word_shingles(texts[chunk_slice], size)
        shingle_sets += [
            hashes[arrays.run_start_mask(hashes)]
            for hashes in map(np.sort, np.split(shingles, offsets[1:-1]))
        ]
    return shingle_sets


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, size: int
) -> Iterator[pa.RecordBatch]:
    """Compare the texts in each tile, yielding each matched text's link count and minimum reachable text id."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tiles, sides, ids, copies = arrays.columns_to_numpy(
            batch, "tile", "side", "text_id", "copies"
        )
        earlier_buckets = batch["earlier"].to_numpy(zero_copy_only=False)
        shingle_sets = _distinct_shingles(batch["text"], size)
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for start, end in pairwise(arrays.run_offsets(tiles)):
            overlaps = _intersection_sizes(shingle_sets[start:end])
            side = sides[start:end]
            sizes = overlaps.diagonal()
            adjacency = (
                overlaps / (sizes + sizes[:, None] - overlaps) >= threshold
            ) & (side + side[:, None] == 0)
            np.fill_diagonal(adjacency, False)
            if adjacency.any():
                adjacency &= _intersection_sizes(earlier_buckets[start:end]) == 0
                roots[start:end], link_counts[start:end] = (
                    _propagate_min_ids(adjacency, ids[start:end]),
                    adjacency @ copies[start:end],
                )
        yield pa.record_batch(
            {"text_id": ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes."""
    items = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(items)
    is_run_start = arrays.run_start_mask(items[order])
    set_indices = set_indices[order]
    is_singleton = arrays.alone(is_run_start)
    overlaps = np.diag(
        np.bincount(set_indices[is_singleton], minlength=len(sets))
    ).astype(float)
    columns = np.cumsum(is_run_start[~is_singleton]) - 1
    set_indices = set_indices[~is_singleton]
    for start, end in pairwise(arrays.run_offsets(columns // MATRIX_COLUMNS)):
        incidence = np.zeros(
            (columns[end - 1] % MATRIX_COLUMNS + 1, len(sets)), np.float32
        )
        incidence[columns[start:end] - columns[start], set_indices[start:end]] = 1
        overlaps += incidence.T @ incidence
    return overlaps


def _propagate_min_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(axis=1)
        if (min_ids == ids).all():
            return ids
        ids = min_ids
