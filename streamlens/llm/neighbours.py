"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Indexed vectors and queries are sorted together along each curve, and each ordering is split into fixed-size
blocks. A query probes the blocks within a window around its position, candidates are ranked by exact inner
product, and the top results are merged across curves. The window size is calibrated from the data: a sample
of the queries is solved by brute force, and the window is sized to reach the target recall on that sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.corpus import map_sorted_partitions, with_global_position
from streamlens.llm.curves import HilbertCurves
from streamlens.llm.workspace import Workspace, workspace

# Sample size for fitting the curves, sample size for calibrating the window, and query batch size for scoring.
FITTED_VECTORS = 2048
MEASURED_QUERIES = 256
QUERIES_AT_ONCE = 512

NEIGHBOURS = "query_id bigint, rank int, vec_id bigint, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    curves: int = 24,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and ties go to the
    smaller id. The search window is calibrated to the target ``recall``, and ``sampled_recall`` reports the recall
    measured against brute force. Vectors with less structure need a wider window. Every vector is indexed, and
    sample sizes are capped by ``FITTED_VECTORS`` and ``MEASURED_QUERIES``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or have a null or non-finite component.
    Duplicate ids keep their smallest vector. Shorter vectors are zero-padded. Identical vectors are deduplicated
    into one point on the curves. The result is empty if there are no vectors or no queries.
    """
    with workspace(vectors.sparkSession) as work:
        valid_queries = work.store(_clean_vectors(queries))
        points = work.store(
            _build_distinct_points(_clean_vectors(vectors), valid_queries, k)
        )
        index_points = points.filter(~F.col("is_query"))
        norm = F.sqrt(
            F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        stats = (
            F.max(F.size("embedding")),
            F.max(F.when(~F.col("is_query"), norm)),
            F.count_if("is_query"),
        )
        size, radius, num_queries, num_points = points.agg(*stats, F.count("*")).first()
        if not (radius and num_queries):
            return work.spark.createDataFrame(
                [], f"{NEIGHBOURS}, sampled_recall double"
            )

        sample = _embeddings_to_matrix(
            _sample(index_points, FITTED_VECTORS, seed)["embedding"], size
        )
        located = _with_curve_positions(
            points,
            num_points,
            HilbertCurves.fit(sample, radius, curves, seed),
            size,
            work,
        )
        half_width, sampled_recall = _measure_window(located, k, recall, size, seed)
        blocks = _assign_blocks(located, max(half_width, 2 * k), num_points, block_rows)
        schema = "query bigint, points array<bigint>, scores array<double>"
        candidates = map_sorted_partitions(
            blocks,
            partial(_search_blocks, count=k + 1, size=size),
            schema,
            "block",
            "is_query",
        )
        top_k = map_sorted_partitions(
            candidates,
            partial(_merge_neighbour_lists, count=k + 1),
            "query bigint, point bigint, score double",
            "query",
        )

        matches = top_k.join(index_points, "point").select(
            "query", "score", F.explode("ids").alias("vec_id")
        )
        query_ids = valid_queries.join(
            points.filter("is_query"), "embedding"
        ).selectExpr("point AS query", "vec_id AS query_id")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = (
            query_ids.join(matches, "query")
            .filter(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", rank)
        )
        nearest = ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return work.keep(nearest.withColumn("sampled_recall", F.lit(sampled_recall)))


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _build_distinct_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors and queries, keyed by minimum id. Ties break by id, so the lowest k + 1 ``ids`` suffice."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index_points = (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .groupBy("embedding")
    )
    point_id = F.min("vec_id").alias("point")
    index_points = index_points.agg(
        point_id, F.lit(False).alias("is_query"), F.collect_list("vec_id").alias("ids")
    )
    query_points = queries.groupBy("embedding").agg(
        point_id, F.lit(True).alias("is_query")
    )
    return index_points.unionByName(query_points, allowMissingColumns=True)


def _sample(points: DataFrame, count: int, seed: int) -> pa.RecordBatch:
    return (
        points.orderBy(F.xxhash64("point", F.lit(seed)))
        .limit(count)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _with_curve_positions(
    points: DataFrame,
    num_points: int,
    curves: HilbertCurves,
    size: int,
    work: Workspace,
) -> DataFrame:
    """Add ``places``, each point's position on every curve, using one range-partitioned sort of all keys."""

    def compute_keys(embeddings: pa.Array, is_query: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(
            curves.keys(
                _embeddings_to_matrix(embeddings, size),
                is_query.to_numpy(zero_copy_only=False),
            )
        )

    curve_keys = F.posexplode(
        F.arrow_udf(compute_keys, "array<bigint>")("embedding", "is_query")
    ).alias("curve", "key")
    keyed = work.store(points.select("point", "is_query", curve_keys))
    ordered, _ = with_global_position(
        keyed, ["curve", "key", "point", "is_query"], work
    )
    positions = F.transform(
        F.sort_array(F.collect_list("position")), lambda position: position % num_points
    ).alias("places")
    return work.store(
        points.drop("ids").join(
            ordered.groupBy("point", "is_query").agg(positions), ["point", "is_query"]
        )
    )


def _measure_window(
    located: DataFrame, k: int, recall: float, size: int, seed: int
) -> tuple[int, float]:
    """Return the window half-width needed to reach ``recall`` on a query sample, and the recall it achieves."""
    sample = located.sparkSession.sparkContext.broadcast(
        _sample(located.filter("is_query"), MEASURED_QUERIES, seed)
    )
    brute_force = partial(_exact_neighbours, sample=sample, count=k + 1, size=size)
    schema = "query bigint, near array<struct<cost: double, gap: bigint>>"
    candidates = located.filter(~F.col("is_query")).mapInArrow(brute_force, schema)
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k)
    gaps = (
        candidates.groupBy("query")
        .agg(nearest.alias("near"))
        .select(F.explode("near.gap"))
        .toArrow()[0]
        .to_numpy()
    )
    if not len(gaps):
        return 0, 1.0
    half_width = int(np.quantile(gaps, recall, method="higher"))
    return half_width, float(np.mean(gaps <= half_width))


def _exact_neighbours(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, count: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled query's nearest points in this partition, with the minimum position ``gap`` across curves."""
    query_ids = sample.value["point"].to_numpy()
    query_vectors = _embeddings_to_matrix(sample.value["embedding"], size)
    query_positions = (
        sample.value["places"].flatten().to_numpy().reshape(len(query_ids), -1)
    )
    top_k = []
    for batch in batches:
        points = batch["point"].to_numpy()
        rows, columns, scores = _top_k_with_ties(
            query_vectors, _embeddings_to_matrix(batch["embedding"], size), count
        )
        positions = batch["places"].flatten().to_numpy().reshape(len(batch), -1)
        gaps = np.abs(query_positions[rows] - positions[columns]).min(axis=1)
        not_self = query_ids[rows] != points[columns]
        top_k = [
            _merge_top_k(
                [
                    *top_k,
                    [
                        values[not_self]
                        for values in (query_ids[rows], points[columns], scores, gaps)
                    ],
                ],
                count,
            )
        ]
    for queries, _, scores, gaps in top_k:
        offsets = arrays.run_offsets(queries)
        neighbours = pa.StructArray.from_arrays([-scores, gaps], ["cost", "gap"])
        yield pa.record_batch(
            {
                "query": queries[offsets[:-1]],
                "near": arrays.to_list_array(neighbours, offsets),
            }
        )


def _assign_blocks(
    located: DataFrame, half_width: int, num_points: int, block_rows: int
) -> DataFrame:
    """Assign each indexed point to one block per curve, and replicate each query to the blocks its windows overlap."""
    exploded = located.select("*", F.posexplode("places").alias("curve", "place"))
    margin = F.when(F.col("is_query"), half_width).otherwise(0)
    first = F.greatest(F.col("place") - margin, F.lit(0))
    last = F.least(F.col("place") + margin, F.lit(num_points - 1))
    block_starts = exploded.withColumn(
        "start",
        F.explode(F.sequence(first - first % block_rows, last, F.lit(block_rows))),
    )
    block_id = F.col("curve").cast("bigint") * num_points + F.col("start")
    return block_starts.select(
        block_id.alias("block"), "is_query", "point", "embedding"
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], count: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's indexed points, which must sort first, then score its queries against them in batches."""
    current_block = None
    block_point_ids = []
    block_vectors = []
    for batch in batches:
        blocks, is_query, points = arrays.columns_to_numpy(
            batch, "block", "is_query", "point"
        )
        vectors = _embeddings_to_matrix(batch["embedding"], size)
        candidates = []
        for start, end in pairwise(
            arrays.run_offsets(
                blocks, is_query, np.arange(len(batch)) // QUERIES_AT_ONCE
            )
        ):
            if blocks[start] != current_block:
                current_block = blocks[start]
                block_point_ids = []
                block_vectors = []
            if not is_query[start]:
                block_point_ids.append(points[start:end])
                block_vectors.append(vectors[start:end])
            elif block_vectors:
                rows, columns, scores = _top_k_with_ties(
                    vectors[start:end], np.concatenate(block_vectors), count
                )
                candidates.append(
                    [
                        points[start + rows],
                        np.concatenate(block_point_ids)[columns],
                        scores,
                    ]
                )
        if candidates:
            queries, neighbours, scores = _merge_top_k(candidates, count)
            offsets = arrays.run_offsets(queries)
            list_columns = {
                "points": arrays.to_list_array(neighbours, offsets),
                "scores": arrays.to_list_array(scores, offsets),
            }
            yield pa.record_batch({"query": queries[offsets[:-1]]} | list_columns)


def _merge_neighbour_lists(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    column_names, pending = ["query", "point", "score"], []
    for batch in batches:
        queries = np.repeat(
            batch["query"].to_numpy(), batch["points"].value_lengths().to_numpy()
        )
        points, scores = (
            batch[name].flatten().to_numpy() for name in ("points", "scores")
        )
        top_k = _merge_top_k([*pending, [queries, points, scores]], count)
        last_query_start = np.searchsorted(top_k[0], queries[-1])
        yield pa.record_batch(
            [values[:last_query_start] for values in top_k], column_names
        )
        pending = [[values[last_query_start:] for values in top_k]]
    yield from (pa.record_batch(columns, column_names) for columns in pending)


def _top_k_with_ties(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``count`` vectors, including ties."""
    scores = queries @ vectors.T
    kth = max(len(vectors) - count, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
    rows, columns = np.nonzero(scores >= cutoff - 1e-12 * np.abs(cutoff))
    # Recompute scores per pair so that floating-point rounding does not depend on the matrix shapes.
    chunks = np.array_split(np.arange(len(rows)), len(rows) // QUERIES_AT_ONCE + 1)
    return (
        rows,
        columns,
        np.concatenate(
            [
                (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        ),
    )


def _merge_top_k(parts: list[list[np.ndarray]], count: int) -> list[np.ndarray]:
    """Merge partial (query, point, score, ...) results into each query's top ``count`` distinct points, in rank order."""
    columns = list(map(np.concatenate, zip(*parts)))
    queries, points, scores = columns[:3]
    order = np.lexsort((points, -scores, queries))
    order = order[arrays.run_start_mask(queries[order], points[order])]
    offsets = arrays.run_offsets(queries[order])
    order = order[arrays.ranges(offsets[:-1], np.minimum(np.diff(offsets), count))]
    return [values[order] for values in columns]


def _embeddings_to_matrix(embeddings: pa.Array, size: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), size))
    matrix[np.arange(size) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
