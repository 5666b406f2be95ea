"""Tests that shards have balanced row counts and preserve the corpus's source distribution."""

from collections import Counter

import pytest

from streamlens.llm.sharding import interleave_shards
from streamlens.session import scoped_settings
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

SOURCE_SIZES = {"large": 2_000, "medium": 333, None: 90, "rare": 5}


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert {
        shard_sizes[shard] - len(assignments) // num_shards
        for shard in range(num_shards)
    } <= {0, 1}


def test_preserves_source_distribution_regardless_of_partitioning(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    docs = documents(
        spark, [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]
    )
    sharded_rows = collect_rows(
        interleave_shards(docs, 7), "shard", "slot", "source", "doc_id"
    )
    assert_balanced_and_contiguous([row[:2] for row in sharded_rows], 7)
    assert sorted(row[3] for row in sharded_rows) == list(range(len(sources)))
    for segment in [
        [row for row in sharded_rows if row[0] == shard] for shard in range(7)
    ] + [sharded_rows[500:560]]:
        counts = Counter(row[2] for row in segment)
        assert all(
            abs(counts[source] - count * len(segment) / len(sharded_rows)) < 2
            for source, count in SOURCE_SIZES.items()
        )

    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_rows(
                interleave_shards(docs.repartition(5), 7),
                "shard",
                "slot",
                "source",
                "doc_id",
            )
            == sharded_rows
        )
    assert (
        collect_rows(
            interleave_shards(docs, 7, seed=1), "shard", "slot", "source", "doc_id"
        )
        != sharded_rows
    )


@pytest.mark.parametrize("shards", [3, 16])
def test_handles_edge_case_rows(spark, tmp_path, shards):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (None, None),
        *[(3, "same")] * 4,
        (4, generate_text(0, 100_000)),
    ]
    result = interleave_shards(
        with_conflicting_columns(documents(spark, rows), "SHARD", "slot"),
        shards,
        output=f"{tmp_path}/out",
    )
    assert_conflicting_columns_preserved(result.toArrow())
    assert Counter(collect_rows(result, "doc_id", "text")) == Counter(rows)
    assert_balanced_and_contiguous(collect_rows(result, "shard", "slot"), shards)
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/shard=0"), "text"
    ) == collect_rows(result.filter("shard = 0"), "text")


def test_handles_empty_input(spark):
    assert interleave_shards(documents(spark, [])).isEmpty()
