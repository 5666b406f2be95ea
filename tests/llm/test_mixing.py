"""Tests for mixture targets against hand-computed redistribution, and for pivotal rounding guarantees."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.llm import mixing
from streamlens.llm.mixing import apply_mixture, plan_mixture, compute_word_counts
from streamlens.llm.workspace import Workspace
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

WEIGHTS_SCHEMA = "source string, weight bigint"


def make_sized_documents(spark, sizes_by_source):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def sampled_totals_by_source(plan):
    aggregations = F.max("target").alias("target"), F.sum(
        F.col("copies") * F.col("size")
    ).alias("taken")
    return collect_rows(plan.groupBy("source").agg(*aggregations))


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark,
        {
            "a": [10] * 2,
            "b": [10] * 10,
            "c": [10] * 40,
            None: [10] * 38,
            "d": [10] * 10,
            "e": [0],
        },
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5), ("b", 2), ("c", 1), (None, 1), ("e", 9), ("absent", 9)],
    )
    plan = plan_mixture(compute_word_counts(docs), weights)
    totals = {
        source: (target, sampled)
        for source, target, sampled in sampled_totals_by_source(plan)
    }
    expected_targets = {"a": 60, "b": 300, "c": 320, None: 320, "d": 0, "e": 0}
    assert totals == {
        source: (pytest.approx(target), target)
        for source, target in expected_targets.items()
    }


def test_rounding_preserves_source_totals_and_inclusion_probabilities(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(0)
    docs = make_sized_documents(
        spark, {source: rng.choices([0, 1, 10, 100], k=4_000) for source in "ab"}
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 17), ("b", 3)])
    plan = plan_mixture(compute_word_counts(docs), weights)
    assert all(
        abs(sampled - target) <= 50
        for _, target, sampled in sampled_totals_by_source(plan)
    )
    expected_copies = F.col("target") / F.col("source_size")
    assert plan.where(F.abs(F.col("copies") - expected_copies) >= 1).isEmpty()
    errors = collect_rows(
        plan.groupBy("source", "size").agg(
            F.avg(F.col("copies") - expected_copies).alias("error")
        ),
        "error",
    )
    assert all(abs(error) < 0.05 for (error,) in errors)
    assert collect_rows(
        plan_mixture(compute_word_counts(docs.repartition(7)), weights)
    ) == collect_rows(plan)
    assert collect_rows(
        plan_mixture(compute_word_counts(docs), weights, seed=1)
    ) != collect_rows(plan)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    sources = [f"{i:04}" for i in range(1_000)]
    docs = make_sized_documents(spark, dict.fromkeys(sources, [60] + [4] * 40))
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [(source, 17 if i % 2 else 3) for i, source in enumerate(sources)],
    )
    plan = plan_mixture(compute_word_counts(docs), weights)
    assert all(
        abs(sampled - target) <= 2.001
        for _, target, sampled in sampled_totals_by_source(plan)
    )
    error = F.avg(F.col("copies") - F.col("target") / F.col("source_size")).alias(
        "error"
    )
    assert all(
        abs(mean) < 0.06
        for (mean,) in collect_rows(
            plan.groupBy(F.round("target"), "size").agg(error), "error"
        )
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b\x0bc\r\nd"),
        *[(3, "two words")] * 40,
        (4, "w " * 200_000, None, "long"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copy")
    word_counts = compute_word_counts(docs)
    assert dict(collect_rows(word_counts, "doc_id", "size")) == {
        1: 0,
        2: 0,
        None: 3,
        3: 2,
        4: 200_000,
    }
    plan = plan_mixture(
        word_counts, make_df(spark, WEIGHTS_SCHEMA, [(None, 120), ("long", 199_963)])
    )
    (_, target, sampled), long_source = sampled_totals_by_source(plan)
    assert (
        target == pytest.approx(120)
        and abs(sampled - target) <= 1.5
        and long_source[2] == 200_000
    )

    mixed_docs = apply_mixture(docs, plan)
    assert mixed_docs.columns == docs.columns
    assert_conflicting_columns_preserved(mixed_docs.toArrow())
    planned_counts = Counter(
        doc_id
        for doc_id, copies in collect_rows(plan, "doc_id", "copies")
        for _ in range(copies)
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(mixed_docs, "doc_id"))
        == planned_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_and_single_row_inputs_pass_through_without_python_udfs(
    spark, monkeypatch, capsys, rows
):
    def with_explain(method):
        return lambda workspace, df, *args: df.explain() or method(workspace, df, *args)

    for name in ("store", "keep"):
        monkeypatch.setattr(Workspace, name, with_explain(getattr(Workspace, name)))
    docs = documents(spark, rows)
    mixed_docs = apply_mixture(
        docs,
        plan_mixture(
            compute_word_counts(docs), make_df(spark, WEIGHTS_SCHEMA, [(None, 1)])
        ),
    )
    mixed_docs.explain()
    assert collect_rows(mixed_docs, "doc_id", "text") == rows
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
