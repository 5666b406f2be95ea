"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from streamlens.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, store

BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100), "one", "ab"[doc_id % 2])
    for doc_id in range(200)
]
CLEAN_DOCS += [
    (None, generate_text("no id", 100), None, None),
    (200, generate_text("long", 60_000), "one", "c"),
]
FOREIGN_DOCS = [
    (300, None, "one", "a"),
    (301, "", None, "a"),
    (302, "12 34", "one", "b"),
]
FOREIGN_DOCS += [(303, generate_text(0, 90, "жщъ"), None, "a")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1], "one", "a"),
    (401, replace_words(CLEAN_DOCS[2][1], 50), "one", "b"),
]
CONTAMINATED_DOCS = [(500, f"{generate_text('leak', 80)} {BENCHMARK_ITEM}", "one", "a")]


@pytest.fixture
def data_dir(spark, tmp_path):
    docs = documents(
        spark, CLEAN_DOCS + FOREIGN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    docs = with_conflicting_columns(
        docs, "score", "rejected", "class_id", "contaminated"
    )
    pq.write_table(docs.toArrow(), DOCUMENTS.location(str(tmp_path)))
    return store(tmp_path, BENCHMARK, [(0, BENCHMARK_ITEM)])


def test_stages_produce_expected_rows_and_match_end_to_end_run(
    spark, data_dir, tmp_path
):
    docs = spark.read.parquet(DOCUMENTS.location(data_dir))
    input_columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        rows_by_stage[name] = Counter(
            collect_rows(docs, "doc_id", "text", "lang", "source")
        )

    assert rows_by_stage["language_id"] == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert rows_by_stage["near_duplicates"] == Counter(CLEAN_DOCS + CONTAMINATED_DOCS)
    assert rows_by_stage["decontamination"] == Counter(CLEAN_DOCS)
    # The three small sources are capped at 3x upsampling, and the remaining budget is too small for the long document.
    assert (
        rows_by_stage["mixing"]
        == rows_by_stage["sharding"]
        == Counter(CLEAN_DOCS[:-1] * 3)
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert_conflicting_columns_preserved(result.toArrow())
    assert collect_rows(result, "shard", "slot", "doc_id") == collect_rows(
        docs, "shard", "slot", "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    store(tmp_path, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, store(tmp_path, BENCHMARK, [])).isEmpty()
