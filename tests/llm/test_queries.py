"""Integration tests for the corpus queries on the stored Parquet tables."""

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from streamlens.cli import main
from streamlens.llm import queries, sql
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def per_document(spark, data_dir, docs):
    def run_query(query):
        result = query(spark, data_dir).toPandas().set_index("doc_id").sort_index()
        assert result.index.equals(docs.index)
        return result

    return run_query


def fold_mask(docs, fold, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in docs.index
    ]


def test_repeated_bytes_match_reference_sql(spark, data_dir):
    assert_same_table(
        queries.repeated_bytes(spark, data_dir).toArrow(),
        run_sql(data_dir, sql.REPEATED_BYTES),
    )


def test_cli_shards_match_reference_sql(spark, data_dir, docs, tmp_path):
    main(
        [
            "query",
            "document_shards",
            "--data",
            data_dir,
            "--save",
            f"{tmp_path}/shards",
        ],
        spark,
        [queries],
    )
    result = spark.read.parquet(f"{tmp_path}/shards").toArrow()
    expected = run_sql(data_dir, sql.DOCUMENT_SHARDS)
    assert_same_table(result.select(expected.column_names), expected)
    assert result.sort_by("doc_id")["text_crc32"].to_pylist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]


def test_shard_files_contain_full_documents(spark, data_dir, docs):
    files = queries.document_shards(spark, data_dir).inputFiles()
    assert files and all("/shard=" in path for path in files)
    written_docs = (
        spark.read.parquet(*files).toPandas().set_index("doc_id").sort_index()
    )
    columns = ["text", "lang", "source"]
    assert written_docs[columns].equals(docs[columns])


def test_token_ids_match_reference_tokenizer(per_document, docs):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}"
    )
    expected_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for text in docs.text
    ]
    result = per_document(queries.token_ids)
    assert result.ids_crc32.tolist() == list(map(zlib.crc32, expected_ids))
    assert (result.start + result.n_tokens).tolist() == np.cumsum(
        list(map(len, expected_ids))
    ).tolist()


def test_language_id_accuracy_on_held_out_fold(per_document, docs):
    result = per_document(queries.document_languages)
    assert result.held_out.tolist() == fold_mask(docs, 2, 4)
    assert (result.lang_pred == docs.lang)[result.held_out].mean() >= 0.99
    assert result.rejected.mean() <= 0.005


def test_quality_per_class_recall_on_held_out_fold(per_document, docs, data_dir):
    result = per_document(queries.document_quality)
    assert result.held_out.tolist() == fold_mask(docs, 1, 3)
    labelled = pd.read_parquet(f"{data_dir}/labels.parquet").join(
        result[result.held_out], "doc_id", "inner"
    )
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.95


def test_duplicates_share_class_id_and_only_first_keeps_text(per_document, docs):
    classes = per_document(queries.near_duplicate_classes)
    passages = per_document(queries.repeated_passages)
    assert (classes.class_id.groupby(docs.text).nunique() == 1).all()
    duplicate_mask = docs.text.duplicated() & (docs.text.str.split().str.len() >= 50)
    assert (
        duplicate_mask.any()
        and (passages.n_removed_chars == docs.text.str.strip().str.len())[
            duplicate_mask
        ].all()
    )


def test_flags_only_documents_containing_benchmark_items(per_document, docs, data_dir):
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    expected = [any(item in text for item in items) for text in docs.text]
    assert (
        any(expected)
        and per_document(queries.benchmark_leaks).contaminated.tolist() == expected
    )


def test_source_mixture_approximates_target_weights(per_document, docs):
    result = per_document(queries.source_mixture)
    assert result["size"].tolist() == [
        len(re.findall(r"[^ \t-\r]+", text)) for text in docs.text
    ]
    source_stats = result.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    weights = np.resize([5, 2, 1], len(source_stats))
    assert source_stats.target.tolist() == pytest.approx(
        weights / weights.sum() * result["size"].sum()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_nearest_neighbours_meet_recall_target(spark, data_dir):
    vectors = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = pd.DataFrame(np.stack(vectors).astype(float), vectors.index)
    query_ids = matrix.index[matrix.index % 20 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in (matrix @ matrix.loc[query_id]).drop(query_id).nlargest(20).index
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
