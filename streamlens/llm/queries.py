"""Queries that run each corpus operator on the full stored tables and summarise its output per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.chosen_path import cluster_near_duplicates
from streamlens.llm.corpus import text_or_empty
from streamlens.llm.decontamination import detect_contamination
from streamlens.llm.exact_repeats import remove_duplicate_substrings
from streamlens.llm.language_id import identify_languages, train_language_model
from streamlens.llm.mixing import plan_mixture, compute_word_counts
from streamlens.llm.neighbours import nearest_neighbours
from streamlens.llm.passages import deduplicate_passages
from streamlens.llm.quality import score_quality, train_quality_model, with_statistics
from streamlens.llm.sharding import interleave_shards
from streamlens.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from streamlens.llm.token_store import write_token_store
from streamlens.llm.workspace import workspace
from streamlens.storage import new_scratch_path

TOKENIZER, END_ID = "word_bpe_49k.json", 1
SOURCE_WEIGHTS = [5, 2, 1]
QUERY_EVERY = 20


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and read each one back through the index."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    location = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        DOCUMENTS.read(spark, data_dir), location, tokenizer_path, END_ID, by_word=True
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict every document's language."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(2, folds=4))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate 50-word passages and how much text dropping later occurrences removes."""
    return deduplicate_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.size("passages") > 0).alias("has_duplicate_passage"),
        F.size("passages").cast("bigint").alias("n_passages"),
        _total_length("passages").alias("n_duplicate_chars"),
        _total_length("removed").alias("n_removed_chars"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, using a 0.8 threshold on five-word shingles."""
    clusters = cluster_near_duplicates(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return clusters.select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    with workspace(spark) as ws:
        docs = with_statistics(DOCUMENTS.read(spark, data_dir))
        docs = ws.keep(
            docs.select("doc_id", _in_fold(1, folds=3).alias("held_out"), "statistics")
        )
    model = train_quality_model(
        docs.filter(~F.col("held_out")), LABELS.read(spark, data_dir)
    )
    return score_quality(docs, model).drop("statistics")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 of all embeddings by inner product."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards with balanced row counts, stratified by source, and read them back."""
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    checksum = F.crc32(text_or_empty().cast("binary"))
    sharded_docs = interleave_shards(DOCUMENTS.read(spark, data_dir))
    summary_columns = size.alias("size"), checksum.alias("text_crc32")
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", *summary_columns, strategy, "shard", "slot", grown_shard, "source"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return detect_contamination(docs, BENCHMARK.read(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.zeroifnull(F.array_max("leaks.changed_slots")).alias("changed_slots"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mixture using ``round_robin_weights``, with at most three copies of any document."""
    docs = DOCUMENTS.read(spark, data_dir)
    plan = plan_mixture(compute_word_counts(docs), round_robin_weights(docs))
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and report the amount removed per document."""
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("kept") + _total_length("spans")).alias("n_bytes"),
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the distinct sources, sorted by code point with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(SOURCE_WEIGHTS), weight_index))
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership deterministically using the CRC32 of ``doc_id``. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
