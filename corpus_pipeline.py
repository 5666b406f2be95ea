"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the previous stage's output and preserves its columns, including any extra ones. Each stage
documents how it handles nulls, empty texts, ties and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.chosen_path import drop_near_duplicates
from streamlens.llm.corpus import pack_docs, unpack_docs
from streamlens.llm.decontamination import drop_contaminated
from streamlens.llm.language_id import identify_languages, train_language_model
from streamlens.llm.mixing import apply_mixture, plan_mixture, compute_word_counts
from streamlens.llm.queries import round_robin_weights
from streamlens.llm.sharding import interleave_shards
from streamlens.llm.tables import BENCHMARK, DOCUMENTS
from streamlens.llm.workspace import workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus's labelled languages."""
    identified = identify_languages(
        pack_docs(docs, text=F.col("text")), train_language_model(docs)
    )
    return unpack_docs(identified.filter(~F.col("rejected")))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so each source's share of words matches its weight. Null counts as a source."""
    return apply_mixture(
        docs, plan_mixture(compute_word_counts(docs), round_robin_weights(docs))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique (``shard``, ``slot``), preserving the mixture in each shard."""
    return interleave_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet. The final stage writes its own."""
    docs = spark.read.parquet(DOCUMENTS.location(sf_dir))
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as work:
        for _, stage in upstream_stages:
            docs = work.store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
