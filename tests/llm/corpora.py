"""Helpers for building small test corpora. All texts, names and benchmark questions in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import DOCUMENTS
from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc digest text_id position copies row_key stratum fraction tie runs found size aside a.b".split()


def generate_text(seed, num_words: int, alphabet: str = "abcdefghijklmnoé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"x{position}-{sum(positions)}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    return make_df(
        spark,
        DOCUMENTS.schema,
        [dict(zip(["doc_id", "text", "lang", "source"], row)) for row in rows],
    )


def with_conflicting_columns(docs_df: DataFrame, *output_cols: str) -> DataFrame:
    return docs_df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *output_cols]),
    )


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )
